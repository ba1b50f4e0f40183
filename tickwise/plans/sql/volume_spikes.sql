-- Volume above twice the trailing five-minute mean of the same symbol.
SELECT a.window_start, a.symbol, a.window_seconds, avg(b.total_volume::DOUBLE) AS baseline,
       coalesce(count(b.total_volume) > 0 AND a.total_volume * count(b.total_volume) > 2.0 * sum(b.total_volume), false) AS volume_spike
FROM trade_metrics a LEFT JOIN trade_metrics b
  ON b.symbol = a.symbol AND b.window_seconds = a.window_seconds
 AND b.window_start >= a.window_start - INTERVAL 300 SECOND AND b.window_start < a.window_start
GROUP BY a.window_start, a.symbol, a.window_seconds, a.total_volume
