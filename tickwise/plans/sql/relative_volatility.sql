-- Deviation above twice the trailing five-minute mean deviation.
SELECT a.window_start, a.symbol, a.window_seconds, avg(b.price_stddev::DOUBLE) AS baseline,
       coalesce(a.price_stddev IS NOT NULL AND count(b.price_stddev) > 0
                AND a.price_stddev * count(b.price_stddev) > 2.0 * sum(b.price_stddev), false) AS relative_alert
FROM trade_metrics a LEFT JOIN trade_metrics b
  ON b.symbol = a.symbol AND b.window_seconds = a.window_seconds AND b.price_stddev IS NOT NULL
 AND b.window_start >= a.window_start - INTERVAL 300 SECOND AND b.window_start < a.window_start
GROUP BY a.window_start, a.symbol, a.window_seconds, a.price_stddev
