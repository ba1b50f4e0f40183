-- Newest 100 flagged trade windows with a label.
SELECT window_start, symbol,
       CASE WHEN volatility_alert AND volume_spike THEN 'Volatility + Spike'
            WHEN volatility_alert THEN 'Volatility' ELSE 'Volume Spike' END AS label,
       round(vwap, 2)::DECIMAL(20,2) AS vwap, round(price_stddev, 4)::DECIMAL(20,4) AS price_stddev, trade_count
FROM trade_metrics
WHERE window_start BETWEEN TIMESTAMPTZ '2025-03-10 01:00:00+00' AND TIMESTAMPTZ '2025-03-10 01:30:00+00'
  AND (volatility_alert OR volume_spike)
ORDER BY window_start DESC, symbol ASC LIMIT 100
