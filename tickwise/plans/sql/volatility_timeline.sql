-- Deviation where the volatility alert is set, null elsewhere.
SELECT window_start, symbol, CASE WHEN volatility_alert THEN price_stddev END AS price_stddev
FROM trade_metrics WHERE window_start BETWEEN TIMESTAMPTZ '2025-03-10 01:00:00+00' AND TIMESTAMPTZ '2025-03-10 01:30:00+00'
