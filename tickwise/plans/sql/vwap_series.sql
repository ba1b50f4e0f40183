-- VWAP per window over 01:00-01:30, 2 places.
SELECT window_start, symbol, round(vwap, 2)::DECIMAL(20,2) AS vwap
FROM trade_metrics WHERE window_start BETWEEN TIMESTAMPTZ '2025-03-10 01:00:00+00' AND TIMESTAMPTZ '2025-03-10 01:30:00+00'
