-- Latest VWAP per symbol among windows starting after 01:28.
SELECT symbol, max(window_start) AS window_start, round(arg_max(vwap, window_start), 2)::DECIMAL(20,2) AS vwap
FROM trade_metrics WHERE window_start > TIMESTAMPTZ '2025-03-10 01:28:00+00'
GROUP BY symbol
