-- The 6 newest trade windows.
SELECT window_start, symbol, round(vwap, 2)::DECIMAL(20,2) AS vwap, trade_count FROM trade_metrics
ORDER BY window_start DESC, symbol ASC LIMIT 6
