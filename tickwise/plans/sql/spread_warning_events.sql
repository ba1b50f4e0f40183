-- Newest 50 warned spread windows, statistics to 5 places.
SELECT window_start, symbol, round(avg_spread, 5)::DECIMAL(20,5) AS avg_spread,
       round(max_spread, 5)::DECIMAL(20,5) AS max_spread, round(min_spread, 5)::DECIMAL(20,5) AS min_spread
FROM spread_metrics
WHERE window_start BETWEEN TIMESTAMPTZ '2025-03-10 01:00:00+00' AND TIMESTAMPTZ '2025-03-10 01:30:00+00' AND spread_warning
ORDER BY window_start DESC, symbol ASC LIMIT 50
