-- Spread warning recomputed as mean above 3 times the window's minimum.
SELECT window_start, symbol, coalesce(avg_spread > 3.0 * min_spread, false) AS spread_warning
FROM spread_metrics
