-- Windows breaking their enabled signal's own thresholds.
SELECT 'volatility' AS kind, t.symbol, t.window_start, s.id AS signal_id, t.price_stddev AS value, s.threshold_vol AS threshold
FROM trade_metrics t JOIN signals s ON s.symbol = t.symbol AND s.enabled
WHERE t.price_stddev > s.threshold_vol::DECIMAL(20,8)
UNION ALL
SELECT 'spread', p.symbol, p.window_start, s.id, p.avg_spread, s.threshold_spread
FROM spread_metrics p JOIN signals s ON s.symbol = p.symbol AND s.enabled
WHERE p.avg_spread > s.threshold_spread::DECIMAL(20,8) * p.min_spread
