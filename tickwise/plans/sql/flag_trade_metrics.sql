-- Stored trade windows' flags recomputed with an absolute threshold of 2.0.
SELECT window_start, symbol, window_seconds, false AS volume_spike,
       coalesce(price_stddev > 2.0, false) AS volatility_alert
FROM trade_metrics
