-- Both alert rules at every 30-second tick from 01:00 to 01:30.
WITH ticks AS (
  SELECT rule, TIMESTAMPTZ '2025-03-10 01:00:00+00' + i * INTERVAL 30 SECOND AS tick
  FROM range(61) r(i), (VALUES ('volatility'), ('spread')) v(rule)
), flagged AS (
  SELECT 'volatility' AS rule, window_start FROM trade_metrics WHERE volatility_alert
  UNION ALL SELECT 'spread', window_start FROM spread_metrics WHERE spread_warning
)
SELECT t.rule, t.tick, count(f.window_start) AS flagged, count(f.window_start) > 0 AS condition
FROM ticks t LEFT JOIN flagged f
  ON f.rule = t.rule AND f.window_start > t.tick - INTERVAL 1 MINUTE AND f.window_start <= t.tick
GROUP BY t.rule, t.tick
