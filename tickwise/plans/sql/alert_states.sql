-- Held alert states: pending until the true run has lasted a minute, then firing.
WITH ticks AS (
  SELECT rule, TIMESTAMPTZ '2025-03-10 01:00:00+00' + i * INTERVAL 30 SECOND AS tick
  FROM range(61) r(i), (VALUES ('volatility'), ('spread')) v(rule)
), flagged AS (
  SELECT 'volatility' AS rule, window_start FROM trade_metrics WHERE volatility_alert
  UNION ALL SELECT 'spread', window_start FROM spread_metrics WHERE spread_warning
), ev AS (
  SELECT t.rule, t.tick, count(f.window_start) > 0 AS cond
  FROM ticks t LEFT JOIN flagged f
    ON f.rule = t.rule AND f.window_start > t.tick - INTERVAL 1 MINUTE AND f.window_start <= t.tick
  GROUP BY t.rule, t.tick
), runs AS (
  SELECT *, sum(CASE WHEN cond THEN 0 ELSE 1 END) OVER (PARTITION BY rule ORDER BY tick) AS grp FROM ev
), starts AS (
  SELECT *, min(CASE WHEN cond THEN tick END) OVER (PARTITION BY rule, grp) AS rs FROM runs
)
SELECT rule, tick,
       CASE WHEN NOT cond THEN 'normal' WHEN tick - rs >= INTERVAL 1 MINUTE THEN 'firing' ELSE 'pending' END AS state,
       CASE WHEN cond THEN rs END AS run_start
FROM starts
