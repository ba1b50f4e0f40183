-- 30-second spread metrics from bus quote records, timed by the ingestion stamp.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) value
  FROM bus_records WHERE topic = 'ticks.quotes' AND json_valid(value) AND json_type(value) = 'OBJECT'
), q AS (
  SELECT value ->> 's' AS symbol, TRY_CAST(value ->> 'ingestion_timestamp' AS TIMESTAMPTZ) AS ts,
         TRY_CAST(value ->> 'a' AS DECIMAL(20,8)) - TRY_CAST(value ->> 'b' AS DECIMAL(20,8)) AS spread
  FROM rec
), w AS (
  SELECT symbol, to_timestamp((epoch_us(ts) // 30000000) * 30) AS window_start,
         (spread * 100000000)::HUGEINT AS su, spread
  FROM q WHERE symbol IS NOT NULL AND ts IS NOT NULL
), s AS (
  SELECT window_start, symbol, count(su) AS n, sum(su) AS total, max(spread) AS mx, min(spread) AS mn
  FROM w GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, symbol,
       CASE WHEN n > 0 THEN (CASE WHEN total >= 0 THEN (2 * total + n) // (2 * n) ELSE -((-2 * total + n) // (2 * n)) END)::DECIMAL(28,0) * 0.00000001 END::DECIMAL(20,8) AS avg_spread,
       mx::DECIMAL(20,8) AS max_spread, mn::DECIMAL(20,8) AS min_spread,
       coalesce(n > 0 AND total > 3 * (mn * 100000000)::HUGEINT * n, false) AS spread_warning
FROM s
