-- Stored trade windows compared with a recomputation from the bus records.
WITH batch AS (
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) *
  FROM bus_records WHERE topic = 'ticks.trades' AND json_valid(value) AND json_type(value) = 'OBJECT'
), t AS (
  SELECT value ->> 's' AS symbol,
         TRY_CAST(value ->> 'E' AS BIGINT) AS e_ms,
         TRY_CAST(value ->> 'p' AS DECIMAL(20,8)) AS p,
         TRY_CAST(value ->> 'q' AS DECIMAL(20,8)) AS q
  FROM rec
), u AS (
  SELECT symbol, to_timestamp((e_ms // 60000) * 60) AS window_start,
         (p * 100000000)::HUGEINT AS pu, (q * 100000000)::HUGEINT AS qu, p
  FROM t WHERE symbol IS NOT NULL AND e_ms IS NOT NULL
), s AS (
  SELECT window_start, symbol, count(*) AS n, count(pu) AS np, sum(qu) AS sq, sum(pu * qu) AS spq,
         sum(pu) AS sp, sum(pu * pu) AS sp2, max(p) AS hi, min(p) AS lo
  FROM u GROUP BY ALL
), v AS (
  SELECT *, CASE WHEN np > 0 THEN np * sp2 - sp * sp END AS var_num FROM s
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, symbol, 60 AS window_seconds,
       n::INTEGER AS trade_count,
       (sq::DECIMAL(28,0) * 0.00000001)::DECIMAL(20,8) AS total_volume,
       CASE WHEN sq > 0 THEN ((2 * spq + sq) // (2 * sq))::DECIMAL(28,0) * 0.00000001 END::DECIMAL(20,8) AS vwap,
       hi AS price_high, lo AS price_low,
       ((sqrt(var_num::DOUBLE) / (np * 1e8))::VARCHAR)::DECIMAL(20,8) AS price_stddev,
       false AS volume_spike,
       coalesce(var_num > 40000000000000000::HUGEINT * np * np, false) AS volatility_alert
FROM v
)
SELECT coalesce(s.window_start, b.window_start) AS window_start, coalesce(s.symbol, b.symbol) AS symbol,
       coalesce(s.window_seconds, b.window_seconds) AS window_seconds,
       CASE WHEN s.symbol IS NULL THEN 'only_recomputed' WHEN b.symbol IS NULL THEN 'only_stored'
            WHEN s.window_end = b.window_end AND s.trade_count = b.trade_count AND s.total_volume = b.total_volume
             AND s.vwap IS NOT DISTINCT FROM b.vwap AND s.price_high IS NOT DISTINCT FROM b.price_high
             AND s.price_low IS NOT DISTINCT FROM b.price_low AND s.price_stddev IS NOT DISTINCT FROM b.price_stddev
             AND s.volume_spike = b.volume_spike AND s.volatility_alert = b.volatility_alert THEN 'match'
            ELSE 'differs' END AS status,
       s.trade_count AS stored_count, b.trade_count AS recomputed_count
FROM trade_metrics s FULL OUTER JOIN batch b
  ON s.window_start = b.window_start AND s.symbol = b.symbol AND s.window_seconds = b.window_seconds
