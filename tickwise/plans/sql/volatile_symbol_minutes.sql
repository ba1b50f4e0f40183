-- Volatile symbol-minutes with VWAP (2 places) and deviation (4 places) from exact sums.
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
         (p * 100000000)::HUGEINT AS pu, (q * 100000000)::HUGEINT AS qu
  FROM t WHERE symbol IS NOT NULL AND e_ms IS NOT NULL
), s AS (
  SELECT window_start, symbol, count(*) AS n, count(pu) AS np, sum(qu) AS sq, sum(pu * qu) AS spq,
         sum(pu) AS sp, sum(pu * pu) AS sp2
  FROM u GROUP BY ALL
), v AS (
  SELECT *, CASE WHEN np > 0 THEN np * sp2 - sp * sp END AS var_num FROM s
)
SELECT window_start, symbol, 'Volatility' AS label,
       CASE WHEN sq > 0 THEN ((2 * spq + sq * 1000000) // (2 * sq * 1000000))::DECIMAL(28,0) * 0.01 END::DECIMAL(20,2) AS vwap,
       round(((sqrt(var_num::DOUBLE) / (np * 1e8))::VARCHAR)::DECIMAL(38,18), 4)::DECIMAL(20,4) AS price_stddev,
       n::INTEGER AS trade_count
FROM v WHERE var_num > 40000000000000000::HUGEINT * np * np
