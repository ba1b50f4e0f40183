-- 1-minute trade metrics recomputed from the landed trades, timed by trade time.
WITH u AS (
  SELECT symbol, to_timestamp((epoch_us(event_time) // 60000000) * 60) AS window_start,
         (price * 100000000)::HUGEINT AS pu, (quantity * 100000000)::HUGEINT AS qu, price AS p
  FROM trades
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
