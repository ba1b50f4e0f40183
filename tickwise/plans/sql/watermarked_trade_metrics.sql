-- Window counts and volume when records behind the 10-second watermark (in publish order) are dropped.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) publish_time, bus_partition, bus_offset, value
  FROM bus_records WHERE topic = 'ticks.trades' AND json_valid(value) AND json_type(value) = 'OBJECT'
), t AS (
  SELECT publish_time, bus_partition, bus_offset, value ->> 's' AS symbol, TRY_CAST(value ->> 'E' AS BIGINT) AS e_ms,
         TRY_CAST(value ->> 'q' AS DECIMAL(20,8)) AS q
  FROM rec WHERE value ->> 's' IS NOT NULL AND TRY_CAST(value ->> 'E' AS BIGINT) IS NOT NULL
), w AS (
  SELECT *, max(e_ms) OVER (ORDER BY publish_time, bus_partition, bus_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM t
), f AS (
  SELECT make_timestamp((e_ms // 60000) * 60000000) AS window_start, symbol, q,
         coalesce((e_ms // 60000) * 60000 + 60000 <= seen - 10000, false) AS late
  FROM w
)
SELECT window_start, symbol, count(*) FILTER (WHERE NOT late) AS trade_count,
       sum(q) FILTER (WHERE NOT late)::DECIMAL(28,8) AS total_volume, count(*) FILTER (WHERE late) AS dropped
FROM f GROUP BY ALL HAVING count(*) FILTER (WHERE NOT late) > 0
