-- Metric ticks of trade records with a symbol, timed by E.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) topic, bus_partition, bus_offset, value
  FROM bus_records WHERE topic = 'ticks.trades' AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT topic, bus_partition, bus_offset, make_timestamp(TRY_CAST(value ->> 'E' AS BIGINT) * 1000) AS event_time,
       value ->> 's' AS symbol, value ->> 'e' AS kind,
       TRY_CAST(value ->> 'p' AS DECIMAL(20,8)) AS price, TRY_CAST(value ->> 'q' AS DECIMAL(20,8)) AS qty
FROM rec WHERE value ->> 's' IS NOT NULL
