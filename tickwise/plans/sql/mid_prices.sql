-- Mid price of quotes with a symbol and numeric bid and ask.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) topic, bus_partition, bus_offset, value
  FROM bus_records WHERE topic = 'ticks.quotes' AND json_valid(value) AND json_type(value) = 'OBJECT'
), q AS (
  SELECT topic, bus_partition, bus_offset, TRY_CAST(value ->> 'ingestion_timestamp' AS TIMESTAMPTZ) AS ingestion_timestamp,
         value ->> 's' AS symbol, TRY_CAST(value ->> 'b' AS DECIMAL(20,8)) AS bid, TRY_CAST(value ->> 'a' AS DECIMAL(20,8)) AS ask
  FROM rec WHERE value ->> 's' IS NOT NULL
)
SELECT topic, bus_partition, bus_offset, ingestion_timestamp, symbol, ((bid + ask) * 0.5)::DECIMAL(22,9) AS mid
FROM q WHERE bid IS NOT NULL AND ask IS NOT NULL
