-- Quote payloads typed as book-ticker rows.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) topic, bus_partition, bus_offset, value
  FROM bus_records WHERE topic = 'ticks.quotes' AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT topic, bus_partition, bus_offset,
       TRY_CAST(value ->> 'ingestion_timestamp' AS TIMESTAMPTZ) AS ingestion_timestamp,
       value ->> 's' AS symbol, TRY_CAST(value ->> 'u' AS BIGINT) AS update_id,
       TRY_CAST(value ->> 'b' AS DECIMAL(20,8)) AS best_bid_price, TRY_CAST(value ->> 'B' AS DECIMAL(20,8)) AS best_bid_qty,
       TRY_CAST(value ->> 'a' AS DECIMAL(20,8)) AS best_ask_price, TRY_CAST(value ->> 'A' AS DECIMAL(20,8)) AS best_ask_qty
FROM rec
