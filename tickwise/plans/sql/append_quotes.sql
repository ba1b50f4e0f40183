-- Valid bus quotes, one row per (stamp, symbol, update id), earliest record first.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) publish_time, bus_partition, bus_offset, value
  FROM bus_records WHERE topic = 'ticks.quotes' AND json_valid(value) AND json_type(value) = 'OBJECT'
), typed AS (
  SELECT publish_time, bus_partition, bus_offset,
         TRY_CAST(value ->> 'ingestion_timestamp' AS TIMESTAMPTZ) AS ingestion_timestamp,
         value ->> 's' AS symbol, TRY_CAST(value ->> 'u' AS BIGINT) AS update_id,
         TRY_CAST(value ->> 'b' AS DECIMAL(20,8)) AS best_bid_price, TRY_CAST(value ->> 'B' AS DECIMAL(20,8)) AS best_bid_qty,
         TRY_CAST(value ->> 'a' AS DECIMAL(20,8)) AS best_ask_price, TRY_CAST(value ->> 'A' AS DECIMAL(20,8)) AS best_ask_qty
  FROM rec
), valid AS (
  SELECT * FROM typed WHERE ingestion_timestamp IS NOT NULL AND symbol IS NOT NULL AND update_id IS NOT NULL
    AND best_bid_price IS NOT NULL AND best_bid_qty IS NOT NULL AND best_ask_price IS NOT NULL AND best_ask_qty IS NOT NULL
)
SELECT DISTINCT ON (ingestion_timestamp, symbol, update_id)
       ingestion_timestamp, symbol, update_id, best_bid_price, best_bid_qty, best_ask_price, best_ask_qty
FROM valid ORDER BY ingestion_timestamp, symbol, update_id, publish_time, bus_partition, bus_offset
