-- Valid bus trades whose key is new to the trades table; the earliest record of a key wins.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) topic, bus_partition, bus_offset, publish_time, value
  FROM bus_records WHERE topic = 'ticks.trades' AND json_valid(value) AND json_type(value) = 'OBJECT'
), typed AS (
  SELECT publish_time, bus_partition, bus_offset, coalesce(value ->> 'e', 'trade') AS event_type,
         make_timestamp(TRY_CAST(value ->> 'T' AS BIGINT) * 1000) AS event_time,
         TRY_CAST(value ->> 'ingestion_timestamp' AS TIMESTAMPTZ) AS ingestion_timestamp,
         value ->> 's' AS symbol,
         CASE WHEN coalesce(value ->> 'e', 'trade') = 'trade' THEN TRY_CAST(value ->> 't' AS BIGINT)
              ELSE TRY_CAST(value ->> 'a' AS BIGINT) END AS trade_id,
         TRY_CAST(value ->> 'p' AS DECIMAL(20,8)) AS price, TRY_CAST(value ->> 'q' AS DECIMAL(20,8)) AS quantity,
         TRY_CAST(value ->> 'm' AS BOOLEAN) AS is_buyer_maker,
         CASE WHEN coalesce(value ->> 'e', 'trade') <> 'trade' THEN TRY_CAST(value ->> 'f' AS BIGINT) END AS first_trade_id,
         CASE WHEN coalesce(value ->> 'e', 'trade') <> 'trade' THEN TRY_CAST(value ->> 'l' AS BIGINT) END AS last_trade_id
  FROM rec
), valid AS (
  SELECT * FROM typed WHERE event_time IS NOT NULL AND ingestion_timestamp IS NOT NULL AND symbol IS NOT NULL
    AND trade_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND is_buyer_maker IS NOT NULL
), firsts AS (
  SELECT DISTINCT ON (event_time, symbol, trade_id) * FROM valid
  ORDER BY event_time, symbol, trade_id, publish_time, bus_partition, bus_offset
), inserted AS (
  SELECT event_time, ingestion_timestamp, symbol, event_type, trade_id, price, quantity, is_buyer_maker,
         first_trade_id, last_trade_id
  FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM trades t WHERE t.event_time = f.event_time AND t.symbol = f.symbol AND t.trade_id = f.trade_id)
)
SELECT * FROM inserted
