-- Rejected tick records per topic, failing column and hour of publish time.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) topic, publish_time,
         CASE WHEN json_valid(value) THEN value END AS raw
  FROM bus_records WHERE topic IN ('ticks.trades', 'ticks.quotes')
), obj AS (
  SELECT topic, publish_time, coalesce(json_type(raw) = 'OBJECT', false) AS ok,
         CASE WHEN json_type(raw) = 'OBJECT' THEN raw END AS value
  FROM rec
), r AS (
  SELECT topic, date_trunc('hour', publish_time) AS hour,
    CASE WHEN NOT ok THEN ['json']
         WHEN topic = 'ticks.trades' THEN list_filter([
           CASE WHEN TRY_CAST(value ->> 'T' AS BIGINT) IS NULL THEN 'event_time' END,
           CASE WHEN value ->> 's' IS NULL THEN 'symbol' END,
           CASE WHEN (CASE WHEN coalesce(value ->> 'e', 'trade') = 'trade' THEN TRY_CAST(value ->> 't' AS BIGINT)
                           ELSE TRY_CAST(value ->> 'a' AS BIGINT) END) IS NULL THEN 'trade_id' END,
           CASE WHEN TRY_CAST(value ->> 'p' AS DECIMAL(20,8)) IS NULL THEN 'price' END,
           CASE WHEN TRY_CAST(value ->> 'q' AS DECIMAL(20,8)) IS NULL THEN 'quantity' END,
           CASE WHEN TRY_CAST(value ->> 'm' AS BOOLEAN) IS NULL THEN 'is_buyer_maker' END,
           CASE WHEN TRY_CAST(value ->> 'ingestion_timestamp' AS TIMESTAMPTZ) IS NULL THEN 'ingestion_timestamp' END], lambda x: x IS NOT NULL)
         ELSE list_filter([
           CASE WHEN TRY_CAST(value ->> 'ingestion_timestamp' AS TIMESTAMPTZ) IS NULL THEN 'ingestion_timestamp' END,
           CASE WHEN value ->> 's' IS NULL THEN 'symbol' END,
           CASE WHEN TRY_CAST(value ->> 'u' AS BIGINT) IS NULL THEN 'update_id' END,
           CASE WHEN TRY_CAST(value ->> 'b' AS DECIMAL(20,8)) IS NULL THEN 'best_bid_price' END,
           CASE WHEN TRY_CAST(value ->> 'B' AS DECIMAL(20,8)) IS NULL THEN 'best_bid_qty' END,
           CASE WHEN TRY_CAST(value ->> 'a' AS DECIMAL(20,8)) IS NULL THEN 'best_ask_price' END,
           CASE WHEN TRY_CAST(value ->> 'A' AS DECIMAL(20,8)) IS NULL THEN 'best_ask_qty' END], lambda x: x IS NOT NULL)
    END AS reasons
  FROM obj
)
SELECT topic, hour, reason, count(*) AS records
FROM (SELECT topic, hour, unnest(reasons) AS reason FROM r) GROUP BY ALL
