-- Trade payloads typed as trades rows (kind defaults to trade; id t or a by kind; time T).
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) topic, bus_partition, bus_offset, value
  FROM bus_records WHERE topic = 'ticks.trades' AND json_valid(value) AND json_type(value) = 'OBJECT'
), t AS (SELECT *, coalesce(value ->> 'e', 'trade') AS kind FROM rec)
SELECT topic, bus_partition, bus_offset,
       make_timestamp(TRY_CAST(value ->> 'T' AS BIGINT) * 1000) AS event_time,
       TRY_CAST(value ->> 'ingestion_timestamp' AS TIMESTAMPTZ) AS ingestion_timestamp,
       value ->> 's' AS symbol, kind AS event_type,
       CASE WHEN kind = 'trade' THEN TRY_CAST(value ->> 't' AS BIGINT) ELSE TRY_CAST(value ->> 'a' AS BIGINT) END AS trade_id,
       TRY_CAST(value ->> 'p' AS DECIMAL(20,8)) AS price, TRY_CAST(value ->> 'q' AS DECIMAL(20,8)) AS quantity,
       TRY_CAST(value ->> 'm' AS BOOLEAN) AS is_buyer_maker,
       CASE WHEN kind <> 'trade' THEN TRY_CAST(value ->> 'f' AS BIGINT) END AS first_trade_id,
       CASE WHEN kind <> 'trade' THEN TRY_CAST(value ->> 'l' AS BIGINT) END AS last_trade_id
FROM t
