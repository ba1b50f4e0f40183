-- Latency (stamp - E) and lag (publish - stamp) per symbol-minute of trade records, in ms.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) publish_time, value
  FROM bus_records WHERE topic = 'ticks.trades' AND json_valid(value) AND json_type(value) = 'OBJECT'
), r AS (
  SELECT value ->> 's' AS symbol, TRY_CAST(value ->> 'E' AS BIGINT) AS e_ms,
         TRY_CAST(value ->> 'ingestion_timestamp' AS TIMESTAMPTZ) AS stamp, publish_time
  FROM rec
), m AS (
  SELECT make_timestamp((e_ms // 60000) * 60000000) AS window_start, symbol,
         (epoch_us(stamp) - e_ms * 1000) / 1000.0 AS lat, (epoch_us(publish_time) - epoch_us(stamp)) / 1000.0 AS lag
  FROM r WHERE symbol IS NOT NULL AND e_ms IS NOT NULL AND stamp IS NOT NULL
)
SELECT window_start, symbol, count(*) AS records, avg(lat) AS avg_latency_ms, max(lat) AS max_latency_ms,
       avg(lag) AS avg_lag_ms, max(lag) AS max_lag_ms
FROM m GROUP BY ALL
