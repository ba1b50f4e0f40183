-- Topic, key and receipt stamp of every parsable frame.
WITH f AS (
  SELECT frame_id, received_at, frame, coalesce(frame ->> 'stream', '') AS stream,
         CASE WHEN json_exists(frame, '$.data') AND json_type(frame, '$.data') <> 'NULL' THEN frame -> 'data' ELSE frame::JSON END AS payload
  FROM ws_frames WHERE json_valid(frame) AND json_type(frame) = 'OBJECT'
)
SELECT frame_id,
       CASE WHEN stream LIKE '%@bookTicker' THEN 'ticks.quotes' ELSE 'ticks.trades' END AS topic,
       coalesce(payload ->> 's', upper(split_part(stream, '@', 1))) AS msg_key,
       received_at AS ingestion_timestamp
FROM f
