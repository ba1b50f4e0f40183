-- Frames whose stream is a subscribed symbol and stream type.
WITH subs AS (
  SELECT DISTINCT lower(trim(symbol)) || '@' || t AS stream
  FROM signals, (VALUES ('trade'), ('aggTrade'), ('bookTicker')) v(t)
)
SELECT frame_id, frame ->> 'stream' AS stream FROM ws_frames
WHERE json_valid(frame) AND json_type(frame) = 'OBJECT' AND (frame ->> 'stream') IN (SELECT stream FROM subs)
