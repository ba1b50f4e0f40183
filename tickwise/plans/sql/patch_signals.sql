-- Signals with, per field, the last non-null value among the patch requests.
WITH p AS (
  SELECT DISTINCT ON (request_id) request_id, received_at, target_id, body FROM change_requests
  WHERE entity = 'signal' AND action = 'patch'
), f AS (
  SELECT target_id,
    arg_max(TRY_CAST(json_extract(body, '$.enabled') AS BOOLEAN), (received_at, request_id)) FILTER (WHERE json_type(body, '$.enabled') NOT IN ('NULL')) AS enabled,
    arg_max(TRY_CAST(json_extract(body, '$.threshold_vol') AS DOUBLE), (received_at, request_id)) FILTER (WHERE json_type(body, '$.threshold_vol') NOT IN ('NULL')) AS threshold_vol,
    arg_max(TRY_CAST(json_extract(body, '$.threshold_spread') AS DOUBLE), (received_at, request_id)) FILTER (WHERE json_type(body, '$.threshold_spread') NOT IN ('NULL')) AS threshold_spread,
    arg_max(body ->> 'color', (received_at, request_id)) FILTER (WHERE json_type(body, '$.color') NOT IN ('NULL')) AS color
  FROM p GROUP BY target_id
)
SELECT s.id, s.symbol, coalesce(f.enabled, s.enabled) AS enabled, coalesce(f.threshold_vol, s.threshold_vol) AS threshold_vol,
       coalesce(f.threshold_spread, s.threshold_spread) AS threshold_spread, coalesce(f.color, s.color) AS color
FROM signals s LEFT JOIN f ON f.target_id = s.id
