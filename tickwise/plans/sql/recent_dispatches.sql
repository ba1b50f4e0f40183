-- The newest 200 history rows.
WITH d AS (SELECT DISTINCT ON (dispatch_id, position) * FROM deliveries),
f AS (
  SELECT dispatch_id, coalesce(list(email ORDER BY position) FILTER (WHERE status = 'sent'), []) AS sent_to,
         count(*) FILTER (WHERE status = 'sent')::INTEGER AS count
  FROM d GROUP BY dispatch_id
)
SELECT p.dispatch_id AS id, p.requested_at AS ts, p.signal_name, p.subject, f.sent_to, f.count
FROM dispatches p JOIN f ON f.dispatch_id = p.dispatch_id
ORDER BY ts DESC, id ASC LIMIT 200
