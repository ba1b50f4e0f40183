-- One history row per dispatch with deliveries.
WITH d AS (SELECT DISTINCT ON (dispatch_id, position) * FROM deliveries),
f AS (
  SELECT dispatch_id,
         coalesce(list(email ORDER BY position) FILTER (WHERE status = 'sent'), []) AS sent_to,
         coalesce(list({'email': email, 'error': error} ORDER BY position) FILTER (WHERE status <> 'sent'), []) AS errors,
         count(*) FILTER (WHERE status = 'sent')::INTEGER AS count
  FROM d GROUP BY dispatch_id
)
SELECT p.dispatch_id AS id, p.requested_at AS ts, p.signal_name, p.subject, p.message, f.sent_to, f.errors, f.count
FROM dispatches p JOIN f ON f.dispatch_id = p.dispatch_id
