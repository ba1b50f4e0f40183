-- Recipients of valid dispatches without a successful attempt.
WITH d AS (SELECT dispatch_id, recipients, unnest(range(len(recipients))) AS position FROM dispatches
           WHERE regexp_matches(subject, '\S') AND regexp_matches(message, '\S')),
e AS (SELECT dispatch_id, position, recipients[position + 1] AS r FROM d WHERE recipients[position + 1].id IS NOT NULL),
a AS (SELECT DISTINCT ON (dispatch_id, position) * FROM deliveries)
SELECT e.dispatch_id, r.id AS recipient_id, min(e.position) AS position, arg_min(r.email, e.position) AS email,
       arg_min(r.name, e.position) AS name, count(*) FILTER (status <> 'sent') AS failures,
       max_by(error, (attempted_at, e.position)) FILTER (status <> 'sent') AS last_error
FROM e LEFT JOIN a ON a.dispatch_id = e.dispatch_id AND a.position = e.position
GROUP BY e.dispatch_id, r.id HAVING count(*) FILTER (status = 'sent') = 0
