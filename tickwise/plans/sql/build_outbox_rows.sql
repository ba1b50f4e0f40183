-- Outbox rows without the rendered page: one per valid dispatch and distinct recipient, first position wins.
WITH v AS (
  SELECT * FROM dispatches
  WHERE len(recipients) > 0 AND regexp_matches(subject, '\S') AND regexp_matches(message, '\S')
), e AS (
  SELECT dispatch_id, subject, CASE WHEN coalesce(signal_name, '') = '' THEN 'Custom Alert' ELSE signal_name END AS signal_name,
         unnest(recipients) AS r, generate_subscripts(recipients, 1) - 1 AS position
  FROM v
)
SELECT DISTINCT ON (dispatch_id, r.id) dispatch_id, r.id AS recipient_id, position::INTEGER AS position,
       r.email AS email, r.name AS name, subject, signal_name
FROM e ORDER BY dispatch_id, r.id, position
