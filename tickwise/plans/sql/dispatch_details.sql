-- One row per delivered or failed recipient of an existing dispatch.
WITH d AS (SELECT DISTINCT ON (dispatch_id, position) * FROM deliveries)
SELECT d.dispatch_id, d.position, d.email, p.subject,
       CASE WHEN d.status = 'sent' THEN 'delivered' ELSE 'failed' END AS outcome,
       CASE WHEN d.status = 'sent' THEN NULL ELSE d.error END AS error
FROM d JOIN dispatches p ON p.dispatch_id = d.dispatch_id
