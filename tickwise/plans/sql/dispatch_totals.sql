-- Dispatches with deliveries, messages sent and failures.
WITH d AS (SELECT DISTINCT ON (dispatch_id, position) * FROM deliveries WHERE dispatch_id IN (SELECT dispatch_id FROM dispatches))
SELECT count(DISTINCT dispatch_id) AS dispatches, count(*) FILTER (WHERE status = 'sent') AS sent,
       count(*) FILTER (WHERE status <> 'sent') AS failed
FROM d
