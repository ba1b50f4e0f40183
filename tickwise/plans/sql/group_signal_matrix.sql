-- Every group and signal pair with a subscribed flag.
SELECT g.id AS group_id, s.id AS signal_id, coalesce(list_contains(g.signal_ids, s.id), false) AS subscribed
FROM groups g, signals s
