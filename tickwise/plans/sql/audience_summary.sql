-- Per group: existing distinct members, distinct signals; global totals repeated.
WITH mem AS (
  SELECT g.group_id, count(DISTINCT g.member_id) AS n
  FROM (SELECT id AS group_id, unnest(member_ids) AS member_id FROM groups) g JOIN members m ON m.id = g.member_id
  GROUP BY g.group_id
)
SELECT g.id AS group_id, coalesce(mem.n, 0)::INTEGER AS members, len(list_distinct(coalesce(g.signal_ids, [])))::INTEGER AS signals,
       (SELECT count(*) FROM signals WHERE enabled) AS active_signals,
       (SELECT count(*) FROM signals WHERE NOT enabled) AS paused_signals,
       (SELECT count(*) FROM members) AS total_members, (SELECT count(*) FROM groups) AS total_groups
FROM groups g LEFT JOIN mem ON mem.group_id = g.id
