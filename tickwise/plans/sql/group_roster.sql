-- Each group's distinct, existing members.
SELECT DISTINCT g.group_id, g.member_id, m.name, m.email
FROM (SELECT id AS group_id, unnest(member_ids) AS member_id FROM groups) g JOIN members m ON m.id = g.member_id
