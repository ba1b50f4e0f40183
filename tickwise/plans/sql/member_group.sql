-- Each member's first group in stored order.
WITH g AS (SELECT id, member_ids, row_number() OVER () AS ord FROM groups),
l AS (SELECT id AS group_id, ord, unnest(member_ids) AS member_id FROM g),
f AS (SELECT member_id, arg_min(group_id, ord) AS group_id FROM l GROUP BY member_id)
SELECT m.id AS member_id, f.group_id FROM members m LEFT JOIN f ON f.member_id = m.id
