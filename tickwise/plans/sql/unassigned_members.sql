-- Members in no group.
SELECT id, name, email FROM members
WHERE id NOT IN (SELECT unnest(member_ids) FROM groups WHERE member_ids IS NOT NULL AND len(member_ids) > 0)
