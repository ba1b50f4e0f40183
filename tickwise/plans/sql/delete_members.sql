-- Members not named by a member delete request.
SELECT id, name, email, tags FROM members
WHERE id NOT IN (SELECT target_id FROM change_requests WHERE entity = 'member' AND action = 'delete' AND target_id IS NOT NULL)
