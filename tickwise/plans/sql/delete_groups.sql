-- Groups not named by a group delete request.
SELECT id, name, member_ids FROM groups
WHERE id NOT IN (SELECT target_id FROM change_requests WHERE entity = 'group' AND action = 'delete' AND target_id IS NOT NULL)
