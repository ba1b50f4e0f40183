-- Signals not named by a signal delete request.
SELECT id, symbol, enabled FROM signals
WHERE id NOT IN (SELECT target_id FROM change_requests WHERE entity = 'signal' AND action = 'delete' AND target_id IS NOT NULL)
