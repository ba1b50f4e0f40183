-- Alerts of enabled signals reaching existing members of subscribed groups, once per member.
WITH alerts AS (
  SELECT 'volatility' AS kind, t.symbol, t.window_start, s.id AS signal_id
  FROM trade_metrics t JOIN signals s ON s.symbol = t.symbol AND s.enabled
  WHERE t.price_stddev > s.threshold_vol::DECIMAL(20,8)
  UNION ALL
  SELECT 'spread', p.symbol, p.window_start, s.id
  FROM spread_metrics p JOIN signals s ON s.symbol = p.symbol AND s.enabled
  WHERE p.avg_spread > s.threshold_spread::DECIMAL(20,8) * p.min_spread
), reach AS (
  SELECT DISTINCT sg.signal_id, mg.member_id
  FROM (SELECT id AS group_id, unnest(signal_ids) AS signal_id FROM groups) sg
  JOIN (SELECT id AS group_id, unnest(member_ids) AS member_id FROM groups) mg ON mg.group_id = sg.group_id
)
SELECT a.kind, a.symbol, a.window_start, a.signal_id, m.id AS member_id, m.email, m.name
FROM alerts a JOIN reach r ON r.signal_id = a.signal_id JOIN members m ON m.id = r.member_id
