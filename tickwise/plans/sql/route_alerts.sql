-- Signal alerts fanned out to existing members of subscribed groups.
WITH alerts AS (
  SELECT 'volatility' AS kind, t.symbol, t.window_start, s.id AS signal_id
  FROM trade_metrics t JOIN signals s ON s.symbol = t.symbol AND s.enabled
  WHERE t.price_stddev > s.threshold_vol::DECIMAL(20,8)
  UNION ALL
  SELECT 'spread', p.symbol, p.window_start, s.id
  FROM spread_metrics p JOIN signals s ON s.symbol = p.symbol AND s.enabled
  WHERE p.avg_spread > s.threshold_spread::DECIMAL(20,8) * p.min_spread
), subs AS (
  SELECT DISTINCT id AS group_id, unnest(signal_ids) AS signal_id FROM groups
), mem AS (
  SELECT DISTINCT g.group_id, g.member_id
  FROM (SELECT id AS group_id, unnest(member_ids) AS member_id FROM groups) g
  JOIN members m ON m.id = g.member_id
)
SELECT a.kind, a.symbol, a.window_start, s.group_id, m.member_id
FROM alerts a JOIN subs s ON s.signal_id = a.signal_id JOIN mem m ON m.group_id = s.group_id
