WITH alerts AS (
    SELECT 'volatility' AS kind, s.id AS signal_id, s.name AS signal, m.symbol, m.window_start
    FROM trade_metrics m JOIN signals s ON s.symbol = m.symbol AND s.enabled
    WHERE m.price_stddev > s.threshold_vol::DECIMAL(20,8)
    UNION
    SELECT 'spread', s.id, s.name, m.symbol, m.window_start
    FROM spread_metrics m JOIN signals s ON s.symbol = m.symbol AND s.enabled
    WHERE m.avg_spread::DECIMAL(38,16) > s.threshold_spread::DECIMAL(10,8) * m.min_spread
), reach AS (
    SELECT DISTINCT f.signal_id, m.id AS member_id, m.name, m.email
    FROM (SELECT unnest(signal_ids) AS signal_id, member_ids FROM groups) f
    JOIN members m ON list_contains(f.member_ids, m.id)
), shown AS (
    SELECT a.*, r.member_id, r.email,
           replace(replace(replace(replace(replace(coalesce(a.signal, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS title,
           replace(replace(replace(replace(replace(coalesce(r.name, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') AS who
    FROM alerts a JOIN reach r USING (signal_id)
)
SELECT kind, signal_id, symbol, window_start, member_id, email, kind || ' alert: ' || coalesce(signal, '') AS subject,
       '<!DOCTYPE html><html><body><h1>' || title || '</h1><p>Hello ' || who || ',</p><p>' || kind || ' alert for ' || symbol
       || ' in the window from ' || strftime(window_start, '%Y-%m-%d %H:%M:%S') || ' UTC.</p></body></html>' AS html
FROM shown
