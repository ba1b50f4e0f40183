-- Silences of five seconds or more per topic and per symbol, from one ordered list of each feed's records.
WITH r AS (SELECT DISTINCT topic, bus_partition, bus_offset, publish_time, msg_key FROM bus_records WHERE topic IN ('ticks.trades', 'ticks.quotes')),
f AS (SELECT 'topic' AS scope, topic AS feed, publish_time AS t FROM r
      UNION ALL SELECT 'symbol', msg_key, publish_time FROM r WHERE msg_key IS NOT NULL),
g AS (SELECT *, lag(t) OVER w AS p, row_number() OVER w - 1 AS n FROM f WINDOW w AS (PARTITION BY scope, feed ORDER BY t))
SELECT scope, feed, p AS last_seen, t AS resumed, ((epoch_us(t) - epoch_us(p)) / 1000000.0)::DECIMAL(18, 6) AS silence_s,
       n - lag(n, 1, 0) OVER (PARTITION BY scope, feed ORDER BY t) AS records_before
FROM g WHERE t - p >= INTERVAL 5 SECOND
