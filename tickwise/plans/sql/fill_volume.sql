-- Single trades inside the id range of an aggregated trade are repeats.
WITH ranges AS (SELECT symbol, first_trade_id AS f, last_trade_id AS l FROM trades WHERE event_type = 'aggTrade' AND f <= l),
marked AS (
  SELECT date_trunc('minute', event_time) AS window_start, symbol, quantity,
         event_type = 'trade' AND EXISTS (FROM ranges r WHERE r.symbol = t.symbol AND t.trade_id BETWEEN r.f AND r.l) AS repeated
  FROM trades t WHERE event_type IN ('trade', 'aggTrade')
)
SELECT window_start, symbol, coalesce(sum(quantity) FILTER (NOT repeated), 0) AS volume,
       coalesce(sum(quantity) FILTER (repeated), 0) AS repeated_volume, count(*) FILTER (repeated) AS repeated_trades
FROM marked GROUP BY ALL
