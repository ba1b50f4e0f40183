-- Candles of three lengths, each straight from the trades.
SELECT to_timestamp(floor(epoch(event_time))::BIGINT // s * s) AS window_start, symbol, s AS window_seconds,
       arg_min(price, (event_time, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (event_time, trade_id)) AS close, sum(quantity) AS volume,
       coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) AS buy_volume, count(*) AS trade_count
FROM (SELECT *, unnest([60, 300, 3600]) AS s FROM trades WHERE event_type = 'trade')
GROUP BY ALL
