-- The 5 newest landed trades.
SELECT event_time, symbol, trade_id, price FROM trades
ORDER BY event_time DESC, symbol ASC, trade_id DESC LIMIT 5
