-- The latest quote at or before each trade's arrival.
WITH q AS (
  SELECT symbol, ingestion_timestamp AS t, max_by(best_bid_price, update_id) AS bid, max_by(best_ask_price, update_id) AS ask
  FROM book_ticker GROUP BY ALL
)
SELECT event_time, a.symbol, trade_id, price, q.t AS quote_time, bid, ask, abs(2 * price - (bid + ask)) AS effective_spread
FROM trades a ASOF LEFT JOIN q ON a.symbol = q.symbol AND a.ingestion_timestamp >= q.t
