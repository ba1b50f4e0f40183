-- Per-symbol dashboard series summary over 01:00-01:30.
WITH t AS (
  SELECT symbol, sum(trade_count)::BIGINT AS trade_count_sum, arg_max(vwap, window_start) AS vwap_last
  FROM trade_metrics WHERE window_start BETWEEN TIMESTAMPTZ '2025-03-10 01:00:00+00' AND TIMESTAMPTZ '2025-03-10 01:30:00+00'
  GROUP BY symbol
), s AS (
  SELECT symbol, arg_max(avg_spread, window_start) AS spread_last, avg(avg_spread::DOUBLE) AS spread_mean
  FROM spread_metrics WHERE window_start BETWEEN TIMESTAMPTZ '2025-03-10 01:00:00+00' AND TIMESTAMPTZ '2025-03-10 01:30:00+00'
  GROUP BY symbol
)
SELECT coalesce(t.symbol, s.symbol) AS symbol, trade_count_sum, vwap_last, spread_last, spread_mean
FROM t FULL OUTER JOIN s ON t.symbol = s.symbol
