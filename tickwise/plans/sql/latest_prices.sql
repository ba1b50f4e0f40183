-- Last positive price per symbol with its ticker.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) topic, bus_partition, bus_offset, publish_time, value
  FROM bus_records WHERE topic IN ('ticks.trades', 'ticks.quotes') AND json_valid(value) AND json_type(value) = 'OBJECT'
), live AS (
  SELECT topic, bus_partition, bus_offset, publish_time AS time,
         upper(coalesce(nullif(value ->> 's', ''), nullif(value ->> 'symbol', ''), 'UNKNOWN')) AS symbol,
         TRY_CAST(coalesce(nullif(value ->> 'p', ''), nullif(value ->> 'b', ''), nullif(value ->> 'price', ''), '0') AS DECIMAL(20,8)) AS price
  FROM rec
), ticks AS (SELECT * FROM live WHERE price IS NOT NULL)
SELECT symbol, regexp_replace(symbol, 'USDT$', '') AS ticker,
       arg_max(price, (time, bus_partition, bus_offset, topic)) AS price, max(time) AS as_of
FROM ticks WHERE price > 0 GROUP BY symbol
