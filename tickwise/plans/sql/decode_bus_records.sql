-- Distinct decodable tick records numbered in publish order.
WITH rec AS (
  SELECT DISTINCT ON (topic, bus_partition, bus_offset) topic, bus_partition, bus_offset, msg_key, value, publish_time
  FROM bus_records
  WHERE topic IN ('ticks.trades', 'ticks.quotes') AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT *, row_number() OVER (ORDER BY publish_time, topic, bus_partition, bus_offset) AS seq FROM rec
