-- Position and kind of every decodable tick record.
SELECT DISTINCT topic, bus_partition, bus_offset, CASE WHEN topic = 'ticks.trades' THEN 'trade' ELSE 'quote' END AS kind
FROM bus_records
WHERE topic IN ('ticks.trades', 'ticks.quotes') AND json_valid(value) AND json_type(value) = 'OBJECT'
