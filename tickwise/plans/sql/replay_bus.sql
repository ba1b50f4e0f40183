SELECT topic, bus_partition, bus_offset, msg_key, value, publish_time,
       dense_rank() OVER (ORDER BY date_trunc('minute', publish_time)) - 1 AS batch,
       row_number() OVER (PARTITION BY date_trunc('minute', publish_time)
                          ORDER BY publish_time, topic, bus_partition, bus_offset) AS position
FROM (SELECT DISTINCT * FROM bus_records WHERE topic IN ('ticks.trades', 'ticks.quotes'))
