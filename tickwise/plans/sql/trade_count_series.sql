-- Trade count per window with one column per chart symbol.
SELECT window_start,
       max(trade_count) FILTER (WHERE symbol = 'KRLUSDT') AS KRLUSDT,
       max(trade_count) FILTER (WHERE symbol = 'VEXUSDT') AS VEXUSDT,
       max(trade_count) FILTER (WHERE symbol = 'MOAUSDT') AS MOAUSDT
FROM trade_metrics
WHERE window_start BETWEEN TIMESTAMPTZ '2025-03-10 01:00:00+00' AND TIMESTAMPTZ '2025-03-10 01:30:00+00'
  AND symbol IN ('KRLUSDT', 'VEXUSDT', 'MOAUSDT')
GROUP BY window_start
