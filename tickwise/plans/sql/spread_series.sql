-- Mean spread (5 places) per window with one column per chart symbol.
SELECT window_start,
       round(max(avg_spread) FILTER (WHERE symbol = 'KRLUSDT'), 5)::DECIMAL(20,5) AS KRLUSDT,
       round(max(avg_spread) FILTER (WHERE symbol = 'VEXUSDT'), 5)::DECIMAL(20,5) AS VEXUSDT,
       round(max(avg_spread) FILTER (WHERE symbol = 'MOAUSDT'), 5)::DECIMAL(20,5) AS MOAUSDT
FROM spread_metrics
WHERE window_start BETWEEN TIMESTAMPTZ '2025-03-10 01:00:00+00' AND TIMESTAMPTZ '2025-03-10 01:30:00+00'
  AND symbol IN ('KRLUSDT', 'VEXUSDT', 'MOAUSDT')
GROUP BY window_start
