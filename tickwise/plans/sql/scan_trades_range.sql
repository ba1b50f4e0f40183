-- Trades of KRLUSDT and VEXUSDT between 23:50 and 00:10 inclusive.
SELECT * FROM trades WHERE symbol IN ('KRLUSDT', 'VEXUSDT')
  AND event_time BETWEEN TIMESTAMPTZ '2025-03-09 23:50:00+00' AND TIMESTAMPTZ '2025-03-10 00:10:00+00'
