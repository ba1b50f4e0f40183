-- Windows of the last five minutes before 01:30 with each flag.
SELECT (SELECT count(*) FROM trade_metrics WHERE volatility_alert AND window_start > TIMESTAMPTZ '2025-03-10 01:25:00+00') AS volatility_alerts,
       (SELECT count(*) FROM trade_metrics WHERE volume_spike AND window_start > TIMESTAMPTZ '2025-03-10 01:25:00+00') AS volume_spikes,
       (SELECT count(*) FROM spread_metrics WHERE spread_warning AND window_start > TIMESTAMPTZ '2025-03-10 01:25:00+00') AS spread_warnings
