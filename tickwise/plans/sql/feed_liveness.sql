-- Latest publish time up to 01:30 and whether it is under five seconds old.
SELECT max(publish_time) AS last_seen,
       coalesce(TIMESTAMPTZ '2025-03-10 01:30:00+00' - max(publish_time) < INTERVAL 5 SECOND, false) AS live
FROM bus_records WHERE topic IN ('ticks.trades', 'ticks.quotes') AND publish_time <= TIMESTAMPTZ '2025-03-10 01:30:00+00'
