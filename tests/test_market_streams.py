"""Market minutes and alert notices on streams, against batch results and a look at every tick."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.test_streams import _late_trade_windows
from tickwise.functions.ordering import running_max_before
from tickwise.operators import metrics, ticks
from tickwise.plans import market, streams
from tickwise.sources.tables import read_table
from tickwise.streaming import notice_stream

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
STEP = dt.timedelta(seconds=30)


def _late_quote_minutes(spark):
    quotes = (ticks.parse_quote_spreads(read_table(spark, ROOT, "bus_records"), carry=("publish_time",))
              .filter("ingestion_timestamp is not null").withColumn("_e", F.unix_micros("ingestion_timestamp")))
    seen = running_max_before(quotes, ["publish_time", "bus_partition", "bus_offset"], "_e", "_seen")
    start = F.col("_e") - F.pmod(F.col("_e"), F.lit(60_000_000))
    return seen.filter(start + 60_000_000 <= F.col("_seen") - 10_000_000).select(
        F.timestamp_micros(start).alias("window_start"), "symbol").distinct()


def test_market_minutes_equal_the_joined_batch_metrics_after_stops(spark):
    got = streams.stream_market_minutes(spark, ROOT, {1: "before", 3: "during", 5: "after"}).cache()
    trades = market.trade_metrics_batch(spark, ROOT).select("window_start", "symbol", "trade_count", "total_volume", "vwap")
    quotes = metrics.spread_metrics(ticks.parse_quote_spreads(read_table(spark, ROOT, "bus_records"))
                                    .filter("ingestion_timestamp is not null"), seconds=60)
    want = (trades.join(quotes.select("window_start", "symbol", "avg_spread", "min_spread", "max_spread"),
                        ["window_start", "symbol"], "full")
            .withColumn("spread_bps", F.expr("10000d * double(avg_spread) / nullif(double(vwap), 0d)")))
    late = _late_trade_windows(spark).union(_late_quote_minutes(spark)).cache()
    found, expected = (spark_rows(rows.join(late, ["window_start", "symbol"], "left_anti")) for rows in (got, want))
    assert found and found == expected
    assert got.count() == want.count()
    assert any(row[2] is None for row in found) and any(row[5] is None for row in found)


def _every_tick(starts):
    """Notices of one alert, found by looking at all its flagged windows at every half minute."""
    tick = min(starts).replace(second=0, microsecond=0)
    true_in_row, opened, first, last, notices = 0, None, None, None, []
    while tick <= max(starts) + dt.timedelta(minutes=2) or opened:
        seen = any(tick - dt.timedelta(minutes=1) < start <= tick for start in starts)
        true_in_row = true_in_row + 1 if seen else 0
        firing = true_in_row >= 3
        if opened is None and firing:
            opened = tick
        elif opened and first is None and tick == opened + STEP:
            if firing:
                first = last = tick
                notices.append((tick, "firing", opened))
            else:
                opened = None
        elif first and (tick - first) % dt.timedelta(minutes=5) == dt.timedelta(0):
            if not firing:
                notices.append((tick, "resolved", opened))
                opened = first = last = None
            elif tick - last >= dt.timedelta(hours=1):
                last = tick
                notices.append((tick, "firing", opened))
        tick += STEP
    return notices


def _expected(spark, root):
    starts = {}
    for rule, table, flag in (("volatility", "trade_metrics", "volatility_alert"), ("spread", "spread_metrics", "spread_warning")):
        for row in read_table(spark, root, table).filter(f"{flag} and window_start is not null").collect():
            starts.setdefault((rule, row.symbol), []).append(row.window_start)
    return sorted((*key, *notice) for key, times in starts.items() for notice in _every_tick(times))


def test_notices_equal_a_look_at_every_tick_after_stops(spark):
    want = _expected(spark, ROOT)
    rows = streams.notice_rows(spark, ROOT, {1: "after", 4: "before"}).collect()
    assert want and sorted(tuple(row)[:5] for row in rows) == want
    assert all(row.subject and row.summary and row.details for row in rows)


def test_alerts_follow_every_tick_on_made_up_windows():
    """Long, short, touching and uneven stretches of flagged windows, each seen one by one."""
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    for stretches in ([(0, 1)], [(0, 2)], [(0, 130)], [(0, 3), (5, 9)], [(0, 8), (9, 80), (200, 203)], [(1, 2), (3, 5), (6, 90)]):
        for shift in (0, 7, 30):
            starts = [start + dt.timedelta(minutes=m, seconds=shift) for a, b in stretches for m in range(a, b)]
            notices, alert = [], notice_stream.Alert()
            for at in starts:
                alert = notice_stream.see_window(alert, int(at.timestamp()) * 1_000_000, True, notices)
            notice_stream.look_until(alert, int((starts[-1] + dt.timedelta(minutes=20)).timestamp()) * 1_000_000, notices)
            want = [(int(a.timestamp()) * 1_000_000, status, int(b.timestamp()) * 1_000_000) for a, status, b in _every_tick(starts)]
            assert notices == want
