"""Alerts of a frame capture against plain arithmetic, and the outbox of notifications against SQL."""

import datetime as dt
import math
import os
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.compare import assert_same
from tickwise.operators import capture, ingest, ticks
from tickwise.plans import audience
from tickwise.plans.sql import reference_sql
from tickwise.sources.tables import read_table

DATA = os.environ["TEST_DATA_DIR"]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_outbox_matches_reference_sql(spark, sf):
    root = os.path.join(DATA, sf)
    assert_same(audience.notification_outbox(spark, root), root, reference_sql()["notification_outbox"])


def _windows(rows, time, value, seconds):
    found = defaultdict(list)
    for row in rows:
        if row[time] is not None and row[value] is not None:
            at = row[time].replace(tzinfo=dt.timezone.utc).timestamp()
            found[row.symbol, int(at // seconds) * seconds].append(Fraction(row[value]))
    return found


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_capture_alerts_equal_exact_fractions(spark, sf):
    root = os.path.join(DATA, sf)
    tables = {name: read_table(spark, root, name) for name in ("ws_frames", "signals", "groups", "members")}
    records = ingest.ingest_ws_frames(tables["ws_frames"]).selectExpr("topic", "0 bus_partition", "frame_id bus_offset", "value")
    prices = _windows(ticks.parse_trade_ticks(records).collect(), "event_time", "price", 60)
    spreads = _windows(ticks.parse_quote_spreads(records).collect(), "ingestion_timestamp", "spread", 30)
    members = {row.id for row in tables["members"].collect()}
    groups = tables["groups"].collect()
    want = {}
    for signal in tables["signals"].filter("enabled").collect():
        reached = {m for g in groups if signal.id in (g.signal_ids or []) for m in g.member_ids or []} & members
        volatility, wide = (Fraction(repr(limit)) for limit in (signal.threshold_vol, signal.threshold_spread))
        for (symbol, start), values in prices.items():
            mean = sum(values) / len(values)
            variance = sum((v - mean) ** 2 for v in values) / len(values)
            if symbol == signal.symbol and variance > volatility ** 2:
                want["volatility", signal.id, start] = (math.sqrt(variance), len(reached))
        for (symbol, start), values in spreads.items():
            mean = sum(values) / len(values)
            if symbol == signal.symbol and mean > wide * min(values):
                want["spread", signal.id, start] = (float(mean), len(reached))
    rows = audience.replay_capture(spark, root).collect()
    got = {(r.kind, r.signal_id, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())): (r.value, r.recipients) for r in rows}
    assert got.keys() == want.keys() and len(got) == len(rows) > 0
    assert all(math.isclose(got[key][0], want[key][0], rel_tol=1e-9) and got[key][1] == want[key][1] for key in want)


def test_a_deviation_equal_to_the_threshold_is_no_alert(spark):
    """Two made-up trades at 1 and 5 deviate by exactly 2."""
    frames = [(k, 1, dt.datetime(2025, 3, 10), f'{{"stream":"abc@trade","data":{{"e":"trade","E":1741564800000,"s":"ABC","p":"{p}","q":"1"}}}}')
              for k, p in enumerate((1, 5))]
    table = spark.createDataFrame(frames, "frame_id long, conn_id int, received_at timestamp, frame string")
    signals = [(str(limit), "ABC", True, limit, 3.0) for limit in (1.99999999, 2.0, 2.1, -1.0)]
    found = capture.capture_alerts(table, spark.createDataFrame(
        signals, "id string, symbol string, enabled boolean, threshold_vol double, threshold_spread double")).collect()
    assert sorted(row.signal_id for row in found) == ["-1.0", "1.99999999"]
