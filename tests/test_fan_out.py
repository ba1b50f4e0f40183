"""Alerts fanned out to their receivers: every pair once, no shuffle of the pairs, small tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tickwise.operators import baselines, dispatch
from tickwise.plans import audience
from tickwise.schemas import TABLES

START = dt.datetime(2025, 3, 10)
WINDOWS, MEMBERS = 60, 50


def _made(spark, name, rows):
    """Rows made up for the test as table ``name``; columns that are not given are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in TABLES[name].names) for row in rows], TABLES[name])


@pytest.fixture
def tables(spark):
    ids = [f"m{i}" for i in range(MEMBERS)]
    return {"signals": _made(spark, "signals", [{"id": "s", "symbol": "KRLUSDT", "name": "K & L", "enabled": True}]),
            "members": _made(spark, "members", [{"id": m, "name": f"<{m}>", "email": f"{m}@example.com"} for m in ids]),
            "groups": _made(spark, "groups", [{"id": "g", "member_ids": ids[:30], "signal_ids": ["s"]},
                                              {"id": "h", "member_ids": [*ids[20:], "gone"], "signal_ids": ["s", "s"]}])}


@pytest.fixture
def alerts(spark):
    return spark.createDataFrame([("volatility", "KRLUSDT", START + dt.timedelta(minutes=i), "s") for i in range(WINDOWS)],
                                 "kind string, symbol string, window_start timestamp, signal_id string")


@pytest.fixture
def shuffled_joins(spark, monkeypatch):
    """Joins as on tables too large to broadcast, in blocks of a few rows."""
    monkeypatch.setattr(baselines, "BLOCK_ROWS", 7, raising=False)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _most_shuffled(df):
    """The most rows that one shuffle of the collected ``df`` wrote."""
    most, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif kind == "ShuffleExchangeExec":
            most = max(most, node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return most


def test_recipients_are_paired_without_a_shuffle_of_the_pairs(spark, tables, alerts, shuffled_joins):
    df = baselines.alert_recipients(alerts, tables["groups"], tables["members"])
    rows = df.collect()
    assert len(rows) == len({(r.window_start, r.member_id) for r in rows}) == WINDOWS * MEMBERS
    assert 0 < _most_shuffled(df) < WINDOWS * MEMBERS / 2


def test_repeated_alerts_and_members_are_dropped_before_the_fan_out(spark, tables, alerts, shuffled_joins):
    df = dispatch.alert_messages(alerts.union(alerts), tables["signals"], tables["groups"],
                                 tables["members"].union(tables["members"]))
    rows = df.collect()
    assert len(rows) == len({(r.window_start, r.member_id) for r in rows}) == WINDOWS * MEMBERS
    assert 0 < _most_shuffled(df) < WINDOWS * MEMBERS / 2
    first = next(r for r in rows if (r.window_start, r.member_id) == (START, "m7"))
    assert first.subject == "volatility alert: K & L"
    assert first.html == ("<!DOCTYPE html><html><body><h1>K &amp; L</h1><p>Hello &lt;m7&gt;,</p><p>volatility alert for KRLUSDT"
                          " in the window from 2025-03-10 00:00:00 UTC.</p></body></html>")


def test_stored_notices_take_little_room(spark, tables, tmp_path):
    windows = [{"symbol": "KRLUSDT", "window_start": START + dt.timedelta(minutes=i), "price_stddev": Decimal(5)} for i in range(400)]
    ids = [f"m{i}" for i in range(100)]
    made = {"trade_metrics": _made(spark, "trade_metrics", windows), "spread_metrics": _made(spark, "spread_metrics", []),
            "signals": tables["signals"].fillna({"threshold_vol": 2.0, "threshold_spread": 2.0}),
            "members": _made(spark, "members", [{"id": m, "name": m, "email": f"{m}@example.com"} for m in ids]),
            "groups": _made(spark, "groups", [{"id": "g", "member_ids": ids, "signal_ids": ["s"]}])}
    for name, table in made.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = audience.notify_subscribers(spark, str(tmp_path))
    assert rows.count() == 40_000
    stored = sum(os.path.getsize(file.removeprefix("file://")) for file in rows.inputFiles())
    assert stored < 10 * 40_000
