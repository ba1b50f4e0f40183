"""Store compaction and alert notification timing."""

import datetime as dt
import os

from tests.compare import spark_rows
from tickwise.operators import alerts, baselines, landing
from tickwise.plans import audience
from tickwise.session import work_folder
from tickwise.sources import store
from tickwise.sources.tables import read_table
from tickwise.streaming.landing_stream import land_batch


def test_compaction_keeps_the_current_view(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder = work_folder(spark, "compact")
    stored = read_table(spark, root, "trade_metrics")
    store.write_batch(stored, os.path.join(folder, "a"), 0, "window_start")
    store.write_batch(stored.limit(50).withColumn("trade_count", stored["trade_count"] + 1),
                      os.path.join(folder, "a"), 1, "window_start")
    key = ["window_start", "symbol", "window_seconds"]
    before = store.current_view(spark, os.path.join(folder, "a"), "trade_metrics", key)
    store.compact(spark, os.path.join(folder, "a"), "trade_metrics", key, "window_start", os.path.join(folder, "b"))
    after = store.current_view(spark, os.path.join(folder, "b"), "trade_metrics", key)
    assert spark_rows(before) == spark_rows(after)
    assert before.count() == stored.count()


def test_retried_batch_supersedes_the_earlier_attempt(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder = work_folder(spark, "retry")
    trades = read_table(spark, root, "trades")
    store.write_batch(trades.limit(10), folder, 3, "event_time")
    store.write_batch(trades.limit(20), folder, 3, "event_time")
    assert store.read_store(spark, folder, "trades").count() == 20


def test_notifications_follow_the_episode(spark):
    t0 = dt.datetime(2024, 1, 1)
    states = ["pending", "pending", "firing", "firing", "normal", "normal"]
    rows = [("volatility", t0 + dt.timedelta(seconds=30 * i), s, t0 if s != "normal" else None)
            for i, s in enumerate(states)]
    df = spark.createDataFrame(rows, "rule string, tick timestamp, state string, run_start timestamp")
    got = sorted((r.status, r.notify_at, r.alertname) for r in alerts.alert_notifications(df).collect())
    fired = t0 + dt.timedelta(seconds=60)
    assert got == [("firing", fired + dt.timedelta(seconds=30), "Volatility Alert"),
                   ("resolved", fired + dt.timedelta(seconds=30 + 300), "Volatility Alert")]


def test_a_new_stream_adds_to_the_stores_and_repeats_nothing(spark):
    records = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "bus_records")
    middle = records.selectExpr("timestamp_micros(cast(avg(unix_micros(publish_time)) as bigint))").first()[0]
    early, late = records.filter(records["publish_time"] < middle), records.filter(records["publish_time"] >= middle)
    folder = work_folder(spark, "landing")
    assert folder.startswith("file:")
    land_batch(spark, early, folder, 0, "first")
    land_batch(spark, late, folder, 0, "second")
    land_batch(spark, early, folder, 1, "second")
    landed = store.read_store(spark, os.path.join(folder, "trades"), "trades").drop("batch_id", "day")
    assert spark_rows(landed) == spark_rows(landing.land_trades(records, None).inserted.select(*landed.columns))


def test_notices_name_the_whole_kind(spark, monkeypatch):
    kind = "price " * 40 + "spread"
    made = spark.createDataFrame([("Ann", "KRLUSDT", kind, dt.datetime(2025, 3, 10))],
                                 "name string, symbol string, kind string, window_start timestamp")
    monkeypatch.setattr(baselines, "alert_recipients", lambda *_: made)
    rows = audience.notify_subscribers(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    html = spark.read.parquet(*rows.inputFiles()).first().html
    assert f"P{kind[1:]} alert on KRLUSDT" in html


def test_notices_cover_all_stored_windows(spark):
    from tickwise.plans import reports
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert reports.stored_range(spark, root) == ("2025-03-09 22:30:00", "2025-03-10 01:30:00")
    got = [sorted(map(str, job(spark, root).collect())) for job in (reports.alert_notifications, reports.evaluate_and_notify_alerts)]
    assert got[0] == got[1] and got[0]
