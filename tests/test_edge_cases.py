"""Hand-computed cases for the rules that are easy to get subtly wrong."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tickwise.operators import alerts, baselines, dashboard, dispatch, ingest, metrics, ticks

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


def _records(spark, payloads, topic="ticks.trades"):
    rows = [(topic, 0, i, None, p if isinstance(p, str) else json.dumps(p),
             dt.datetime(2024, 1, 1, 0, 5) + dt.timedelta(seconds=i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic string, bus_partition int, bus_offset long, msg_key string, "
                                       "value string, publish_time timestamp")


def _trade(price, qty, kind="trade", ms=5000, tid=1):
    body = {"e": kind, "E": T0 + ms, "s": "BTCUSDT", "p": price, "q": qty, "T": T0 + ms, "m": True,
            "ingestion_timestamp": "2024-01-01T00:00:06+00:00"}
    body["t" if kind == "trade" else "a"] = tid
    return body


def _metrics(spark, payloads):
    parsed = ticks.parse_trade_ticks(_records(spark, payloads))
    return metrics.trade_metrics(parsed.filter(F.col("event_time").isNotNull())).collect()


def test_vwap_and_population_deviation(spark):
    (row,) = _metrics(spark, [_trade("100", "1", tid=1), _trade("106", "2", tid=2), _trade("103", "1", tid=3)])
    assert (row.trade_count, row.total_volume, row.vwap) == (3, Decimal("4"), Decimal("103.75"))
    assert (row.price_high, row.price_low, row.price_stddev) == (Decimal("106"), Decimal("100"), Decimal("2.44948974"))
    assert row.volatility_alert and not row.volume_spike


def test_both_trade_kinds_count(spark):
    (row,) = _metrics(spark, [_trade("100", "1", tid=1), _trade("106", "2", tid=2), _trade("103", "1", tid=3),
                              _trade("106", "2", kind="aggTrade", tid=7)])
    assert (row.trade_count, row.total_volume, row.vwap, row.price_stddev) == (
        4, Decimal("6"), Decimal("104.5"), Decimal("2.48746859"))


def test_deviation_exactly_at_threshold_does_not_alert(spark):
    (one,) = _metrics(spark, [_trade("100", "1")])
    (two,) = _metrics(spark, [_trade("100", "1", tid=1), _trade("104", "1", tid=2)])
    assert one.price_stddev == 0 and not one.volatility_alert
    assert two.price_stddev == Decimal("2") and not two.volatility_alert


def test_null_price_counts_and_adds_its_size(spark):
    (row,) = _metrics(spark, [_trade("100", "1", tid=1), _trade("NaN", "1", tid=2)])
    assert (row.trade_count, row.total_volume, row.vwap) == (2, Decimal("2"), Decimal("50"))


def test_spread_warning_rule_with_zero_and_negative_minimums(spark):
    cases = {"a": ["1", "5"], "b": ["1", "6"], "c": ["0", "1"], "d": ["0", "0"], "e": ["-1", "-1"]}
    rows = [(sym, dt.datetime(2024, 1, 1, 0, 0, 1 + i), Decimal(s)) for sym, spreads in cases.items()
            for i, s in enumerate(spreads)]
    quotes = spark.createDataFrame(rows, "symbol string, ingestion_timestamp timestamp, spread decimal(21,8)")
    got = {r.symbol: r.spread_warning for r in metrics.spread_metrics(quotes).collect()}
    assert got == {"a": False, "b": True, "c": True, "d": False, "e": True}


def test_routing_without_at_sign_and_without_symbol(spark):
    # Made-up frames for the test.
    frames = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 1, 1), '{"stream":"ethusdt@depth","data":{"e":"depthUpdate"}}'),
         (2, 1, dt.datetime(2024, 1, 1), '{"stream":"bookTicker","data":{"u":1}}'),
         (3, 1, dt.datetime(2024, 1, 1), '{"stream":"btcusdt@bookTicker","data":{"s":"BTCUSDT","u":2}}'),
         (4, 1, dt.datetime(2024, 1, 1), '{"result":null,"id":1}'),
         (5, 1, dt.datetime(2024, 1, 1), '{"stream":"x@trade","da')],
        "frame_id long, conn_id int, received_at timestamp, frame string")
    got = {r.frame_id: (r.topic, r.msg_key) for r in ingest.route_messages(frames).collect()}
    assert got == {1: ("ticks.trades", "ETHUSDT"), 2: ("ticks.trades", "BOOKTICKER"),
                   3: ("ticks.quotes", "BTCUSDT"), 4: ("ticks.trades", "")}
    stamped = {r.frame_id: json.loads(r.value) for r in ingest.ingest_ws_frames(frames).collect()}
    assert stamped[3] == {"s": "BTCUSDT", "u": 2, "ingestion_timestamp": "2024-01-01T00:00:00.000000+00:00"}


def test_alert_hold_sequence(spark):
    start = dt.datetime(2024, 1, 1)
    conditions = [True, True, True, False, True]
    ev = spark.createDataFrame([("r", start + dt.timedelta(seconds=30 * i), c) for i, c in enumerate(conditions)],
                               "rule string, tick timestamp, condition boolean")
    got = [r.state for r in alerts.alert_states(ev).orderBy("tick").collect()]
    assert got == ["pending", "pending", "firing", "normal", "pending"]


def test_trailing_volume_spike(spark):
    vols = [10, 10, 10, 10, 10, 21]
    tm = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, i), "S", 60, Decimal(v)) for i, v in enumerate(vols)],
        "window_start timestamp, symbol string, window_seconds int, total_volume decimal(20,8)")
    got = [r.volume_spike for r in baselines.volume_spikes(tm).orderBy("window_start").collect()]
    assert got == [False, False, False, False, False, True]
    exact = tm.withColumn("total_volume", F.when(F.col("total_volume") == 21, F.lit(Decimal(20)).cast(
        "decimal(20,8)")).otherwise(F.col("total_volume")))
    assert not any(r.volume_spike for r in baselines.volume_spikes(exact).collect())


def test_lookback_boundary_is_excluded(spark):
    tm = spark.createDataFrame(
        [(dt.datetime(2025, 3, 10, 1, 28), "A", Decimal("1.005"), True, False, 1),
         (dt.datetime(2025, 3, 10, 1, 28, 30), "B", Decimal("2.004"), True, True, 1)],
        "window_start timestamp, symbol string, vwap decimal(20,8), volatility_alert boolean, volume_spike boolean, "
        "trade_count int")
    got = {r.symbol: r.vwap for r in dashboard.current_vwap(tm, "2025-03-10 01:30:00").collect()}
    assert got == {"B": Decimal("2.00")}
    sm = spark.createDataFrame([(dt.datetime(2025, 3, 10, 1, 25), "A", True, Decimal(1))],
                               "window_start timestamp, symbol string, spread_warning boolean, avg_spread decimal(20,8)")
    (counts,) = dashboard.recent_flag_counts(tm, sm, "2025-03-10 01:30:00").collect()
    assert (counts.volatility_alerts, counts.volume_spikes, counts.spread_warnings) == (2, 1, 0)


def test_history_keeps_newest_two_hundred(spark):
    log = spark.createDataFrame(
        [(f"d{i:03d}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), "", "s", [], 0) for i in range(201)],
        "id string, ts timestamp, signal_name string, subject string, sent_to array<string>, count int")
    kept = {r.id for r in dispatch.recent_dispatches(log).collect()}
    assert len(kept) == 200 and "d000" not in kept
