"""Physical plans: predicates reach the scan, days are pruned, batch operators stay in the JVM."""

import contextlib
import io
import os
import re

import pytest

from tickwise.plans import audience, feed, ingestion, landing, market, reports

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_range_scan_prunes_days_and_pushes_predicates(spark):
    plan = formatted(landing.scan_trades_range(spark, ROOT))
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "GreaterThanOrEqual(event_time" in plan and "In(symbol, [KRLUSDT,VEXUSDT])" in plan


def test_dashboard_reads_only_needed_columns(spark):
    plan = formatted(reports.current_vwap(spark, ROOT))
    assert "ReadSchema: struct<window_start:timestamp,symbol:string,vwap:decimal(20,8)>" in plan
    assert "GreaterThan(window_start" in plan


def test_metrics_aggregate_partially_before_the_shuffle(spark):
    plan = formatted(market.trade_metrics_batch(spark, ROOT))
    assert "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,ticks.trades)]" in plan


@pytest.mark.parametrize("job", [market.trade_metrics_batch, market.volatile_symbol_minutes,
                                 ingestion.normalize_trades, ingestion.reject_invalid_ticks, feed.feed_snapshots,
                                 reports.evaluate_alerts, reports.relative_spread, audience.notify_subscribers,
                                 audience.dispatch_log])
def test_batch_operators_have_no_python_evaluation(spark, job):
    plan = formatted(job(spark, ROOT))
    assert not any(node in plan for node in PYTHON_NODES)


def test_metric_streams_keep_only_bounded_state(spark):
    from tickwise.sources.kafka import file_bus_stream
    from tickwise.streaming import metric_streams

    bus = file_bus_stream(spark, os.path.join(ROOT, "bus_records.parquet"))
    for df in (metric_streams.trade_metric_updates(bus), metric_streams.spread_metric_updates(bus)):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        plan = buf.getvalue()
        dedups = [line for line in plan.splitlines() if "StreamingDeduplicate" in line]
        assert len(dedups) == 1 and "w#" in dedups[0] and "-T10000ms" in dedups[0]
        assert "EventTimeWatermark" in plan


@pytest.mark.parametrize("job", [market.trade_metrics_batch, market.spread_metrics_batch, ingestion.normalize_trades,
                                 ingestion.normalize_quotes, ingestion.reject_invalid_ticks, ingestion.mid_prices,
                                 feed.message_rates, feed.latest_prices, feed.feed_latency, feed.feed_liveness])
def test_json_text_is_never_shuffled(spark, job):
    sections = formatted(job(spark, ROOT)).split("\n\n")
    exchanges = [s for s in sections if re.match(r"\(\d+\) Exchange", s.strip())]
    assert exchanges and not any("value#" in s for s in exchanges)
