"""Streaming jobs against the batch jobs over the same records, with and without stops."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tickwise.functions.ordering import running_max_before
from tickwise.operators import baselines, ticks
from tickwise.plans import feed, landing, market, reports, streams
from tickwise.session import work_folder
from tickwise.sources.tables import read_table
from tickwise.streaming import metric_streams, replay
from tests.compare import spark_rows

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _late_trade_windows(spark):
    late = feed.watermarked_trade_metrics(spark, ROOT).filter("dropped > 0")
    return late.select("window_start", "symbol")


def _late_spread_windows(spark):
    quotes = (ticks.parse_quote_spreads(read_table(spark, ROOT, "bus_records"), carry=("publish_time",))
              .filter("ingestion_timestamp is not null").withColumn("_e", F.unix_micros("ingestion_timestamp")))
    seen = running_max_before(quotes, ["publish_time", "bus_partition", "bus_offset"], "_e", "_seen")
    start = F.col("_e") - F.pmod(F.col("_e"), F.lit(30_000_000))
    return (seen.filter(start + 30_000_000 <= F.col("_seen") - 10_000_000)
            .select(F.timestamp_micros(start).alias("window_start"), "symbol").distinct())


@pytest.fixture(scope="module")
def trade_stream(spark):
    return streams.stream_trade_metrics(spark, ROOT)


@pytest.fixture(scope="module")
def spread_stream(spark):
    return streams.stream_spread_metrics(spark, ROOT)


def _same_on_time(stream, batch, late):
    key = ["window_start", "symbol"]
    got, want = (spark_rows(df.join(late, key, "left_anti").select(*batch.columns)) for df in (stream, batch))
    assert got and got == want


def test_trade_stream_equals_batch_outside_late_windows(spark, trade_stream):
    _same_on_time(trade_stream, market.trade_metrics_batch(spark, ROOT), _late_trade_windows(spark))


def test_spread_stream_equals_batch_outside_late_windows(spark, spread_stream):
    _same_on_time(spread_stream, market.spread_metrics_batch(spark, ROOT), _late_spread_windows(spark))


def test_stops_change_neither_table(spark, trade_stream, spread_stream):
    trades, spreads = streams.interrupted_metric_tables(spark, ROOT)
    assert spark_rows(trades) == spark_rows(trade_stream)
    assert spark_rows(spreads) == spark_rows(spread_stream)


def test_a_real_error_ends_the_wait(spark):
    def fail(batch, batch_id):
        raise ValueError("no such store")

    folder = work_folder(spark, "failing")
    query = metric_streams.start_trade_metric_stream(streams._bus(spark, ROOT, folder), folder, f"{folder}/ckpt",
                                                     streams.AVAILABLE_NOW, write=fail)
    with pytest.raises(StreamingQueryException, match="no such store"):
        replay.finish(query)


def test_streamed_spike_flags_follow_the_rule_on_the_final_table(spark, trade_stream):
    flags = streams.stream_volume_spikes(spark, ROOT)
    assert spark_rows(flags) == spark_rows(baselines.volume_spikes(trade_stream).select(*flags.columns))


def test_streamed_alert_states_equal_batch(spark):
    states = streams.stream_alert_states(spark, ROOT)
    assert spark_rows(states) == spark_rows(reports.alert_states(spark, ROOT).select(*states.columns))


def test_streamed_landing_equals_batch_landing_after_stops(spark):
    rows = streams.stream_raw_ticks(spark, ROOT, {1: "before", 4: "after"}).cache()
    trades = rows.filter("store = 'trades'").select("time", "symbol", "tick_id", "event_type", "price", "quantity")
    quotes = rows.filter("store = 'book_ticker'").select(
        "time", "symbol", "tick_id", "price", "quantity", "ask_price", "ask_quantity")
    assert spark_rows(trades) == spark_rows(landing.land_raw_ticks(spark, ROOT).select(
        "event_time", "symbol", "trade_id", "event_type", "price", "quantity"))
    assert spark_rows(quotes) == spark_rows(landing.land_raw_quotes(spark, ROOT))


def test_live_feed_stream_equals_batch_snapshots(spark):
    got = streams.live_feed_stream(spark, ROOT)
    assert spark_rows(got) == spark_rows(feed.feed_snapshots(spark, ROOT).select(*got.columns))
