"""Bus records played back as a stream, with and without stops."""

import os

import pytest

from tests.compare import assert_same, spark_rows
from tickwise.operators import metrics, ticks
from tickwise.plans import streams
from tickwise.plans.sql import reference_sql
from tickwise.session import work_folder
from tickwise.sources import playback
from tickwise.sources.tables import read_table
from tickwise.streaming import metric_streams, replay

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="module")
def half_hour(spark):
    """Records around midnight, in files that are split and ordered at random."""
    rows = read_table(spark, os.path.join(DATA, "sf0.01"), "bus_records")
    return rows.filter("publish_time between '2025-03-09 23:50:00' and '2025-03-10 00:05:00'").repartition(7)


def test_playback_matches_reference_sql(spark):
    root = os.path.join(DATA, "sf0.001")
    assert_same(streams.replay_bus(spark, root), root, reference_sql()["replay_bus"])


def test_stops_neither_lose_nor_move_records(spark, half_hour):
    whole = streams.play_records(half_hour, work_folder(spark, "played"))
    stopped = streams.play_records(half_hour.repartition(3), work_folder(spark, "stopped"), {0: "before", 2: "after", 3: "before", 15: "after"})
    assert whole.count() == half_hour.select("topic", "bus_partition", "bus_offset").distinct().count() > 0
    assert spark_rows(whole) == spark_rows(stopped)


def test_a_recording_without_records_plays_nothing(spark, half_hour):
    assert streams.play_records(half_hour.limit(0), work_folder(spark, "nothing")).count() == 0


def test_other_streams_run_on_the_playback(spark, half_hour):
    folder = work_folder(spark, "spreads")
    playback.record_playback(half_hour, f"{folder}/recording")
    bus = playback.playback_stream(spark, f"{folder}/recording").drop("batch", "position")
    assert replay.finish(metric_streams.start_spread_metric_stream(bus, f"{folder}/table", f"{folder}/ckpt", playback.WITHOUT_PAUSE),
                         endless=True)
    got = metric_streams.spread_metric_table(spark, f"{folder}/table")
    want = metrics.spread_metrics(ticks.parse_quote_spreads(half_hour).filter("ingestion_timestamp is not null"))
    start = "window_start between '2025-03-09 23:51:00' and '2025-03-10 00:04:00'"
    assert spark_rows(got.filter(start)) == spark_rows(want.filter(start).select(*got.columns)) != []
