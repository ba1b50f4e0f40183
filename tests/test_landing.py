"""Landing, upsert and store jobs against reference SQL, plus replay properties."""

import os

import pytest

from tests.compare import assert_same, spark_rows
from tickwise.operators import landing as ops
from tickwise.plans import market
from tickwise.plans.sql import reference_sql
from tickwise.sources.tables import read_table

NAMES = ["append_trades", "land_raw_ticks", "land_raw_quotes", "append_quotes", "scan_trades_range", "read_entities",
         "upsert_trade_metrics", "upsert_spread_metrics"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_spread_metrics_batch_matches_reference_sql(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(market.spread_metrics_batch(spark, root), root, reference_sql()["spread_metrics_batch"])


def test_appending_twice_inserts_nothing(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    records = read_table(spark, root, "bus_records")
    existing = read_table(spark, root, "trades")
    first = ops.land_trades(records, existing).inserted
    after = existing.unionByName(first.select(*existing.columns))
    assert ops.land_trades(records, after).inserted.count() == 0
    counts = ops.land_trades(records, existing).counts().collect()[0]
    assert counts["valid"] == counts["inserted"] + counts["skipped"]


def test_upsert_twice_equals_once(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    stored = read_table(spark, root, "trade_metrics")
    batch = market.trade_metrics_batch(spark, root)
    once = ops.upsert(stored, batch, ["window_start", "symbol", "window_seconds"])
    twice = ops.upsert(once, batch, ["window_start", "symbol", "window_seconds"])
    assert spark_rows(once) == spark_rows(twice)
    empty = ops.upsert(stored, batch.limit(0), ["window_start", "symbol", "window_seconds"])
    assert spark_rows(empty) == spark_rows(stored)
