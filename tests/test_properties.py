"""Laws that must hold on any input."""

import os

import pytest
from pyspark.sql import functions as F

from tickwise.operators import metrics
from tickwise.plans import market
from tickwise.sources.tables import read_table


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_vwap_lies_between_low_and_high_when_every_tick_is_valid(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    ticks = market.metric_ticks(read_table(spark, root, "bus_records"))
    clean = ticks.filter(F.col("price").isNotNull() & (F.col("qty") > 0))
    bad = metrics.trade_metrics(clean).filter(
        (F.col("vwap") < F.col("price_low")) | (F.col("vwap") > F.col("price_high")))
    assert bad.count() == 0
