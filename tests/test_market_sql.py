"""Market jobs against their reference SQL at two scales and on the odd tables."""

import os

import pytest

from tests.compare import assert_same
from tickwise.plans import market
from tickwise.plans.sql import reference_sql

JOBS = {
    "trade_metrics_batch": market.trade_metrics_batch,
    "volatile_symbol_minutes": market.volatile_symbol_minutes,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rebuild_from_trades_matches_reference_sql(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(market.rebuild_trade_metrics_from_trades(spark, root), root,
                reference_sql()["rebuild_trade_metrics_from_trades"])
