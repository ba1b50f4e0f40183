"""Dashboard, alert and baseline jobs against their reference SQL."""

import os

import pytest

from tests.compare import assert_same
from tickwise.plans import reports
from tickwise.plans.sql import reference_sql

NAMES = ["flag_trade_metrics", "flag_spread_metrics", "recent_flag_counts", "series_summary", "current_vwap",
         "vwap_series", "trade_count_series", "spread_series", "volatility_timeline", "anomaly_events",
         "spread_warning_events", "latest_trades", "latest_metrics", "evaluate_alerts", "alert_states",
         "volume_spikes", "relative_volatility", "relative_spread", "signal_alerts", "route_alerts"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, name, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(getattr(reports, name)(spark, root), root, reference_sql()[name])
