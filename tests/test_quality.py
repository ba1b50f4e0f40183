"""Data-quality jobs against their reference SQL."""

import os

import pytest

from tests.compare import assert_same
from tickwise.plans import quality
from tickwise.plans.sql import reference_sql


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["quarantine_summary", "metric_reconciliation"])
def test_quality_matches_reference_sql(spark, name, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(getattr(quality, name)(spark, root), root, reference_sql()[name])
