"""Outages against their reference SQL; percentiles by the ranks of their values; messages still owed; stored collections."""

import bisect
import os
from collections import defaultdict

import pytest

from tests.compare import assert_same
from tickwise.operators.live import latency_records
from tickwise.plans import audience, feed
from tickwise.plans.sql import reference_sql
from tickwise.sources.tables import read_table


def _root(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [feed.feed_outages, audience.resume_dispatches])
def test_job_matches_reference_sql(spark, job, sf):
    assert_same(job(spark, _root(sf)), _root(sf), reference_sql()[job.__name__])


def test_percentiles_have_their_ranks(spark):
    root = _root("sf0.01")
    delays = defaultdict(list)
    for r in latency_records(read_table(spark, root, "bus_records")).collect():
        for seconds in (60, 3600, 86400):
            delays[seconds, r.e_ms // 1000 // seconds * seconds, r.symbol].append((r.latency, r.lag))
    found = feed.latency_percentiles(spark, root).selectExpr("*", "unix_seconds(window_start) AS start").collect()
    assert len(found) == len(delays)
    for r in found:
        own = delays[r.window_seconds, r.start, r.symbol]
        assert r.records == len(own)
        for k, name in enumerate(("latency", "lag")):
            values = sorted(pair[k] for pair in own)
            for label, share in (("p50", 0.5), ("p99", 0.99)):
                value = r[f"{name}_{label}_ms"]
                below, upto = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
                assert below < upto and below / len(own) <= share + 0.005 and upto / len(own) >= share - 0.005
