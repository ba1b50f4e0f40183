"""Prefix scans over a whole table against brute force, with a hot order-key value and null values."""

import random

from pyspark.sql import functions as F

from tickwise.functions.ordering import global_sequence, prefix_sum, running_max_before


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(600):
        # A third of the rows share one order-key value; ties are broken by the unique id.
        key = 5 if i % 3 == 0 else rng.randint(0, 40)
        value = None if i % 17 == 0 else rng.randint(-50, 50)
        rows.append((key, i, value))
    return rows


def test_sequence_running_max_and_sum_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, id int, v int")
    order = sorted(rows, key=lambda r: (r[0], r[1]))
    want_seq = {r[1]: i + 1 for i, r in enumerate(order)}
    want_max, want_sum, best, total = {}, {}, None, 0
    for r in order:
        want_max[r[1]] = best
        if r[2] is not None:
            best = r[2] if best is None else max(best, r[2])
            total += r[2]
        want_sum[r[1]] = total
    got_seq = {r.id: r.seq for r in global_sequence(df, ["k", "id"], "seq", partitions=7).collect()}
    got_max = {r.id: r.m for r in running_max_before(df, ["k", "id"], "v", "m", partitions=7).collect()}
    summed = prefix_sum(df.withColumn("v", F.coalesce("v", F.lit(0))), ["k", "id"], "v", "s", partitions=7)
    got_sum = {r.id: r.s for r in summed.collect()}
    assert got_seq == want_seq
    assert got_max == want_max
    assert got_sum == want_sum
