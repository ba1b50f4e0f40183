"""Trailing baselines and per-signal thresholds over the stored metric windows.

A window's baseline is the same symbol's windows that start in the preceding
five minutes, itself excluded; missing windows simply do not count. The frame
is a range window per (symbol, window length, hour bucket): each bucket also
receives a read-only copy of the previous bucket's last five minutes, so every
frame is complete while no partition holds more than an hour and five minutes
of one symbol's windows, however much of the table one symbol holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.numeric import exact_decimal, to_units

BASELINE_SECONDS = 300
VOLUME_MULTIPLIER = 2.0
VOLATILITY_MULTIPLIER = 2.0
SPREAD_MULTIPLIER = 3.0

# Alerts and receivers of one signal that meet in one step of a fan-out, about.
BLOCK_ROWS = 1000


BUCKET_SECONDS = 3600


def _trailing(keys: list[str], seconds: int = BASELINE_SECONDS) -> Window:
    return (Window.partitionBy(*keys, "_bucket").orderBy(F.unix_micros(F.col("window_start")))
            .rangeBetween(-seconds * 1_000_000, -1))


def with_halo(df: DataFrame, seconds: int = BASELINE_SECONDS, bucket: int = BUCKET_SECONDS) -> DataFrame:
    """Rows tagged with their hour ``_bucket`` (``_own`` true), plus copies of each bucket's last
    ``seconds`` tagged with the next bucket (``_own`` false), which only serve as frame members."""
    assert seconds < bucket
    start = F.unix_seconds(F.col("window_start"))
    b = F.floor(start / F.lit(bucket))
    own = df.withColumn("_bucket", b).withColumn("_own", F.lit(True))
    halo = (df.filter(start - F.floor(start / F.lit(bucket)) * F.lit(bucket) >= F.lit(bucket - seconds))
            .withColumn("_bucket", b + 1).withColumn("_own", F.lit(False)))
    return own.unionByName(halo)


def _exceeds_mean(value: str, keys: list[str], multiplier: float, seconds: int) -> tuple:
    """(baseline mean as double, exact ``value * count > multiplier * sum`` flag) over the trailing frame."""
    frame = _trailing(keys, seconds)
    units = to_units(F.col(value))
    n = F.count(value).over(frame)
    total = F.sum(units).over(frame)
    flag = F.coalesce(
        F.when(F.col(value).isNotNull() & (n > 0),
               F.try_multiply(units, n.cast("decimal(20,0)")) > exact_decimal(multiplier) * total),
        F.lit(False))
    baseline = F.avg(F.col(value).cast("double")).over(frame)
    return baseline, flag


def volume_spikes(trade_m: DataFrame, multiplier: float = VOLUME_MULTIPLIER,
                  seconds: int = BASELINE_SECONDS) -> DataFrame:
    """Flag windows whose volume exceeds ``multiplier`` times the trailing mean volume."""
    baseline, flag = _exceeds_mean("total_volume", ["symbol", "window_seconds"], multiplier, seconds)
    return (with_halo(trade_m, seconds)
            .select("window_start", "symbol", "window_seconds", "_own",
                    baseline.alias("baseline"), flag.alias("volume_spike"))
            .filter("_own").drop("_own"))


def relative_volatility(trade_m: DataFrame, multiplier: float = VOLATILITY_MULTIPLIER,
                        seconds: int = BASELINE_SECONDS) -> DataFrame:
    """Flag windows whose deviation exceeds ``multiplier`` times the trailing mean deviation."""
    baseline, flag = _exceeds_mean("price_stddev", ["symbol", "window_seconds"], multiplier, seconds)
    return (with_halo(trade_m, seconds)
            .select("window_start", "symbol", "window_seconds", "_own",
                    baseline.alias("baseline"), flag.alias("relative_alert"))
            .filter("_own").drop("_own"))


def relative_spread(spread_m: DataFrame, multiplier: float = SPREAD_MULTIPLIER,
                    seconds: int = BASELINE_SECONDS) -> DataFrame:
    """Flag windows whose mean spread exceeds ``multiplier`` times the trailing median, exactly.

    The frame holds at most ``seconds / window length`` values, so the
    median is taken exactly from the sorted frame values.
    """
    values = F.sort_array(F.collect_list("avg_spread").over(_trailing(["symbol"], seconds)))
    n = F.size(F.col("_vals"))
    lo = F.element_at(F.col("_vals"), ((n + 1) / 2).cast("int"))
    hi = F.element_at(F.col("_vals"), (n / 2).cast("int") + 1)
    median = F.when(n > 0, ((lo + hi) / F.lit(2)).cast("decimal(21,9)"))
    return (with_halo(spread_m, seconds).withColumn("_vals", values).filter("_own")
            .select("window_start", "symbol", median.alias("baseline"), "avg_spread")
            .select("window_start", "symbol", "baseline",
                    F.coalesce(F.col("avg_spread") > exact_decimal(multiplier) * F.col("baseline"),
                               F.lit(False)).alias("relative_warning")))


def signal_alerts(trade_m: DataFrame, spread_m: DataFrame, signals: DataFrame) -> DataFrame:
    """Stored windows that break their enabled signal's own thresholds.

    ``volatility``: deviation above ``threshold_vol``; ``spread``: mean spread
    above ``threshold_spread`` times the window's minimum. Thresholds are
    compared as decimals, so equal values never alert.
    """
    enabled = signals.filter(F.col("enabled")).select(
        F.col("id").alias("signal_id"), "symbol", "threshold_vol", "threshold_spread")
    vol = (trade_m.select("symbol", "window_start", "price_stddev")
           .join(enabled, "symbol")
           .filter(F.col("price_stddev") > F.col("threshold_vol").cast("decimal(20,8)"))
           .select(F.lit("volatility").alias("kind"), "symbol", "window_start", "signal_id",
                   F.col("price_stddev").alias("value"), F.col("threshold_vol").alias("threshold")))
    spr = (spread_m.select("symbol", "window_start", "avg_spread", "min_spread")
           .join(enabled, "symbol")
           .filter(F.col("avg_spread") > F.col("threshold_spread").cast("decimal(20,8)") * F.col("min_spread"))
           .select(F.lit("spread").alias("kind"), "symbol", "window_start", "signal_id",
                   F.col("avg_spread").alias("value"), F.col("threshold_spread").alias("threshold")))
    return vol.unionByName(spr)


def group_subscriptions(groups: DataFrame) -> DataFrame:
    """(group_id, signal_id) for each distinct id in a group's ``signal_ids``."""
    return groups.select(F.col("id").alias("group_id"),
                         F.explode(F.array_distinct("signal_ids")).alias("signal_id")).filter(
        F.col("signal_id").isNotNull())


def group_memberships(groups: DataFrame, members: DataFrame) -> DataFrame:
    """(group_id, member_id) for each distinct member id of a group that exists in ``members``."""
    links = groups.select(F.col("id").alias("group_id"),
                          F.explode(F.array_distinct("member_ids")).alias("member_id"))
    return links.join(members.select(F.col("id").alias("member_id")).distinct(), "member_id", "left_semi")


def route_alerts(alerts: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """Each alert fanned out to the existing members of every group subscribed to its signal."""
    reach = group_subscriptions(groups).join(group_memberships(groups, members), "group_id")
    return (alerts.select("kind", "symbol", "window_start", "signal_id")
            .join(reach, "signal_id")
            .select("kind", "symbol", "window_start", "group_id", "member_id"))


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Per signal, how many blocks of about ``BLOCK_ROWS`` its rows make."""
    return rows.groupBy("signal_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).cast("int").alias(name))


def fan_out(alerts: DataFrame, receivers: DataFrame) -> DataFrame:
    """Every alert with every receiver of its signal.

    The pairs outnumber both inputs by far, so they are made last and never shuffled: each side is cut into
    blocks per signal, and each pair of blocks is joined on its own. A signal with many alerts or receivers is
    thus spread over all tasks.
    """
    blocks = _blocks(alerts, "_alert_blocks").join(_blocks(receivers, "_receiver_blocks"), "signal_id")
    partitions = int(alerts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(*rows.columns), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return (rows.join(blocks, "signal_id")
                .select(*rows.columns, block.alias(own), every.alias(other))
                .repartition(partitions, "signal_id", "_alert_blocks", "_receiver_blocks"))

    return (dealt(receivers, "_receiver_blocks", "_alert_blocks")
            .join(dealt(alerts, "_alert_blocks", "_receiver_blocks"), ["signal_id", "_alert_blocks", "_receiver_blocks"])
            .drop("_alert_blocks", "_receiver_blocks"))


def alert_recipients(alerts: DataFrame, groups: DataFrame, members: DataFrame, *details: str) -> DataFrame:
    """One row per alert and reached member, however many groups lead there, with contact details.

    ``details`` names further columns of ``alerts`` to keep.
    """
    reach = (group_subscriptions(groups).join(group_memberships(groups, members), "group_id")
             .select("signal_id", "member_id").distinct())
    contacts = members.select(F.col("id").alias("member_id"), "email", "name")
    return (fan_out(alerts.select("kind", "symbol", "window_start", "signal_id", *details),
                    reach.join(contacts, "member_id"))
            .select("kind", "symbol", "window_start", "signal_id", "member_id", "email", "name", *details))
