"""Which alerts a capture of raw frames raises, so that thresholds can be tried on past traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numeric import to_units
from tickwise.operators import ingest, ticks
from tickwise.operators.baselines import group_memberships, group_subscriptions
from tickwise.operators.metrics import spread_sums, stddev_double, trade_sums

_UNITS = 1e8


def _product(*factors: Column | str) -> Column:
    """Whole numbers multiplied exactly; null beyond 38 digits."""
    product = F.lit(1).cast("decimal(38,0)")
    for factor in factors:
        product = F.try_multiply(product, (F.col(factor) if isinstance(factor, str) else factor).cast("decimal(38,0)")).cast("decimal(38,0)")
    return product


def _in_units(threshold: str) -> Column:
    """A threshold as it prints, to 8 places, in units of the last one."""
    return to_units(F.col(threshold).cast("string").cast("decimal(20,8)"))


def capture_alerts(frames: DataFrame, signals: DataFrame) -> DataFrame:
    """Minutes of trades and half minutes of quotes in ``frames`` that break the thresholds of an enabled signal.

    Returns ``kind, signal_id, symbol, window_start, value, threshold``. Windows are judged by their exact sums, so a value equal to
    the threshold never alerts. A window without prices or spreads doesn't either. A frame counts by its ``frame_id``, so text that
    was received twice counts twice.
    """
    records = ingest.ingest_ws_frames(frames).select("topic", F.lit(0).alias("bus_partition"), F.col("frame_id").alias("bus_offset"), "value")
    enabled = signals.filter("enabled").select(F.col("id").alias("signal_id"), "symbol", "threshold_vol", "threshold_spread")
    trades = trade_sums(ticks.parse_trade_ticks(records).filter("event_time is not null")).join(enabled, "symbol")
    limit, n = _in_units("threshold_vol"), F.col("n_p")
    # Both sides are n^2 times a variance, in squared units of the eighth place.
    wide = F.coalesce(F.col("_exact") > _product(limit, limit, n, n),
                      F.col("_rough") > F.pow(limit.cast("double") * n, F.lit(2.0)))
    volatile = trades.filter((n > 0) & ((limit < 0) | wide)).select(
        F.lit("volatility").alias("kind"), "signal_id", "symbol", "window_start", stddev_double().alias("value"),
        F.col("threshold_vol").alias("threshold"))
    quotes = spread_sums(ticks.parse_quote_spreads(records).filter("ingestion_timestamp is not null")).join(enabled, "symbol")
    least = to_units(F.col("min_spread"), 21)
    total, bound = _product("sum_s_u", F.lit(int(_UNITS))), _product(_in_units("threshold_spread"), least, "n_s")
    apart = F.coalesce(total > bound, F.col("sum_s_u").cast("double") > F.col("threshold_spread") * least.cast("double") * F.col("n_s"))
    return volatile.unionByName(quotes.filter((F.col("n_s") > 0) & apart).select(
        F.lit("spread").alias("kind"), "signal_id", "symbol", "window_start",
        (F.col("sum_s_u").cast("double") / F.col("n_s") / F.lit(_UNITS)).alias("value"), F.col("threshold_spread").alias("threshold")))


def with_recipients(alerts: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """``alerts`` with ``recipients``: existing members of the groups that follow the alert's signal, each counted once."""
    reach = (group_subscriptions(groups).join(group_memberships(groups, members), "group_id")
             .groupBy("signal_id").agg(F.count_distinct("member_id").alias("recipients")))
    return (alerts.join(reach, "signal_id", "left").withColumn("recipients", F.coalesce("recipients", F.lit(0)).cast("bigint"))
            .select("kind", "signal_id", "symbol", "window_start", "value", "threshold", "recipients"))
