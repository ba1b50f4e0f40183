"""Windowed trade and spread metrics with their anomaly flags.

Both aggregations are one ``groupBy(window, symbol)``: Spark combines partial
sums map-side, so a hot symbol never ships its raw ticks through the shuffle,
only one partial row per task and window. Sums are exact integers of 1e-8
units; VWAP, means and deviations are rounded half away from zero once.
The same functions serve batch jobs and streaming queries.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numeric import (HIGH, deviation_exceeds, exact_decimal, from_units, rounded_ratio_units,
                                        split_units, to_units, with_squared_deviation)

TRADE_WINDOW_SECONDS = 60
SPREAD_WINDOW_SECONDS = 30
VOLATILITY_THRESHOLD = 2.0
SPREAD_MULTIPLIER = 3.0

TRADE_METRIC_COLUMNS = ["window_start", "window_end", "symbol", "window_seconds", "trade_count",
                        "total_volume", "vwap", "price_high", "price_low", "price_stddev",
                        "volume_spike", "volatility_alert"]
SPREAD_METRIC_COLUMNS = ["window_start", "window_end", "symbol", "avg_spread", "max_spread",
                         "min_spread", "spread_warning"]


def _window(time_col: str, seconds: int) -> Column:
    return F.window(time_col, f"{seconds} seconds")


def trade_sums(ticks: DataFrame, time_col: str = "event_time", seconds: int = TRADE_WINDOW_SECONDS,
               price: str = "price", qty: str = "qty", window_col: str | None = None) -> DataFrame:
    """Exact per-window, per-symbol sums behind the trade metrics.

    ``n`` counts every tick, ``n_p`` those with a price. ``sum_q_u`` is the sum
    of sizes in 1e-8 units. Prices are split into a high part ``h`` and a low
    part ``l``, whose sums and sums of products hold for any price and number of ticks. ``_exact`` and ``_rough``
    are the squared deviation of ``with_squared_deviation``.
    """
    high, low = split_units(F.col(price))
    q_u = to_units(F.col(qty))
    window = F.col(window_col) if window_col else _window(time_col, seconds)
    sums = (ticks.groupBy(window.alias("w"), "symbol")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(price).alias("n_p"),
                 F.sum(q_u).alias("sum_q_u"),
                 F.sum(high * q_u).alias("sum_hq"), F.sum(low * q_u).alias("sum_lq"),
                 F.sum(high).alias("sum_h"), F.sum(low).alias("sum_l"),
                 F.sum(high * high).alias("sum_hh"), F.sum(high * low).alias("sum_hl"), F.sum(low * low).alias("sum_ll"),
                 F.max(price).alias("price_high"),
                 F.min(price).alias("price_low"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*")
            .drop("w"))
    return with_squared_deviation(sums)


def vwap_places(places: int) -> Column:
    """VWAP rounded half away from zero to ``places`` decimals, from the exact sums."""
    scale = Decimal(10) ** (8 - places)
    q = F.col("sum_q_u").cast("decimal(38,0)")
    whole = F.floor(F.try_divide(F.col("sum_hq"), q)).cast("decimal(13,0)")
    rest = (F.col("sum_hq") - whole * q) * F.lit(HIGH) + F.col("sum_lq")
    # Counted in 1e-8 units the whole part is a multiple of 1e10, so that rounding concerns the rest alone.
    return units_to_decimal(whole * F.lit(HIGH / scale) + rounded_ratio_units(rest, q * F.lit(scale)), places)


def units_to_decimal(units: Column, places: int) -> Column:
    """An integer count of 10^-places units as ``decimal(20,places)`` (exact)."""
    factor = F.lit(Decimal(1).scaleb(-places))
    return (units.cast("decimal(28,0)") * factor).cast(f"decimal(20,{places})")


def stddev_double() -> Column:
    """Population standard deviation of price as a double, from ``trade_sums``."""
    return F.when(F.col("n_p") > 0, F.sqrt(F.greatest("_rough", F.lit(0.0))) / (F.col("n_p").cast("double") * F.lit(1e8)))


def stddev_above(threshold: float) -> Column:
    """Whether the population price deviation exceeds ``threshold``; false when undefined."""
    return F.coalesce(F.when(F.col("n_p") > 0, deviation_exceeds(F.col("_exact"), F.col("_rough"), F.col("n_p"), threshold)), F.lit(False))


def trade_metrics_from_sums(sums: DataFrame, seconds: int = TRADE_WINDOW_SECONDS,
                            threshold: float = VOLATILITY_THRESHOLD) -> DataFrame:
    """The stored trade-metric row of each window: values to 8 places, flags from exact sums."""
    return sums.select(
        "window_start", "window_end", "symbol",
        F.lit(seconds).cast("int").alias("window_seconds"),
        F.col("n").cast("int").alias("trade_count"),
        from_units(F.col("sum_q_u")).alias("total_volume"),
        vwap_places(8).alias("vwap"),
        F.col("price_high").cast("decimal(20,8)").alias("price_high"),
        F.col("price_low").cast("decimal(20,8)").alias("price_low"),
        stddev_double().cast("decimal(20,8)").alias("price_stddev"),
        F.lit(False).alias("volume_spike"),
        stddev_above(threshold).alias("volatility_alert"))


def trade_metrics(ticks: DataFrame, time_col: str = "event_time", seconds: int = TRADE_WINDOW_SECONDS,
                  threshold: float = VOLATILITY_THRESHOLD, price: str = "price", qty: str = "qty") -> DataFrame:
    """Per tumbling window and symbol: count, volume, VWAP, high, low, population deviation, flags.

    Every tick counts; a null price still adds to the count and its size to
    the volume. ``volatility_alert`` is ``price_stddev > threshold``;
    ``volume_spike`` is false (trailing baselines are in ``baselines``).
    """
    return trade_metrics_from_sums(trade_sums(ticks, time_col, seconds, price, qty), seconds, threshold)


def spread_sums(quotes: DataFrame, time_col: str = "ingestion_timestamp",
                seconds: int = SPREAD_WINDOW_SECONDS, window_col: str | None = None) -> DataFrame:
    """Exact per-window, per-symbol spread count, sum (1e-8 units), maximum and minimum."""
    s_u = to_units(F.col("spread"), 21)
    window = F.col(window_col) if window_col else _window(time_col, seconds)
    return (quotes.groupBy(window.alias("w"), "symbol")
            .agg(F.count("spread").alias("n_s"),
                 F.sum(s_u).alias("sum_s_u"),
                 F.max("spread").alias("max_spread"),
                 F.min("spread").alias("min_spread"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*")
            .drop("w"))


def spread_metrics_from_sums(sums: DataFrame, multiplier: float = SPREAD_MULTIPLIER) -> DataFrame:
    """Stored spread-metric rows: mean, max, min to 8 places and the warning flag.

    ``spread_warning`` is ``sum > multiplier * min * count`` in exact decimals,
    the same as ``mean > multiplier * min`` without rounding the mean.
    """
    min_u = to_units(F.col("min_spread"), 21)
    bound = F.try_multiply(exact_decimal(multiplier) * min_u, F.col("n_s").cast("decimal(20,0)"))
    return sums.select(
        "window_start", "window_end", "symbol",
        from_units(rounded_ratio_units(F.col("sum_s_u"), F.col("n_s").cast("decimal(20,0)"))).alias("avg_spread"),
        F.col("max_spread").cast("decimal(20,8)").alias("max_spread"),
        F.col("min_spread").cast("decimal(20,8)").alias("min_spread"),
        F.coalesce(F.when(F.col("n_s") > 0, F.col("sum_s_u") > bound), F.lit(False)).alias("spread_warning"))


def spread_metrics(quotes: DataFrame, time_col: str = "ingestion_timestamp", seconds: int = SPREAD_WINDOW_SECONDS,
                   multiplier: float = SPREAD_MULTIPLIER) -> DataFrame:
    """Per tumbling window and symbol: mean, maximum and minimum spread, and the warning flag.

    Each quote update counts once; null spreads are ignored.
    """
    return spread_metrics_from_sums(spread_sums(quotes, time_col, seconds), multiplier)


def flag_trade_metrics(trade_m: DataFrame, threshold: float = VOLATILITY_THRESHOLD) -> DataFrame:
    """Recompute stored trade windows' flags: deviation above ``threshold``; spikes always false."""
    return trade_m.select(
        "window_start", "symbol", "window_seconds",
        F.lit(False).alias("volume_spike"),
        F.coalesce(F.col("price_stddev") > exact_decimal(threshold), F.lit(False)).alias("volatility_alert"))


def flag_spread_metrics(spread_m: DataFrame, multiplier: float = SPREAD_MULTIPLIER) -> DataFrame:
    """Recompute stored spread windows' warning: mean above ``multiplier`` times the window's minimum."""
    return spread_m.select(
        "window_start", "symbol",
        F.coalesce(F.col("avg_spread") > exact_decimal(multiplier) * F.col("min_spread"),
                   F.lit(False)).alias("spread_warning"))
