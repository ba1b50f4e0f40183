"""Dashboard reports over the stored metric tables.

Each report reads only the metric tables, so the scan prunes to a few columns
and the time-range predicate reaches the Parquet reader. Top-k reports end in
``orderBy(...).limit(n)``, which Spark runs as a per-partition top-k followed
by one small merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numeric import round_half_up


def ts(value: str) -> Column:
    """A timestamp literal read as UTC whatever the session time zone."""
    text = value if ("+" in value[10:] or value.endswith("Z")) else value + "+00:00"
    return F.lit(text).cast("timestamp")


def in_range(col: str, start: str, end: str) -> Column:
    return F.col(col).between(ts(start), ts(end))


def current_vwap(trade_m: DataFrame, now: str, lookback_seconds: int = 120) -> DataFrame:
    """Latest VWAP (2 places) per symbol among windows starting after ``now - lookback``."""
    recent = trade_m.filter(F.col("window_start") > ts(now) - F.make_dt_interval(secs=F.lit(lookback_seconds)))
    latest = F.max_by(F.struct("window_start", "vwap"), F.col("window_start"))
    return (recent.groupBy("symbol").agg(latest.alias("l"))
            .select("symbol", F.col("l.window_start").alias("window_start"),
                    round_half_up(F.col("l.vwap"), 2).alias("vwap")))


def vwap_series(trade_m: DataFrame, start: str, end: str) -> DataFrame:
    """VWAP per stored window in range, 2 places, oldest first; gaps stay gaps."""
    return (trade_m.filter(in_range("window_start", start, end))
            .select("window_start", "symbol", round_half_up(F.col("vwap"), 2).alias("vwap"))
            .orderBy("window_start", "symbol"))


def _pivot(df: DataFrame, value: Column, start: str, end: str, symbols: list[str]) -> DataFrame:
    chosen = (df.filter(in_range("window_start", start, end) & F.col("symbol").isin(symbols))
              .select("window_start", "symbol", value.alias("v")))
    return (chosen.groupBy("window_start").pivot("symbol", symbols).agg(F.max("v"))
            .select("window_start", *symbols).orderBy("window_start"))


def trade_count_series(trade_m: DataFrame, start: str, end: str, symbols: list[str]) -> DataFrame:
    """Trade count per window, one column per chosen symbol (null where it has no window)."""
    return _pivot(trade_m, F.col("trade_count"), start, end, symbols)


def spread_series(spread_m: DataFrame, start: str, end: str, symbols: list[str]) -> DataFrame:
    """Mean spread (5 places) per window, one column per chosen symbol."""
    return _pivot(spread_m, round_half_up(F.col("avg_spread"), 5), start, end, symbols)


def volatility_timeline(trade_m: DataFrame, start: str, end: str) -> DataFrame:
    """Deviation where the volatility alert is set, null elsewhere; every window in range is kept."""
    return (trade_m.filter(in_range("window_start", start, end))
            .select("window_start", "symbol",
                    F.when(F.col("volatility_alert"), F.col("price_stddev")).alias("price_stddev"))
            .orderBy("window_start", "symbol"))


def anomaly_label() -> Column:
    vol, spike = F.col("volatility_alert"), F.col("volume_spike")
    return (F.when(vol & spike, F.lit("Volatility + Spike"))
            .when(vol, F.lit("Volatility"))
            .when(spike, F.lit("Volume Spike")))


def anomaly_events(trade_m: DataFrame, start: str, end: str, n: int = 100) -> DataFrame:
    """The newest ``n`` flagged trade windows in range with a readable label."""
    flagged = trade_m.filter(in_range("window_start", start, end)
                             & (F.col("volatility_alert") | F.col("volume_spike")))
    return (flagged.select("window_start", "symbol", anomaly_label().alias("label"),
                           round_half_up(F.col("vwap"), 2).alias("vwap"),
                           round_half_up(F.col("price_stddev"), 4).alias("price_stddev"),
                           "trade_count")
            .orderBy(F.col("window_start").desc(), F.col("symbol").asc()).limit(n))


def spread_warning_events(spread_m: DataFrame, start: str, end: str, n: int = 50) -> DataFrame:
    """The newest ``n`` warned spread windows in range, statistics to 5 places."""
    warned = spread_m.filter(in_range("window_start", start, end) & F.col("spread_warning"))
    return (warned.select("window_start", "symbol",
                          *[round_half_up(F.col(c), 5).alias(c) for c in ("avg_spread", "max_spread", "min_spread")])
            .orderBy(F.col("window_start").desc(), F.col("symbol").asc()).limit(n))


def latest_trades(trades: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest landed trades: time, symbol, id and price."""
    return (trades.select("event_time", "symbol", "trade_id", "price")
            .orderBy(F.col("event_time").desc(), F.col("symbol").asc(), F.col("trade_id").desc()).limit(n))


def latest_metrics(trade_m: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` newest trade windows with VWAP (2 places) and trade count."""
    return (trade_m.select("window_start", "symbol", round_half_up(F.col("vwap"), 2).alias("vwap"), "trade_count")
            .orderBy(F.col("window_start").desc(), F.col("symbol").asc()).limit(n))


def _flag_rows(trade_m: DataFrame, spread_m: DataFrame) -> DataFrame:
    """Trade and spread windows as one frame of (source, window_start, symbol, flags, values)."""
    trade = trade_m.select(F.lit("trade").alias("source"), "window_start", "symbol",
                           F.col("volatility_alert"), F.col("volume_spike"),
                           F.lit(None).cast("boolean").alias("spread_warning"),
                           F.col("trade_count"), F.col("vwap"),
                           F.lit(None).cast("decimal(20,8)").alias("avg_spread"))
    spread = spread_m.select(F.lit("spread").alias("source"), "window_start", "symbol",
                             F.lit(None).cast("boolean").alias("volatility_alert"),
                             F.lit(None).cast("boolean").alias("volume_spike"),
                             F.col("spread_warning"),
                             F.lit(None).cast("int").alias("trade_count"),
                             F.lit(None).cast("decimal(20,8)").alias("vwap"),
                             F.col("avg_spread"))
    return trade.unionByName(spread)


def recent_flag_counts(trade_m: DataFrame, spread_m: DataFrame, now: str, lookback_seconds: int = 300) -> DataFrame:
    """Windows starting after ``now - lookback`` with each flag, over all symbols; zero when none."""
    rows = _flag_rows(trade_m, spread_m).filter(
        F.col("window_start") > ts(now) - F.make_dt_interval(secs=F.lit(lookback_seconds)))
    return rows.agg(F.count_if(F.coalesce("volatility_alert", F.lit(False))).alias("volatility_alerts"),
                    F.count_if(F.coalesce("volume_spike", F.lit(False))).alias("volume_spikes"),
                    F.count_if(F.coalesce("spread_warning", F.lit(False))).alias("spread_warnings"))


def series_summary(trade_m: DataFrame, spread_m: DataFrame, start: str, end: str) -> DataFrame:
    """Per symbol over the range: total trades, last VWAP, last and mean spread."""
    rows = _flag_rows(trade_m, spread_m).filter(in_range("window_start", start, end))
    is_trade = F.col("source") == "trade"
    is_spread = F.col("source") == "spread"
    return rows.groupBy("symbol").agg(
        F.sum(F.when(is_trade, F.col("trade_count"))).cast("bigint").alias("trade_count_sum"),
        F.max_by(F.col("vwap"), F.when(is_trade, F.col("window_start"))).alias("vwap_last"),
        F.max_by(F.col("avg_spread"), F.when(is_spread, F.col("window_start"))).alias("spread_last"),
        F.avg(F.when(is_spread, F.col("avg_spread").cast("double"))).alias("spread_mean"))
