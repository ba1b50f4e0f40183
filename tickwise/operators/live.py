"""Live feed view over both bus topics: per-second rates, carried prices and liveness.

Every record is reduced first to one row per (second, symbol), so the
per-second snapshot never ships raw records through a shuffle. Values that
carry across quiet seconds are expanded over their validity interval
(a symbol's price holds from one change to the next) instead of being
forwarded through one global ordered window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.json import text_field, with_object
from tickwise.functions.numeric import to_price
from tickwise.operators.dashboard import ts
from tickwise.functions.time import millis_to_timestamp
from tickwise.sources.bus import POSITION, TRADES_TOPIC, topic_records

LIVE_TIMEOUT_SECONDS = 5


def _second() -> Column:
    return F.expr("INTERVAL 1 SECOND")


def _first_text(payload: Column, names: list[str]) -> Column:
    return F.coalesce(*[F.nullif(text_field(payload, n), F.lit("")) for n in names])


def normalize_live_ticks(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Any tick record as (time, symbol, price) for the live view.

    Symbol: upper-cased first non-empty of ``s``, ``symbol``, else UNKNOWN.
    Price: first non-empty of ``p``, ``b``, ``price``, else 0; a record whose
    price text is not a number is dropped. With ``distinct`` each bus
    position counts once (streams deduplicate within their window instead).
    """
    parsed = with_object(topic_records(records), "value", "_p").filter(F.col("_p").isNotNull())
    payload = F.col("_p")
    symbol = F.upper(F.coalesce(_first_text(payload, ["s", "symbol"]), F.lit("UNKNOWN")))
    price = to_price(F.coalesce(_first_text(payload, ["p", "b", "price"]), F.lit("0")))
    ticks = (parsed.select(*POSITION, F.col("publish_time").alias("time"), symbol.alias("symbol"),
                           price.alias("price"))
             .filter(F.col("price").isNotNull()))
    return ticks.distinct() if distinct else ticks


def message_rates(live: DataFrame) -> DataFrame:
    """Messages per (second, symbol)."""
    return (live.groupBy(F.date_trunc("second", "time").alias("second"), "symbol")
            .agg(F.count(F.lit(1)).alias("messages")))


def latest_prices(live: DataFrame) -> DataFrame:
    """Last positive price per symbol, with its ticker (symbol without a trailing USDT) and time."""
    order = F.struct("time", "bus_partition", "bus_offset", "topic")
    last = F.max_by(F.struct("price", "time"), order)
    return (live.filter(F.col("price") > 0).groupBy("symbol").agg(last.alias("l"))
            .select("symbol", F.regexp_replace("symbol", "USDT$", "").alias("ticker"),
                    F.col("l.price").alias("price"), F.col("l.time").alias("as_of")))


def second_stats(live: DataFrame) -> DataFrame:
    """One row per (second, symbol): count, latest time, and last positive price in that second."""
    positive = F.col("price") > 0
    order = F.when(positive, F.struct("time", "bus_partition", "bus_offset", "topic"))
    return (live.groupBy(F.date_trunc("second", "time").alias("second"), "symbol")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.max("time").alias("latest"),
                 F.max_by(F.when(positive, F.col("price")), order).alias("last_price")))


def second_grid(stats: DataFrame) -> DataFrame:
    """Every second from the first to the last second with a record, generated day by day."""
    bounds = stats.agg(F.min("second").alias("lo"), F.max("second").alias("hi"))
    days = bounds.select("lo", "hi", F.explode(F.sequence(F.date_trunc("day", "lo"), F.date_trunc("day", "hi"),
                                                          F.expr("INTERVAL 1 DAY"))).alias("d"))
    first = F.greatest("d", "lo")
    last = F.least(F.col("d") + F.expr("INTERVAL 86399 SECONDS"), F.col("hi"))
    return (days.repartition("d")
            .select(F.explode(F.sequence(first, last, _second())).alias("second")))


def carried_prices(stats: DataFrame) -> DataFrame:
    """(second, symbol, price): each symbol's last positive price held until it changes.

    Each price change covers the seconds up to the next change of the same
    symbol (or the last second of the feed), so the expansion is exactly as
    large as the snapshot output it feeds. The next change is found within
    (symbol, day) partitions, falling back to the first change of the
    symbol's next active day from a per-day summary, so no partition holds
    more than one day of one symbol.
    """
    changes = (stats.filter(F.col("last_price").isNotNull())
               .select("second", "symbol", "last_price", F.to_date("second").alias("_day")))
    last_second = stats.agg(F.max("second")).scalar()
    days = changes.groupBy("symbol", "_day").agg(F.min("second").alias("_first"))
    later = days.select("symbol", "_day", F.lead("_first").over(
        Window.partitionBy("symbol").orderBy("_day")).alias("_next_day_first"))
    nxt = F.lead("second").over(Window.partitionBy("symbol", "_day").orderBy("second"))
    spans = (changes.withColumn("_next", nxt).join(later, ["symbol", "_day"])
             .select("symbol", "last_price",
                     F.sequence("second",
                                F.coalesce(F.col("_next") - _second(), F.col("_next_day_first") - _second(),
                                           last_second),
                                _second()).alias("s")))
    return spans.select(F.explode("s").alias("second"), "symbol", F.col("last_price").alias("price"))


def feed_snapshots(live: DataFrame) -> DataFrame:
    """One snapshot per second: total rate, counts per symbol, carried prices, active symbols."""
    return snapshots_from_stats(second_stats(live))


def snapshots_from_stats(stats: DataFrame) -> DataFrame:
    """Snapshots from per-(second, symbol) stats (``second``, ``symbol``, ``n``, ``latest``, ``last_price``)."""
    per_second = stats.groupBy("second").agg(
        F.sum("n").cast("bigint").alias("total_per_sec"),
        F.map_from_entries(F.collect_list(F.struct("symbol", F.col("n").cast("bigint")))).alias("per_symbol"))
    prices = (carried_prices(stats).groupBy("second")
              .agg(F.map_from_entries(F.collect_list(F.struct("symbol", "price"))).alias("prices")))
    empty_counts = F.create_map().cast("map<string,bigint>")
    empty_prices = F.create_map().cast("map<string,decimal(20,8)>")
    snap = (second_grid(stats).join(per_second, "second", "left").join(prices, "second", "left")
            .select("second",
                    F.coalesce("total_per_sec", F.lit(0)).cast("bigint").alias("total_per_sec"),
                    F.coalesce("per_symbol", empty_counts).alias("per_symbol"),
                    F.coalesce("prices", empty_prices).alias("prices")))
    keys = F.array_sort(F.map_keys("per_symbol"))
    return snap.withColumn("active_symbols", keys).withColumn("active_count", F.size(keys))


def liveness_by_second(stats: DataFrame, timeout: int = LIVE_TIMEOUT_SECONDS) -> DataFrame:
    """(second, live): a record published within ``timeout`` seconds before the end of the second.

    Only the ``timeout`` seconds ending at a second can hold such a record, so
    each second's latest time is offered to those seconds alone.
    """
    latest = stats.groupBy("second").agg(F.max("latest").alias("latest"))
    offered = latest.select(
        F.explode(F.sequence(F.lit(0), F.lit(timeout - 1))).alias("k"), "second", "latest") \
        .select((F.col("second") + F.make_dt_interval(secs=F.col("k"))).alias("target"), "latest")
    end = F.col("target") + _second()
    return (offered.groupBy("target")
            .agg(F.max(F.when(end - F.col("latest") < F.make_dt_interval(secs=F.lit(timeout)), F.lit(True))).alias("live"))
            .select(F.col("target").alias("second"), F.coalesce("live", F.lit(False)).alias("live")))


def live_feed_monitor(live: DataFrame, timeout: int = LIVE_TIMEOUT_SECONDS) -> DataFrame:
    """Per-second snapshot with rates, carried prices and whether the feed was live."""
    return monitor_from_stats(second_stats(live), timeout)


def monitor_from_stats(stats: DataFrame, timeout: int = LIVE_TIMEOUT_SECONDS) -> DataFrame:
    """The live monitor rows from per-(second, symbol) stats."""
    snaps = snapshots_from_stats(stats)
    alive = liveness_by_second(stats, timeout)
    return (snaps.join(alive, "second", "left")
            .select("second", "total_per_sec", "per_symbol", "prices",
                    F.coalesce("live", F.lit(False)).alias("live")))


def feed_liveness(records: DataFrame, now: str, timeout: int = LIVE_TIMEOUT_SECONDS) -> DataFrame:
    """One row: the latest publish time up to ``now`` and whether it is under ``timeout`` s old."""
    seen = topic_records(records).filter(F.col("publish_time") <= ts(now))
    last = seen.agg(F.max("publish_time").alias("last_seen"))
    return last.select("last_seen", F.coalesce(
        ts(now) - F.col("last_seen") < F.make_dt_interval(secs=F.lit(timeout)), F.lit(False)).alias("live"))


def intraday_rate_series(snapshots: DataFrame) -> DataFrame:
    """Total rate by UTC day and second of day, labelled HH:MM."""
    s = F.col("second")
    return snapshots.select(
        F.to_date(s).alias("day"),
        (F.hour(s) * 3600 + F.minute(s) * 60 + F.second(s)).cast("int").alias("second_of_day"),
        F.date_format(s, "HH:mm").alias("label"), "total_per_sec")


def latency_records(records: DataFrame) -> DataFrame:
    """``symbol, e_ms, latency, lag`` of each trade record with a symbol, event time and stamp; delays in ms."""
    parsed = with_object(topic_records(records, [TRADES_TOPIC]), "value", "_p").filter(F.col("_p").isNotNull())
    payload = F.col("_p")
    e_ms = F.try_variant_get(payload, "$['E']", "bigint")
    stamp = text_field(payload, "ingestion_timestamp").try_cast("timestamp")
    rows = (parsed.select(*POSITION, text_field(payload, "s").alias("symbol"), e_ms.alias("e_ms"),
                          stamp.alias("stamp"), "publish_time")
            .filter(F.col("symbol").isNotNull() & millis_to_timestamp(F.col("e_ms")).isNotNull()
                    & F.col("stamp").isNotNull())
            .distinct())
    latency = (F.unix_micros("stamp") - F.col("e_ms") * 1000) / F.lit(1000.0)
    lag = (F.unix_micros("publish_time") - F.unix_micros("stamp")) / F.lit(1000.0)
    return rows.select("symbol", "e_ms", latency.alias("latency"), lag.alias("lag"))


def feed_latency(records: DataFrame, seconds: int = 60) -> DataFrame:
    """Per window of event time and symbol: exchange-to-ingestion latency and ingestion-to-bus lag (ms)."""
    width = seconds * 1000
    start = F.timestamp_millis(F.col("e_ms") - F.pmod(F.col("e_ms"), F.lit(width)))
    return (latency_records(records).select(start.alias("window_start"), "symbol", F.col("latency").alias("lat"), "lag")
            .groupBy("window_start", "symbol")
            .agg(F.count(F.lit(1)).alias("records"), F.avg("lat").alias("avg_latency_ms"),
                 F.max("lat").alias("max_latency_ms"), F.avg("lag").alias("avg_lag_ms"),
                 F.max("lag").alias("max_lag_ms")))
