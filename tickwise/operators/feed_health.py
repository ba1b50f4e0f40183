"""How well the feed ran: outages of topics and symbols, and percentiles of its delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.candles import window_start
from tickwise.operators.live import LIVE_TIMEOUT_SECONDS, latency_records
from tickwise.sources.bus import POSITION, topic_records

#: Windows over which delays are reported: minutes, hours, days.
PERIODS = (60, 3600, 86400)
#: Size of the quantile sketches. The rank of their answers is then off by 0.2 percent at most, with 99 percent confidence.
SKETCH_SIZE = 2000


def feed_outages(records: DataFrame, timeout: int = LIVE_TIMEOUT_SECONDS) -> DataFrame:
    """Every silence of ``timeout`` seconds or more between two records of a topic, or of a symbol in both topics.

    ``records_before`` counts the feed's records since the outage before. Records are first reduced to a row per feed and
    second, which no outage can lie within. These rows are compared within hours, and an hour's first one with
    the end of the hours before, so that no task holds all of a feed.
    """
    seen = topic_records(records).select(*POSITION, "publish_time", "msg_key").distinct()
    feed = F.explode(F.array(F.struct(F.lit("topic").alias("scope"), F.col("topic").alias("feed")),
                             F.struct(F.lit("symbol").alias("scope"), F.col("msg_key").alias("feed"))))
    seconds = (seen.select("publish_time", feed.alias("f")).filter("f.feed is not null")
               .groupBy("f.scope", "f.feed", F.date_trunc("second", "publish_time").alias("second"))
               .agg(F.min("publish_time").alias("first"), F.max("publish_time").alias("last"), F.count(F.lit(1)).alias("n"))
               .withColumn("hour", F.date_trunc("hour", "second")))
    own = ["scope", "feed"]
    hours = seconds.groupBy(*own, "hour").agg(F.max("last").alias("end"), F.sum("n").alias("n"))
    before = Window.partitionBy(*own).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*own, "hour", F.max("end").over(before).alias("_end"), F.sum("n").over(before).alias("_n"))
    inside = Window.partitionBy(*own, "hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (seconds.withColumns({"_last": F.max("last").over(inside), "_count": F.sum("n").over(inside)})
            .join(hours, [*own, "hour"])
            .select(*own, F.coalesce("_last", "_end").alias("last_seen"), F.col("first").alias("resumed"),
                    (F.coalesce("_n", F.lit(0)) + F.coalesce("_count", F.lit(0))).alias("_before")))
    silence = F.unix_micros("resumed") - F.unix_micros("last_seen")
    outages = gaps.filter(silence >= timeout * 1_000_000)
    earlier = F.lag("_before", 1, 0).over(Window.partitionBy(*own).orderBy("resumed"))
    return outages.select(*own, "last_seen", "resumed",
                          (silence.cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(6,6)")).cast("decimal(18,6)")
                          .alias("silence_s"), (F.col("_before") - earlier).alias("records_before"))


def _quantile(sketch: str, share: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(share))


def latency_percentiles(records: DataFrame, periods: tuple[int, ...] = PERIODS, size: int = SKETCH_SIZE) -> DataFrame:
    """Median and 99th percentile of feed latency and bus lag per symbol over windows of several lengths.

    Each minute has a sketch of its delays, and longer windows merge the sketches of their minutes. ``periods`` are in
    seconds, whole multiples of the first one. A percentile is a value that occurred, with about the asked rank.
    """
    minutes = (latency_records(records)
               .groupBy(window_start(F.timestamp_millis("e_ms"), periods[0]).alias("start"), "symbol")
               .agg(F.count(F.lit(1)).alias("records"), F.kll_sketch_agg_double("latency", size).alias("latency"),
                    F.kll_sketch_agg_double("lag", size).alias("lag")))
    each = minutes.withColumn("window_seconds", F.explode(F.array(*map(F.lit, periods))))
    merged = (each.groupBy(window_start(F.col("start"), F.col("window_seconds")).alias("window_start"), "window_seconds", "symbol")
              .agg(F.sum("records").alias("records"), F.kll_merge_agg_double("latency", size).alias("latency"),
                   F.kll_merge_agg_double("lag", size).alias("lag")))
    return merged.select("window_start", "window_seconds", "symbol", "records",
                         *[_quantile(name, share).alias(f"{name}_{label}_ms")
                           for name in ("latency", "lag") for label, share in (("p50", 0.5), ("p99", 0.99))])
