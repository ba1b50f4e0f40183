"""Landing typed ticks into the raw tables: validate, deduplicate, append.

The first write of a key wins. Within a batch that is the earliest record in
arrival order (publish time, then bus partition and offset), chosen by a
``min_by`` aggregate that combines map-side. A day-partitioned store is read
only on the days, and between the times, that the batch touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ticks import (QUOTE_COLUMNS, TRADE_COLUMNS, quote_fields, tick_reasons,
                                      trade_fields, with_payload)
from tickwise.sources.bus import ARRIVAL_ORDER, POSITION, QUOTES_TOPIC, TRADES_TOPIC, topic_records
from tickwise.sources.store import day_of, first_per_key

TRADE_KEY = ["event_time", "symbol", "trade_id"]
QUOTE_KEY = ["ingestion_timestamp", "symbol", "update_id"]


@dataclass
class Landing:
    """What one landing batch produced: rows to append, quarantined records and counts."""

    inserted: DataFrame
    quarantined: DataFrame
    valid: DataFrame

    def counts(self) -> DataFrame:
        """One row: valid records, inserted rows and skipped (duplicate) valid records."""
        tags = (self.valid.select(F.lit(1).alias("v"), F.lit(0).alias("i"))
                .unionByName(self.inserted.select(F.lit(0).alias("v"), F.lit(1).alias("i"))))
        return (tags.agg(F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("valid"),
                         F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("inserted"))
                .withColumn("skipped", F.col("valid") - F.col("inserted")))


def _typed(records: DataFrame, topic: str, fields: dict) -> DataFrame:
    parsed = with_payload(topic_records(records, [topic]))
    return parsed.select(*POSITION, *ARRIVAL_ORDER[:1], tick_reasons().alias("reasons"),
                         *[c.alias(n) for n, c in fields.items()]).distinct()


def typed_trades(records: DataFrame) -> DataFrame:
    """Distinct trade records typed as trades rows, with arrival order and rejection reasons."""
    return _typed(records, TRADES_TOPIC, trade_fields())


def typed_quotes(records: DataFrame) -> DataFrame:
    """Distinct quote records typed as book-ticker rows, with arrival order and rejection reasons."""
    return _typed(records, QUOTES_TOPIC, quote_fields())


def land(typed: DataFrame, existing: DataFrame | None, key: list[str], columns: list[str],
         time_col: str) -> Landing:
    """Valid rows whose key is new to ``existing`` and to earlier rows of the batch."""
    valid = typed.filter(F.size("reasons") == 0)
    quarantined = typed.filter(F.size("reasons") > 0).select(*POSITION, "reasons")
    order = ["publish_time", "bus_partition", "bus_offset"]
    firsts = first_per_key(valid.select(*columns, *order), key, order).select(*columns)
    if existing is not None:
        firsts = firsts.withColumn("_day", day_of(F.col(time_col)))
        if "day" in existing.columns:
            # One row per day of the batch, normally one or two.
            spans = firsts.groupBy("_day").agg(F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))).collect()
            touched = F.lit(False)
            for day, first, last in spans:
                touched |= (F.col("day") == day) & F.col(time_col).between(F.timestamp_micros(F.lit(first)),
                                                                          F.timestamp_micros(F.lit(last)))
            known = existing.filter(touched).select(F.col("day").alias("_day"), *key)
        else:
            known = existing.select(day_of(F.col(time_col)).alias("_day"), *key)
        firsts = firsts.join(known, ["_day", *key], "left_anti").drop("_day")
    return Landing(inserted=firsts, quarantined=quarantined, valid=valid)


def land_trades(records: DataFrame, existing: DataFrame | None) -> Landing:
    """Land trade records against the existing trades: the first write of (time, symbol, id) wins."""
    return land(typed_trades(records), existing, TRADE_KEY, TRADE_COLUMNS, "event_time")


def land_quotes(records: DataFrame, existing: DataFrame | None) -> Landing:
    """Land quote records: the first write of (stamp, symbol, update id) wins."""
    return land(typed_quotes(records), existing, QUOTE_KEY, QUOTE_COLUMNS, "ingestion_timestamp")


def upsert(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """The table after merging ``batch`` into ``stored`` by ``key``: batch rows replace stored ones."""
    both = (stored.withColumn("_src", F.lit(0))
            .unionByName(batch.select(*stored.columns).withColumn("_src", F.lit(1))))
    values = [c for c in stored.columns if c not in key]
    pick = F.max_by(F.struct(*values), F.col("_src"))
    return both.groupBy(*key).agg(pick.alias("_row")).select(*key, "_row.*").select(*stored.columns)
