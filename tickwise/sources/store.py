"""Day-partitioned Parquet stores with idempotent appends and keyed upserts.

A store is a folder holding one sub-folder per write attempt,
``batch_id=<n>/attempt=<id>``, each partitioned by ``day`` and sorted by
symbol and time inside its files, so Parquet statistics skip row groups of
other symbols. Nothing is ever deleted: a retried micro-batch writes a new
attempt, and readers open only the newest finished attempt of each batch, which
makes retries idempotent. An attempt's name ends with the id of the stream that
wrote it, as every stream counts its batches from 0. Readers see the union of all
batches (append stores) or the row written last per key (upsert stores). Long-running stores are
compacted by ``compact``, which writes the current view as the base batch of
a new store.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
DAY_COLUMN = "day"


def day_of(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, the partition column of every store."""
    return F.to_date(ts)


def stream_run(spark: SparkSession, checkpoint: str) -> Callable[[], str]:
    """A function that gives the id of the stream behind ``checkpoint``, once it has started.

    A restarted stream keeps its id; with a new checkpoint it has another.
    """
    @lru_cache
    def run() -> str:
        return json.loads(spark.read.text(os.path.join(checkpoint, "metadata")).first()[0])["id"]
    return run


def attempt_path(store: str, batch_id: int, run: str = "") -> str:
    """A new folder for one attempt of ``run`` at batch ``batch_id``; later attempts sort after earlier ones."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}_{run}"
    return os.path.join(store, f"{BATCH_COLUMN}={batch_id}", f"{ATTEMPT_COLUMN}={attempt}")


def write_attempt(df: DataFrame, store: str, batch_id: int, partition_cols: list[str] | None = None,
                  run: str = "") -> str:
    """Write ``df`` as a new attempt of batch ``batch_id`` without touching earlier attempts."""
    path = attempt_path(store, batch_id, run)
    writer = df.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return path


def write_batch(df: DataFrame, store: str, batch_id: int, time_col: str,
                sort_cols: list[str] | None = None, balanced: bool = True, run: str = "") -> str:
    """Write ``df`` as batch ``batch_id`` of ``store``, partitioned by the day of ``time_col``.

    With ``balanced`` rows are range-partitioned on (day, ``sort_cols``):
    write tasks stay balanced however many rows one day or symbol holds, and
    every file covers one sorted slice of a day (one sampling pass per write).
    Without it rows are hashed on (day, first sort column), which suits small
    writes such as per-trigger metric revisions. Writing the same batch id of
    the same ``run`` again adds a newer attempt that supersedes the earlier one,
    so retries are idempotent.
    """
    sort_cols = sort_cols or ["symbol", time_col]
    out = df.withColumn(DAY_COLUMN, day_of(F.col(time_col)))
    spread = (out.repartitionByRange(DAY_COLUMN, *sort_cols) if balanced
              else out.repartition(DAY_COLUMN, sort_cols[0]))
    ordered = spread.sortWithinPartitions(DAY_COLUMN, *sort_cols)
    return write_attempt(ordered, store, batch_id, [DAY_COLUMN], run)


def newest_attempts(spark: SparkSession, store: str) -> list[str]:
    """The folder of the newest finished attempt of each batch, from the folders' names alone."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(store, f"{BATCH_COLUMN}=*/{ATTEMPT_COLUMN}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    newest: dict[tuple[str, str], str] = {}
    for folder in sorted(os.path.dirname(mark.getPath().toString()) for mark in found or []):
        batch, attempt = folder.split("/")[-2:]
        newest[batch, attempt.partition("_")[2]] = folder
    return list(newest.values())


def read_attempts(spark: SparkSession, store: str, schema: T.StructType | str,
                  partition_cols: tuple[str, ...] = (DAY_COLUMN,)) -> DataFrame:
    """Every row of the newest attempt of each batch of ``store``, with ``batch_id``, ``attempt`` and partitions.

    A store that nothing has been written to has no rows.
    """
    base = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    extra = [T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(ATTEMPT_COLUMN, T.StringType())]
    extra += [T.StructField(c, T.DateType()) for c in partition_cols]
    schema = T.StructType([*base.fields, *extra])
    folders = newest_attempts(spark, store)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", store).parquet(*folders)


def read_store(spark: SparkSession, store: str, schema_name: str) -> DataFrame:
    """Every batch of a store (newest attempt each), with its ``batch_id`` and ``day`` columns."""
    return read_attempts(spark, store, schemas.TABLES[schema_name]).drop(ATTEMPT_COLUMN)


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the one greatest in ``order`` (ties broken by the other columns' values)."""
    values = [c for c in rows.columns if c not in key]
    pick = F.max_by(F.struct(*values), F.struct(*order))
    return rows.groupBy(*key).agg(pick.alias("_row")).select(*key, "_row.*")


def first_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the one least in ``order``."""
    values = [c for c in rows.columns if c not in key]
    pick = F.min_by(F.struct(*values), F.struct(*order))
    return rows.groupBy(*key).agg(pick.alias("_row")).select(*key, "_row.*")


def current_view(spark: SparkSession, store: str, schema_name: str, key: list[str],
                 time_col: str | None = None, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """The upsert view of a store: per key, the row written last.

    With ``time_col`` and ``start``/``end`` bounds, only the days in that range
    are read and only keys whose time falls in it are returned.
    """
    rows = read_attempts(spark, store, schemas.TABLES[schema_name])
    if time_col is not None and start is not None and end is not None:
        rows = rows.filter(F.col(DAY_COLUMN).between(F.to_date(start), F.to_date(end))
                           & F.col(time_col).between(start, end))
    columns = [f.name for f in schemas.TABLES[schema_name].fields]
    return latest_per_key(rows.select(*columns, ATTEMPT_COLUMN), key, [ATTEMPT_COLUMN]).select(*columns)


def compact(spark: SparkSession, store: str, schema_name: str, key: list[str] | None, time_col: str,
            target: str) -> str:
    """Rewrite a store's current view (or all rows, for append stores) as batch 0 of ``target``."""
    columns = [f.name for f in schemas.TABLES[schema_name].fields]
    view = (current_view(spark, store, schema_name, key) if key
            else read_store(spark, store, schema_name).select(*columns))
    return write_batch(view, target, 0, time_col)


def scan_range(spark: SparkSession, store: str, schema_name: str, time_col: str, symbols: list[str],
               start: str, end: str) -> DataFrame:
    """Rows of ``symbols`` with ``start <= time_col <= end`` (UTC), reading only the matching days.

    The day predicate prunes partitions; the time and symbol predicates are
    pushed into the Parquet reader, where sorted files skip row groups.
    """
    lo = F.lit(start + "+00:00").cast("timestamp")
    hi = F.lit(end + "+00:00").cast("timestamp")
    columns = [f.name for f in schemas.TABLES[schema_name].fields]
    return (read_store(spark, store, schema_name)
            .filter(F.col(DAY_COLUMN).between(F.to_date(lo), F.to_date(hi)))
            .filter(F.col(time_col).between(lo, hi) & F.col("symbol").isin(symbols))
            .select(*columns))
