"""Stored tables replayed as streams, and runs that are stopped on purpose.

A file stream reads its files in the order of their modification times. A
replay therefore writes a table as many files, each holding one slice of the
wanted order, and dates the files by their place in it. Only the dates are set
one by one; the rows are written by Spark's tasks. The storage must keep dates
that are set (local disks and HDFS do, most object stores don't).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, int], None]


def stage_in_order(df: DataFrame, order: list[str], folder: str, batches: int) -> int:
    """Write ``df`` to the new ``folder`` in ``order``; returns how many files make one of ``batches`` batches.

    Each batch has about one file for every core, so it is written and read in parallel.
    """
    spark = df.sparkSession
    files = batches * spark.sparkContext.defaultParallelism
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(folder)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(folder, "part-*")
    storage = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    paths = sorted((status.getPath() for status in storage.globStatus(pattern)),
                   key=lambda path: int(path.getName().split("-")[1]))
    first = time.time_ns() // 1_000_000 - len(paths)
    for place, path in enumerate(paths):
        storage.setTimes(path, first + place, -1)
    return max(1, -(-len(paths) // batches))


class Interruption(RuntimeError):
    """The planned stop of a stream."""


def interrupted(write: BatchWriter, stops: dict[int, str]) -> BatchWriter:
    """``write``, but stopped once at each batch of ``stops``: ``before``, ``during`` or ``after`` its write.

    A stop during the write leaves the rows of about half the symbols behind.
    """
    left = dict(stops)

    def stopping(batch: DataFrame, batch_id: int) -> None:
        when = left.pop(batch_id, None)
        if when == "during":
            write(batch.filter(F.crc32("symbol") % 2 == 0), batch_id)
        elif when != "before":
            write(batch, batch_id)
        if when:
            raise Interruption(f"stopped {when} the write of batch {batch_id}")

    return stopping


def finish(*queries: StreamingQuery, endless: bool = False) -> bool:
    """Wait for ``queries`` to end; whether none met a planned stop. Any other error stops all and is raised.

    ``endless`` ones, which would wait for more data, are stopped when they have read all there is.
    """
    whole = True
    try:
        for query in queries:
            try:
                query.processAllAvailable() if endless else query.awaitTermination()
            except StreamingQueryException as error:
                if Interruption.__name__ not in str(error):
                    raise
                whole = False
    finally:
        for query in queries:
            query.stop()
    return whole
