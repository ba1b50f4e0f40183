"""Recorded bus records played back as a stream, a minute of the recording per batch.

``record_playback`` stores the records once in their playing order: a folder for each
minute, and in it each record with its place. The stream source ``bus_playback`` then hands out
these minutes one after the other. Its offset is the number of the next minute, which
Spark keeps in the checkpoint of the stream. So neither names nor dates of files matter, and
a stopped stream continues with the minute that it has not finished.

Tasks read the files through Arrow, so the folder must be on a file system that Arrow
opens: a shared disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tickwise.functions.ordering import global_sequence
from tickwise.sources.bus import POSITION, topic_records

PLAYED = ("topic string, bus_partition int, bus_offset bigint, msg_key string, value string, publish_time timestamp, "
          "batch bigint, position bigint")
#: Plays the next minute as soon as the one before is done.
WITHOUT_PAUSE = {"processingTime": "0 seconds"}
_ROWS = 8192


def record_playback(records: DataFrame, folder: str) -> None:
    """Store the records of both tick topics in playing order under the new ``folder``, each position once.

    They play by publish time, topic, partition and offset. Records without a publish time come first, as a minute of their own.
    """
    once = topic_records(records).select(*POSITION, "msg_key", "value", "publish_time").dropDuplicates(POSITION)
    lined = global_sequence(once, ["publish_time", *POSITION], "_place").withColumn(
        "_minute", F.coalesce(F.unix_seconds(F.date_trunc("minute", "publish_time")), F.lit(-1 << 62)))
    minutes = lined.groupBy("_minute").agg(F.min("_place").alias("_first"))
    # One row per minute of the recording, half a million a year.
    minutes = minutes.withColumn("batch", F.row_number().over(Window.orderBy("_minute")).cast("long") - 1)
    (lined.join(F.broadcast(minutes), "_minute").withColumn("position", F.col("_place") - F.col("_first") + 1)
     .drop("_minute", "_place", "_first").write.mode("errorifexists").partitionBy("batch").parquet(folder))


class _File(InputPartition):
    """One file of a minute."""

    def __init__(self, batch: int, path: str):
        super().__init__(path)
        self.batch = batch
        self.path = path


class _PlaybackReader(DataSourceStreamReader):
    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns = folder, columns
        self.end: int | None = None
        self.next = 0

    def _storage(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder) if ":/" in self.folder else (fs.LocalFileSystem(), self.folder)

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        """One minute further than the last one played, until the end of the recording."""
        if self.end is None:
            storage, path = self._storage()
            self.end = sum("batch=" in found.base_name for found in storage.get_file_info(fs.FileSelector(path)))
        return {"batch": min(self.next + 1, self.end)}

    def partitions(self, start: dict, end: dict) -> list[_File]:
        self.next = end["batch"]
        storage, path = self._storage()
        return [_File(batch, found.path) for batch in range(start["batch"], end["batch"])
                for found in storage.get_file_info(fs.FileSelector(f"{path}/batch={batch}"))
                if found.base_name.endswith(".parquet")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        storage, _ = self._storage()
        with storage.open_input_file(partition.path) as file:
            for rows in pq.ParquetFile(file).iter_batches(_ROWS):
                table = pa.Table.from_batches([rows]).append_column("batch", pa.array([partition.batch] * len(rows), pa.int64()))
                place = table.schema.get_field_index("publish_time")
                times = table.column(place).cast(pa.timestamp("us")).cast(pa.timestamp("us", "UTC"))
                yield from table.set_column(place, "publish_time", times).select(self.columns).to_batches()

    def commit(self, end: dict) -> None:
        """Nothing to release: the recording stays."""


class BusPlayback(DataSource):
    """The stream source ``bus_playback`` over a folder of ``record_playback``, given as option ``path``."""

    @classmethod
    def name(cls) -> str:
        return "bus_playback"

    def schema(self) -> str:
        return PLAYED

    def streamReader(self, schema) -> _PlaybackReader:
        return _PlaybackReader(self.options["path"], schema.fieldNames())


def playback_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The records stored in ``folder`` as a stream: the bus columns, ``batch`` and the ``position`` in it."""
    spark.dataSource.register(BusPlayback)
    return spark.readStream.format(BusPlayback.name()).option("path", folder).load()
