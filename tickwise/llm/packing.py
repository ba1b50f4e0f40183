"""Packing tokenised documents into training sequences of one length.

A document longer than a sequence is cut into full sequences and a rest. The
histogram of all pieces' lengths, which has at most as many entries as a sequence
has tokens, states a cutting-stock problem: which combinations of lengths to use,
and how often. Its solution is a short table. Each piece finds its place in that table by its
rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.cutting import cutting_patterns
from tickwise.llm.running import sum_before
from tickwise.llm.text_arrays import text_slices
from tickwise.llm.tokens import BytePairEncoder
from tickwise.session import work_folder

ROOM = 2048
#: Lengths are counted in steps of so many tokens, which is what a piece can waste.
STEP = 4
END = 1
#: A row number has the number of the task that wrote it above so many bits: ranks are counted by task, then added up.
TASK_BITS = 33

_encoder = lru_cache(maxsize=1)(BytePairEncoder)


def _short(ids: bytes) -> bytes:
    """Ids of four bytes each in two bytes each, if they fit: what is stored and moved is half as large."""
    numbers = np.frombuffer(ids, "<u4")
    return numbers.astype("<u2").tobytes() if numbers.max() < 1 << 16 else ids


def _with_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column's bytes as arrays of ids, two or four bytes each by the column ``length``."""
    for batch in batches:
        lengths = batch.column("length").to_pylist()
        found = [np.frombuffer(ids, f"<u{len(ids) // length}").astype(np.int32)
                 for ids, length in zip(batch.column("ids").to_pylist(), lengths)]
        ids = pa.ListArray.from_arrays(np.cumsum([0, *lengths]).astype(np.int32),
                                       np.concatenate(found) if found else np.empty(0, np.int32))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=batch.schema.names)


def _pieces(batches: Iterable[pa.RecordBatch], vocabulary: str, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary)
    end = np.array([END], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    for part in text_slices(batches):
        rows: list[tuple] = []
        texts = [text or "" for text in part.column("text").to_pylist()]
        for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
            ids += end
            for at in range(0, len(ids), 4 * ROOM):
                piece = ids[at:at + 4 * ROOM]
                row = (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                rows.append((*row, _short(piece)) if with_ids else row)
        columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:5]]
        if with_ids:
            columns.append(pa.array([r[5] for r in rows], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _layout(counts: dict[int, int]) -> pa.Table:
    """Where the pieces of each length class go, by rank: a row per pattern and class in it."""
    classes = np.array(sorted(counts), dtype=np.int64)
    demand = np.array([counts[c] for c in classes], dtype=np.int64)
    used = np.zeros(len(classes), dtype=np.int64)
    rows, sequence = [], 0
    for pattern, times in cutting_patterns(classes, demand, ROOM // STEP):
        for k in np.flatnonzero(pattern):
            rows.append((int(classes[k]), int(used[k]), int(used[k] + pattern[k] * times), int(pattern[k]), sequence))
            used[k] += pattern[k] * times
        sequence += times
    names = ["length_class", "from_rank", "to_rank", "each", "first_sequence"]
    return pa.table([pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [[]] * 5)], names=names)


def pack_documents(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """A row per piece of ``docs(doc_id, text)`` with its place in a sequence of at most ``ROOM`` tokens.

    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, on request, ``ids``. A document is its
    token ids followed by ``END``; a null or empty text is just that one token. Repeated rows are
    documents of their own. ``vocabulary`` is a byte-level BPE file that every executor can open.
    """
    spark = docs.sparkSession
    path = work_folder(spark, "pieces")
    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(lambda batches: _pieces(batches, vocabulary, with_ids), kinds)
     .withColumn("length_class", F.ceil(F.col("length") / STEP))
     .withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path))
    # Places depend on lengths and row numbers alone, so the ids are read once, to join them to their places.
    pieces = spark.read.parquet(path)
    counts = {r.length_class: r.n for r in pieces.groupBy("length_class").agg(F.count(F.lit(1)).alias("n")).collect()}
    layout = spark.createDataFrame(_layout(counts))
    ranked = sum_before(pieces.select("_row", "length_class", "length"), "length_class",
                        F.shiftright("_row", TASK_BITS), ["_row"], F.lit(1), "rank")
    # A pattern has at most ROOM / STEP lengths and there are fewer than 2 * ROOM / STEP patterns: a small table.
    placed = (ranked.join(F.broadcast(layout), "length_class")
              .filter((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
              .withColumn("sequence_id", F.col("first_sequence")
                          + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each"))))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_row").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = placed.select("_row", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    found = pieces.drop("length_class").join(offsets, "_row").drop("_row")
    if not with_ids:
        return found
    columns = [c for c in found.columns if c != "ids"]
    return found.select(*columns, "ids").mapInArrow(
        _with_numbers, ", ".join(f"{c} long" for c in columns) + ", ids array<int>")
