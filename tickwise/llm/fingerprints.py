"""Document fingerprints by locally consistent parsing.

A text's bytes are parsed into short phrases, the phrases into longer ones, and
so on. Where a phrase begins depends only on the few symbols around it: every
symbol is compared with the one before it and named by the lowest bit in which
they differ (deterministic coin tossing), and after a few such rounds phrases begin at the
smallest names. So a passage gets the same phrases, but for those at its ends,
wherever it stands. A fingerprint keeps the lowest hash of the phrase names of the last level under
each of ``COORDINATES`` hash functions; the share of equal entries estimates the share of common phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text_arrays import SLICE_BYTES, mix, text_slices, utf8
from tickwise.session import work_folder

LEVELS = 3
COORDINATES = 64
_TOSSES = 4
_SEEDS = mix(np.arange(101, 101 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


def _lowest_bit(x: np.ndarray) -> np.ndarray:
    """The place of the lowest set bit; 0 for 0."""
    alone = x & (~x + np.uint64(1))
    return np.frexp(np.maximum(alone, 1).astype(np.float64))[1].astype(np.uint64) - np.uint64(1)


def _phrases(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: names and rows of the phrases. A phrase doesn't cross from one row to the next."""
    first = np.ones(len(names), dtype=bool)
    first[1:] = rows[1:] != rows[:-1]
    # Runs of one symbol become a symbol, so that neighbours always differ.
    new = first.copy()
    new[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(names))).astype(np.uint64)
    names = np.where(length > 1, mix(names[at] + length), names[at])
    rows, first = rows[at], first[at]

    symbols = names
    for _ in range(_TOSSES):
        before = np.roll(symbols, 1)
        before[first] = symbols[first] ^ np.uint64(1)
        bit = _lowest_bit(symbols ^ before)
        symbols = 2 * bit + ((symbols >> bit) & np.uint64(1))
    begins = first.copy()
    after = np.append(symbols[1:], np.uint64(99))
    after[:-1][first[1:]] = 99  # what another row holds doesn't count
    begins[1:] |= (symbols[1:] < symbols[:-1]) & (symbols[1:] <= after[1:])
    start = np.flatnonzero(begins)
    place = np.arange(len(names)) - np.repeat(start, np.diff(np.append(start, len(names))))
    return mix(np.add.reduceat(mix(names + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), start)), rows[start]


def sketch(column: pa.Array) -> np.ndarray:
    """The fingerprints of all texts, a row of ``COORDINATES`` 16-bit numbers each; zeros for an empty text."""
    data, offsets = utf8(column)
    found = np.zeros((len(column), COORDINATES), dtype=">u2")
    if not len(data):
        return found
    names, rows = mix(data.astype(np.uint64) + np.uint64(1)), np.repeat(np.arange(len(column)), np.diff(offsets))
    for _ in range(LEVELS):
        names, rows = _phrases(names, rows)
    start = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    for k, seed in enumerate(_SEEDS):
        lowest = np.minimum.reduceat((names ^ seed) * _SEEDS[0], start)
        found[rows[start], k] = mix(lowest) % np.uint64(0xFFFF) + np.uint64(1)
    return found


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of equal entries of two fingerprints, row by row."""
    return (left == right).mean(axis=1)


def _compared(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprints of texts, of their edited texts, and of the texts that follow."""
    edited = []
    for text, after in zip(texts, following):
        half = len(text) // 2
        edited.append(text[:len(text) - half] + after[:half])
    own, changed, after = (sketch(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
         pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
         pa.array([x.tobytes().hex() for x in own]), pa.array([x.tobytes().hex() for x in changed]),
         pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one range of ids in order. The range's first and last text are passed on in ``edge``."""
    blank = [None] * 7

    def edge(doc_id: int | None, text: str) -> pa.RecordBatch:
        values = [[doc_id], *([x] for x in blank[1:]), [text]]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in (
        "edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", pa.float64()),
        ("near_next", pa.float64()), ("edge", pa.string())])
    held: tuple[list, list] = ([], [])
    begun = False
    for part in text_slices(batches, most_bytes=SLICE_BYTES // 2):
        ids = held[0] + part.column("doc_id").to_pylist()
        texts = held[1] + [t or "" for t in part.column("text").to_pylist()]
        if not begun:
            yield edge(ids[0], texts[0])
            begun = True
        if len(ids) > 1:
            rows = _compared(ids[:-1], texts[:-1], texts[1:])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.nulls(rows.num_rows, pa.string())], schema=schema)
        held = ids[-1:], texts[-1:]
    if begun:
        yield edge(held[0][0], held[1][0])


def _joined_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _compared(*(batch.column(c).to_pylist() for c in ("doc_id", "edge", "following")))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs(doc_id, text)``, of an edited text each, and how alike they are.

    The edited text has its last half replaced by the beginning of the next document in the order of doc_id, of the
    first one after the last. Columns: ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. A null text counts as empty; an empty text is like another empty text only. Rows that
    repeat a doc_id follow each other in the order of their texts, and a null doc_id comes first.

    Texts are moved once, to tasks that hold a range of ids each. The last text of a range meets the first one of the
    next in a second step that sees two texts per range.
    """
    spark = docs.sparkSession
    path = work_folder(spark, "fingerprints")
    order = ["doc_id", "text"]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions(*order).mapInArrow(_in_order, _RESULT + ", edge string")
     .withColumn("place", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path))
    rows = spark.read.parquet(path)
    # Edges alternate: the first and the last text of the first range, of the second, and so on.
    line = Window.orderBy("place")
    edges = (rows.filter("edge is not null").select("doc_id", "edge", "place")
             .withColumn("number", F.row_number().over(line))
             .withColumn("following", F.coalesce(F.lead("edge").over(line), F.first("edge").over(line)))
             .filter("number % 2 = 0").select("doc_id", "edge", "following"))
    return rows.filter("edge is null").drop("edge", "place").union(edges.mapInArrow(_joined_edges, _RESULT))
