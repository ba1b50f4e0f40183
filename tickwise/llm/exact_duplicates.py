"""Exact duplicates through an extendible-hash index that is kept as shared files.

A document's key is a 64-bit hash of its text. The directory maps the first
bits of a key to a bucket; while a bucket holds more than its share, the
directory doubles and that bucket is split by the next bit. Each bucket belongs to
one task and is a folder of the index. There the texts of one key
are chained and compared byte by byte, and the outcome is written to the index
without the texts. The directory is stored beside the buckets, so that ``look_up`` opens
only those that new documents fall in.

Copies of one text can't be split by more bits. A key with more than
``PAGE_BYTES`` of text is cut into pages that the following tasks chain apart, and then only one text of
each kind per page is compared with those of the other pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import work_folder

#: The directory has at most this many slots, and at most so many keys are cut into pages; both are broadcast.
SLOTS = 1 << 16
BUCKET_BYTES = 64 << 20
PAGE_BYTES = 4 << 20

_SLOT_BITS = SLOTS.bit_length() - 1
_DIRECTORY = "_directory"
_COMPARED = "doc_id long, bucket long, key long, page int, text_sha256 string, link long, text string"


def split_buckets(load: np.ndarray, most: float) -> np.ndarray:
    """The bucket of every directory slot, for the bytes that fall in each slot of the finest directory.

    Starts with one bucket and doubles the directory while a bucket holds more than ``most``.
    """
    bucket = np.zeros(1, dtype=np.int64)
    while len(bucket) < len(load):
        held = np.bincount(bucket, load.reshape(len(bucket), -1).sum(axis=1))
        if held.max() <= most:
            break
        bucket = np.repeat(bucket, 2)
        split = (held[bucket] > most) & (np.arange(len(bucket)) % 2 == 1)
        _, bucket = np.unique(np.stack([bucket, split]), axis=1, return_inverse=True)
        bucket = bucket.ravel()
    return np.repeat(bucket, len(load) // len(bucket))


def _chain(texts: pa.Array, heads: list[pa.Scalar]) -> np.ndarray:
    """The chain link of each text among those of one key; new texts are added to ``heads``."""
    link = np.full(len(texts), -1)
    at = 0
    while (left := np.flatnonzero(link < 0)).size:
        if at == len(heads):
            heads.append(texts[int(left[0])])
        link[left[pc.equal(texts.take(pa.array(left)), heads[at]).to_numpy(zero_copy_only=False)]] = at
        at += 1
    return link


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``link`` to rows sorted by key and page; ``text`` stays where a page of a cut key meets it first."""
    last, heads = None, []
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys, pages = batch.column("key").to_numpy(), batch.column("page").to_numpy()
        texts = batch.column("text")
        cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (pages[1:] != pages[:-1])])
        ends = np.r_[cuts[1:], n]
        link, first = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=bool)
        first[cuts] = True
        for a, b in zip(cuts.tolist(), ends.tolist()):
            if a == 0 and last == (keys[0], pages[0]):
                known = len(heads)
            elif b - a == 1 and b < n:
                continue
            else:
                known, heads = 0, []
            link[a:b] = _chain(texts.slice(a, b - a), heads)
            first[a:b] = False
            for new in range(known, len(heads)):
                first[a + int(np.argmax(link[a:b] == new))] = True
        last = (keys[-1], pages[-1])
        shown = pa.array(first & (pages >= 0))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "bucket", "key", "page", "text_sha256")), pa.array(link),
             pc.if_else(shown, texts, pa.scalar(None, texts.type))],
            names=["doc_id", "bucket", "key", "page", "text_sha256", "link", "text"])


def _with_key(docs: DataFrame) -> DataFrame:
    """``doc_id, text, key, slot``: the text's hash and its place in the directory."""
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    return keyed.withColumn("slot", F.shiftrightunsigned("key", 64 - _SLOT_BITS).cast("int"))


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Index ``docs(doc_id, text)`` as Parquet files under the new folder ``path``; returns the index.

    A row per document: ``doc_id, bucket, key, text_sha256, page, link``. Two documents with the same
    ``key, page, link`` have the same text. ``page`` is -1 unless the key was cut into pages; then ``text`` holds
    one example of each of a page's texts.
    """
    spark = docs.sparkSession
    keyed = _with_key(docs)
    keys = keyed.groupBy("key", "slot").agg(F.sum(F.octet_length("text").cast("long") + 64).alias("bytes")).persist()
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    page_bytes = max(PAGE_BYTES, total // SLOTS + 1)
    loads = np.zeros(SLOTS)
    for row in keys.groupBy("slot").agg(
            F.sum(F.least("bytes", F.lit(page_bytes))).alias("bytes")).toLocalIterator():
        loads[row.slot] = row.bytes
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = split_buckets(loads, max(min(BUCKET_BYTES, total / width), 4 * total / SLOTS))
    directory = spark.createDataFrame(pa.table({"slot": np.arange(SLOTS, dtype=np.int32), "bucket": buckets}))
    # At most total / page_bytes <= SLOTS keys are above page_bytes.
    cut = keys.filter(F.col("bytes") > page_bytes).select(
        "key", F.ceil(F.col("bytes") / F.lit(page_bytes)).cast("int").alias("pages"))
    owned = (keyed.join(F.broadcast(directory), "slot").join(F.broadcast(cut), "key", "left")
             .withColumn("page", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pages")).cast("int"), F.lit(-1)))
             .select("doc_id", "bucket", "key", "page", F.sha2("text", 256).alias("text_sha256"), "text"))
    # Uncut keys are on page -1, so this is the bucket's own task; the pages of a cut key go to those after it.
    (owned.repartitionById(int(buckets.max()) + 1, (F.col("bucket") + F.col("page") + 1).cast("int"))
     .sortWithinPartitions("bucket", "key", "page")
     .mapInArrow(_compared, _COMPARED)
     .write.partitionBy("bucket").parquet(path))
    directory.coalesce(1).write.parquet(f"{path}/{_DIRECTORY}")
    keys.unpersist()
    return read_index(spark, path)


def exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical; null counts as empty. Of equal
    texts the largest doc_id stays. Rows that repeat a doc_id with the same text count in
    ``group_size`` and share their ``kept``; a null doc_id stays only where no other row has its text.
    """
    spark = docs.sparkSession
    index = write_index(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                        index_path or work_folder(spark, "exact-duplicates"))
    kind = ["key", "page", "link"]
    # The same text on several pages of one key: compare one example of each page.
    same = (index.filter("text is not null and page >= 0").groupBy("key", "text")
            .agg(F.min(F.struct("page", "link")).alias("first"), F.collect_list(F.struct("page", "link")).alias("all"))
            .select("key", "first", F.explode("all").alias("one"))
            .select("key", "one.*", F.col("first.page").alias("first_page"), F.col("first.link").alias("first_link")))
    placed = (index.drop("text").join(same, kind, "left")
              .withColumns({"page": F.coalesce("first_page", "page"), "link": F.coalesce("first_link", "link")}))
    groups = placed.groupBy(*kind).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (placed.join(groups, kind)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """An index that ``write_index`` has written."""
    return spark.read.schema(_COMPARED).parquet(path)


def look_up(docs: DataFrame, path: str) -> DataFrame:
    """Which of ``docs(doc_id, text)`` the index under ``path`` knows: ``doc_id, known_id, copies``.

    ``known_id`` is the largest indexed doc_id with the same text (null: none), ``copies`` the number of indexed rows
    with it. Every row of ``docs`` is returned; a null text counts as empty. Only buckets that ``docs`` fall in are opened.
    """
    spark = docs.sparkSession
    directory = F.broadcast(spark.read.parquet(f"{path}/{_DIRECTORY}"))
    asked = _with_key(docs).join(directory, "slot").select("doc_id", "bucket", "key", F.sha2("text", 256).alias("text_sha256"))
    # At most one number for each slot of the directory.
    wanted = [row.bucket for row in asked.select("bucket").distinct().toLocalIterator()]
    same = ["key", "text_sha256"]
    known = (read_index(spark, path).filter(F.col("bucket").isin(wanted)).groupBy(*same)
             .agg(F.max("doc_id").alias("known_id"), F.count(F.lit(1)).alias("copies")))
    return asked.join(known, same, "left").select("doc_id", "known_id", F.coalesce("copies", F.lit(0)).alias("copies"))
