"""Near-duplicate documents: sets of word shingles that agree to a given share.

1. Each document's shingles are hashed to 64 bits; documents with equal sets
   form one class, and only one document of a class goes on.
2. A class gets a MinHash signature of ``COORDINATES`` numbers. Two sets with a
   similarity of 0.8 agree in ``MATCHES`` or more of them, but for about 5 cases
   in a million (fewer the more alike they are).
3. Classes are posted under each coordinate-value pair. Pairs that only one
   class has are dropped, and of the rest each class keeps its rarest ones, as
   many as it takes for two classes with enough matches to meet in at least one
   posting list. Classes that share only common pairs are never compared.
4. Within a posting list, collisions are counted against one class at a time, and
   classes that are already tied to it are skipped. A list yields fewer ties than it has
   members, never all their pairs. Tied classes form clusters.
5. Within a cluster the links are confirmed on the full shingle sets, again
   skipping what is already linked.

Lists and clusters of more than ``BLOCK`` members are cut into blocks, and every
pair of blocks is compared in a task of its own, so no group has a limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.text_arrays import WHITE_SPACE, SpanHasher, distinct_pairs, mix, spans, text_slices, utf8
from tickwise.session import checkpoint_root

COORDINATES = 40
MATCHES = 20
BLOCK = 4096

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every row as sorted 64-bit hashes, end to end, and where each row begins.

    Words are runs of anything but white space, with A-Z in lower case. A text of fewer than ``words`` words
    is one shingle, and a text without any has none.
    """
    data, offsets = utf8(column)
    data = _LOWER[data]
    starts, ends, rows = spans(data, offsets, WHITE_SPACE)
    hashes = SpanHasher(data)(starts, ends)
    counts = np.bincount(rows, minlength=len(column))
    first = np.cumsum(counts) - counts
    place = np.arange(len(rows)) - first[rows]
    shingles = np.zeros(len(rows), dtype=np.uint64)
    for k in range(words):
        at = np.minimum(np.arange(len(rows)) + k, len(rows) - 1)
        shingles = np.where(place + k < counts[rows], mix(shingles + np.uint64(k + 1)) ^ hashes[at], shingles)
    kept = place < np.maximum(counts[rows] - words + 1, 1)
    rows, shingles = rows[kept], shingles[kept]
    rows, shingles, _ = distinct_pairs(rows, shingles)
    return shingles, np.searchsorted(rows, np.arange(len(column) + 1))


def _signed(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        sets, begin = shingle_sets(part.column("text"), words)
        sizes = np.diff(begin)
        full = np.flatnonzero(sizes)
        names = np.zeros((2, len(sizes)), dtype=np.uint64)
        signature = np.zeros((len(sizes), COORDINATES), dtype=np.uint32)
        if len(full):
            names[0, full] = np.add.reduceat(mix(sets), begin[full])
            names[1, full] = np.add.reduceat(mix(sets ^ _SEEDS[0]), begin[full])
            for k, seed in enumerate(_SEEDS):
                lowest = np.minimum.reduceat((sets ^ seed) * np.uint64(0x9E3779B97F4A7C15), begin[full])
                signature[full, k] = (mix(lowest) >> np.uint64(32)).astype(np.uint32)
        binary = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(4 * COORDINATES), len(sizes), [None, pa.py_buffer(signature.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(names[0].view(np.int64)),
             pa.array(names[1].view(np.int64)), binary.cast(pa.binary())],
            names=["doc_id", "n_shingles", "name_1", "name_2", "signature"])


def _posted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A class under each of its coordinate-value pairs."""
    for batch in batches:
        n = batch.num_rows
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(n, COORDINATES)
        pairs = values.astype(np.int64) | (np.arange(COORDINATES, dtype=np.int64) << 32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("class_id").to_numpy(), COORDINATES)), pa.array(pairs.ravel())],
            names=["class_id", "pair"])


def _tied(ids: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(node, root) ties that connect all members that chains of ``alike`` connect.

    ``alike(member, others)`` says which of the others it is alike. A member that has been reached is never compared
    with another reached one.
    """
    nodes, roots = [], []
    rest = np.arange(len(ids))
    while len(rest):
        root, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            hit = alike(reached.pop(), rest)
            if hit.any():
                found = rest[hit]
                nodes.append(ids[found])
                roots.append(np.full(len(found), ids[root]))
                reached.extend(found.tolist())
                rest = rest[~hit]
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *nodes]), np.concatenate([none, *roots])


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each group; they arrive sorted by ``group, left_block, right_block``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy() for k in ("group", "left_block", "right_block")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(keys[:, a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _ties(pieces: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*pieces)], names=["node", "root"])


def _matching(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties between the classes of a posting list that agree in enough coordinates."""
    found = []
    for group in _groups(batches):
        n = group.num_rows
        if n < 2:
            continue
        values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(n, COORDINATES)
        found.append(_tied(group["class_id"].to_numpy(),
                           lambda one, rest: (values[rest] == values[one]).sum(axis=1) >= MATCHES))
        if len(found) >= 1000:
            yield _ties(found)
            found = []
    if found:
        yield _ties(found)


def _confirmed(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the classes of a cluster, from their full sets."""
    for group in _groups(batches):
        if group.num_rows < 2:
            continue
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        begin = np.cumsum(sizes) - sizes
        marked = np.zeros(numbers.max() + 1, dtype=bool)
        near: dict[str, np.ndarray] = {"of": np.empty(0, dtype=np.int64)}

        def alike(one: int, rest: np.ndarray) -> np.ndarray:
            if len(near["of"]) != len(rest):  # the members left have changed: gather their shingles anew
                lengths = sizes[rest]
                starts = np.cumsum(lengths) - lengths
                near["of"], near["starts"] = rest, starts
                near["numbers"] = numbers[np.arange(lengths.sum()) + np.repeat(begin[rest] - starts, lengths)]
            own = numbers[begin[one]:begin[one] + sizes[one]]
            marked[own] = True
            both = np.add.reduceat(marked[near["numbers"]].astype(np.int64), near["starts"])
            marked[own] = False
            return 100 * both >= percent * (sizes[one] + sizes[rest] - both)

        yield _ties([_tied(group["class_id"].to_numpy(), alike)])


def _sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        sets, begin = shingle_sets(part.column("text"), words)
        packed = [sets[a:b].tobytes() for a, b in zip(begin, begin[1:])]
        yield pa.RecordBatch.from_arrays(
            [part.column("class_id"), part.column("cluster"), pa.array(packed, pa.binary())],
            names=["class_id", "cluster", "shingles"])


def _in_blocks(rows: DataFrame, group: str, members: str) -> DataFrame:
    """Rows dealt to ``group, left_block, right_block``: groups above ``BLOCK`` members once per pair of blocks."""
    blocks = F.ceil(F.col(members) / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("class_id"), blocks).cast("int")
    return (rows.withColumn("group", F.col(group))
            .withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("left_block", F.least("_own", "_other"))
            .withColumn("right_block", F.greatest("_own", "_other"))
            .repartition("group", "left_block", "right_block")
            .sortWithinPartitions("group", "left_block", "right_block"))


def _clusters(classes: DataFrame) -> DataFrame:
    """``node, root``: classes that chains of signatures with enough matches connect."""
    posted = classes.select("class_id", "signature").mapInArrow(_posted, "class_id long, pair long")
    shared = posted.groupBy("pair").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1)
    # A class's pairs in the order of their frequency start with those that no other class has.
    room = F.lit(COORDINATES - MATCHES + 1) - (F.lit(COORDINATES) - F.size("pairs"))
    rarest = (posted.join(shared, "pair").groupBy("class_id")
              .agg(F.sort_array(F.collect_list(F.struct("members", "pair"))).alias("pairs"))
              .filter(room > 0)
              .select("class_id", F.slice("pairs", F.lit(1), room).alias("pairs")))
    lists = (rarest.join(classes.select("class_id", "signature"), "class_id")
             .select("class_id", "signature", F.explode("pairs").alias("_pair"))
             .select("class_id", "signature", "_pair.*"))
    ties = (_in_blocks(lists, "pair", "members")
            .select("group", "left_block", "right_block", "class_id", "signature")
            .mapInArrow(_matching, "node long, root long"))
    return connected_components(ties)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when 100 * shared shingles >= ``percent`` * all their
    shingles; percent is 80 or more, which the signatures are made for.
    ``component_id`` is the smallest doc_id that links reach and ``kept`` marks
    that document. Null and blank texts have no shingles and are linked with
    nothing. Rows that repeat a doc_id and its text have the same result. Rows without a
    doc_id are returned with a null component and kept.
    """
    if percent < 80:
        raise ValueError("signatures find similarities of 80 percent and more")
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(
        lambda batches: _signed(batches, words),
        "doc_id long, n_shingles long, name_1 long, name_2 long, signature binary").checkpoint()
    name = ["n_shingles", "name_1", "name_2"]
    classes = (signed.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
               .groupBy(*name, "signature").agg(F.min("doc_id").alias("class_id")).checkpoint())
    # Different sets of at most three shingles agree to three quarters at most.
    clusters = _clusters(classes.filter(F.col("n_shingles") > 3)).select(
        F.col("node").alias("class_id"), F.col("root").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    members = (docs.select(F.col("doc_id").alias("class_id"), "text").join(clusters, "class_id")
               .dropDuplicates(["class_id"])
               .mapInArrow(lambda batches: _sets(batches, words), "class_id long, cluster long, shingles binary"))
    links = (_in_blocks(members.join(sizes, "cluster"), "cluster", "members")
             .select("group", "left_block", "right_block", "class_id", "shingles")
             .mapInArrow(lambda batches: _confirmed(batches, percent), "node long, root long"))
    roots = connected_components(links).select(F.col("node").alias("class_id"), "root")
    found = classes.join(roots, "class_id", "left").select(
        *name, F.coalesce("root", "class_id").alias("component_id"))
    return (signed.select("doc_id", *name).join(found, name, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) | F.col("doc_id").isNull()))
