"""Stretches of a text that repeat themselves: the same words again and again with a fixed period.

A run is a stretch of consecutive words in which words ``period`` apart are equal, as long as it gets. Every run has a
Lyndon root: a part, one period long, that is smaller than all of its own endings, in the order of the words or in the
reverse order. The longest such part that begins at a word follows from the order of all suffixes, which a suffix tree
gives, and each is extended in both directions by common prefixes in the trees of the words and of the reversed words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.suffix_tree import CommonPrefixes
from tickwise.llm.text_arrays import WHITE_SPACE, SpanHasher, mix, spans, text_slices, utf8

#: A run counts from so many words and so many periods on.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that are looked at together to find where a text may repeat itself.
GRAM = 4
_FAR = 1 << 62


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each entry the place of the next smaller one, or the number of entries."""
    found, open_places = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = at
        open_places.append(at)
    return np.array(found, dtype=np.int64)


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers, in this order."""
    size = len(words)
    after, before = CommonPrefixes(words), CommonPrefixes(words[::-1])
    at = np.arange(size)
    found = []
    for rank in (after.rank, -after.rank):
        period = _next_smaller(rank.tolist())[:size] - at
        roots = (period * LEAST_PERIODS <= size) & (at + period < size)
        start, step = at[roots], period[roots]
        back = before(size - start, size - start - step)
        found.append(np.stack([start - back, back + step + after(start, start + step), step], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return list(map(tuple, runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])].tolist()))


def suspects(words: np.ndarray, begins: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of end-to-end texts that hold every run, with a word to spare on both sides.

    ``begins`` has the first word of each text, and the number of words last. In a run, each group of
    ``GRAM`` words after the first period occurs one period earlier at the latest. Only where this
    holds for as long as a run of that period needs are trees built.
    """
    size = len(words)
    if size < LEAST_WORDS:
        return []
    words = words.astype(np.uint64)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    gram = mix(text.astype(np.uint64))
    for k in range(GRAM):
        gram[:size - k] = mix(gram[:size - k] + words[k:])
    order = np.argsort(gram, kind="stable")
    same = gram[order[1:]] == gram[order[:-1]]
    gap = np.full(size, _FAR)
    gap[order[1:][same]] = (order[1:] - order[:-1])[same]
    # Groups that reach into the next text aren't any.
    gap[begins[1:][:, None][np.diff(begins) > 0] - np.arange(1, GRAM)] = _FAR
    found = []
    reach, longest = 1, int(np.diff(begins).max())
    while reach // 2 * LEAST_PERIODS < longest:
        period = reach // 2 + 1  # the shortest for which this reach is the first that is enough
        least = max(LEAST_WORDS, LEAST_PERIODS * period) - period - GRAM + 1
        near = np.concatenate([[0], gap <= reach, [0]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(near))
        start, end = edges[::2], edges[1::2]
        enough = end - start >= least
        start, end = start[enough], end[enough]
        home = text[start]
        found.append(np.stack([np.maximum(start - reach - 1, begins[home]),
                               np.minimum(end + GRAM, begins[home + 1])], axis=1))
        reach *= 2
    merged: list[tuple[int, int]] = []
    for start, end in np.unique(np.concatenate(found), axis=0).tolist():
        # Stretches of one text that overlap are one; those of two texts only touch.
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _without_repeats(words: list[bytes], runs: list[dict]) -> list[bytes]:
    """The words that no run has after its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for run in runs:
        change[run["start"] + run["period"]] += 1
        change[run["start"] + run["length"]] -= 1
    return [word for word, depth in zip(words, np.cumsum(change).tolist()) if not depth]


def _rows(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        data, offsets = utf8(part.column("text"))
        starts, ends, text = spans(data, offsets, WHITE_SPACE)
        words = SpanHasher(data)(starts, ends)
        begins = np.searchsorted(text, np.arange(part.num_rows + 1))
        runs: list[list[dict]] = [[] for _ in range(part.num_rows)]
        for start, end in suspects(words, begins):
            # Numbered anew, as a tree orders words by their numbers and is smaller for small ones.
            _, own = np.unique(words[start:end], return_inverse=True)
            shift = start - int(begins[text[start]])
            runs[text[start]] += [{"start": s + shift, "length": n, "period": p} for s, n, p in runs_of(own.tolist())]
        split = [(t or b"").split() for t in part.column("text").cast(pa.binary()).to_pylist()]
        collapsed = [b" ".join(_without_repeats(t, r) if r else t) for t, r in zip(split, runs)]
        columns = [part.column("doc_id"), pa.array(np.diff(begins)), pa.array(runs, schema.field("runs").type),
                   pa.array(collapsed, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def find_repetitions(docs: DataFrame) -> DataFrame:
    """The runs of each text in ``docs(doc_id, text)`` and the text without their repeats.

    ``doc_id, n_words, runs array<struct<start, length, period>>, collapsed``. Words lie between white space (space and
    the control characters 9 to 13) and are numbered from 0; runs are in the order of start, then period, and none
    can be extended. ``collapsed`` has each run's first period only, its words joined by single spaces.
    A null or blank text has no words. Rows that repeat a doc_id count as documents of their own; other columns are ignored.
    Each row is worked on by itself, whatever its length.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(lambda batches: _rows(batches, schema),
                        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                        "collapsed string"))
