"""Token ids of documents in ORC files.

Documents are written in the order of their ids, a range of ids per file. ORC keeps the numbers run-length encoded in
stripes that are read side by side; each stripe has the least and greatest document id and a Bloom filter of them for
every few thousand rows, so that a reader who wants some documents skips the rest.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.text_arrays import text_slices
from tickwise.llm.tokens import byte_symbols

END = 2
#: Rows between two entries of a stripe's index.
INDEX_ROWS = 2000
STRIPE_BYTES = 64 << 20
#: Signs at the end of a word that are encoded apart from the letters before them.
SIGNS = ".,;:!?"
#: Up to this letter, each is one character in any normal form and in lower case, but for the dotted capital I.
LAST_LATIN, DOTTED_I = "\u0148", "\u0130"
#: Bytes that a task may spend on words whose ids it knows; an entry takes some 200 more than its text and ids.
WORD_MEMORY = 256 << 20
_ENTRY_BYTES = 200


class WordEncoder(dict):
    """Ids of words by their text, asked from the tokenizer the first time.

    For vocabularies that treat white space as nothing but a gap between words, so that a word's ids don't depend on the
    words around it, and that split a run of letters from the signs behind it.
    """

    def __init__(self, path: str, memory: int = WORD_MEMORY):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        model = self._tokenizer.model
        model._resize_cache(0)  # it would look up and keep the same words a second time
        self._pieces = model.tokenize
        self._symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self._signs = {sign: self._ids(sign) for sign in SIGNS}
        self._older: dict[str, bytes] = {}
        self._memory, self._used = memory // 2, 0

    def _ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        sign = self._signs.get(word[-1], b"")
        letters = word[:-1] if sign else word
        # One run of Latin letters needs no splitting, and its lower case is all that the vocabulary changes.
        if not letters.isalpha() or max(letters) > LAST_LATIN or DOTTED_I in letters:
            return self._ids(word)
        if sign and letters in self:
            return self[letters] + sign
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self._symbols)
        return array("I", [piece.id for piece in self._pieces(letters)]).tobytes() + sign

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or self._word(word)
        self._used += 4 * len(word) + len(ids) + _ENTRY_BYTES
        if self._used > self._memory:  # words that don't occur again before the next time are forgotten then
            self._older, self._used = dict(self), 0
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        # Python also splits at these four control characters, which the vocabulary takes for signs.
        if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
            return self._ids(text)
        return b"".join(map(self.__getitem__, text.split()))


_encoder = lru_cache(maxsize=1)(WordEncoder)


def _encoded(batches: Iterable[pa.RecordBatch], vocabulary: str, end: int) -> Iterator[pa.RecordBatch]:
    """``part, before, doc_id, n_tokens, ids`` of one range of documents; ``before`` counts the ids of earlier ones."""
    encoder = _encoder(vocabulary)
    part, before = TaskContext.get().partitionId(), 0
    last = array("I", [end]).tobytes()
    for rows in text_slices(batches):
        found = [encoder.encode(text or "") + last for text in rows.column("text").to_pylist()]
        ends = np.cumsum([0] + [len(ids) // 4 for ids in found])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found), part, np.int32)), pa.array(before + ends[:-1]), rows.column("doc_id"),
             pa.array(np.diff(ends)), ids], names=["part", "before", "doc_id", "n_tokens", "ids"])
        before += int(ends[-1])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end: int = END) -> None:
    """Write the ids of ``docs(doc_id, text)`` to new ORC files in the folder ``path``, in the order of doc_id.

    A document is its text's ids followed by ``end``; a null or blank text is just that one id. Documents without a doc_id
    come first, and those that share one follow each other in an order that their texts decide. Other columns
    are ignored. ``vocabulary`` is a tokenizer file that every executor can open and that drops white space.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # The second key parts the rows of a doc_id that very many of them share, or that is missing.
    order = ["doc_id", "_text"]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_text"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(lambda batches: _encoded(batches, vocabulary, end),
                 "part int, before long, doc_id long, n_tokens long, ids array<int>")
     .write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.row.index.stride", INDEX_ROWS).option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents in ``path``; ``start`` counts the ids of all documents before.

    A filter on doc_id reaches the files, which then leave out the stripes that can't have it.
    """
    rows = spark.read.schema("part int, before long, doc_id long, n_tokens long, ids array<int>").orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    first = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return (rows.join(F.broadcast(first), "part")
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids"))


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        content = memoryview(ids.flatten().to_numpy().astype("<u4", copy=False)).cast("B")
        ends = np.cumsum(np.concatenate([[0], ids.value_lengths().to_numpy()])) * 4
        sums = [zlib.crc32(content[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends) // 4),
                                          pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of documents read from token files, to compare copies without their ids."""
    return tokens.select("doc_id", "start", "ids").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
