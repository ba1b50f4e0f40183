"""Language identification by Bloom filters that share one table.

Each language has a Bloom filter of its characteristic n-grams. All filters use
the same positions, and a position holds a bit mask of languages, so that one
lookup tells every language that has an n-gram. A text's language is the one that has most of its
n-grams, after the hits that its filter gives by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text_arrays import SpanHasher, distinct_pairs, mix, text_slices, utf8

GRAM = 4
PROBES = 3
SLOTS = 1 << 20
#: The filters are filled from at most this many documents of each language.
TRAINING_DOCUMENTS = 1000
#: A language has an n-gram if it uses it at least this often, compared with the language that uses it most.
LEAST_SHARE = 0.3
UNKNOWN = "und"


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``GRAM`` bytes in lower case, where white space and digits are blanks."""
    data, offsets = utf8(pc.utf8_lower(column))
    plain = np.arange(256, dtype=np.uint8)
    plain[[b for b in range(128) if not chr(b).isalpha()]] = 32
    data = plain[data]
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(data)) + GRAM <= ends)
    return np.searchsorted(offsets, starts, side="right") - 1, SpanHasher(data)(starts, starts + GRAM)


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for probe in range(PROBES):
        yield (mix(grams + np.uint64(probe)) % np.uint64(SLOTS)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``masks`` has a row of 64-bit words per position; language ``k`` is bit ``k % 64`` of word ``k // 64``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def predict(self, column: pa.Array, chance: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score (its share of all languages' hits) of every text."""
        rows, grams = _grams(column)
        total = np.bincount(rows, minlength=len(column))
        held = None
        for slots in _slots(grams):
            held = self.masks[slots] if held is None else held & self.masks[slots]
        hits = np.zeros((len(column), len(self.languages)))
        for k in range(len(self.languages)):
            has = (held[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)
            hits[:, k] = np.bincount(rows, has, len(column))
        hits = np.maximum((hits - total[:, None] * chance) / (1 - chance), 0)
        best = hits.argmax(axis=1)
        every = hits.sum(axis=1)
        score = np.divide(hits[np.arange(len(best)), best], every, out=np.zeros(len(best)), where=every > 0)
        letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, letters)], np.where(letters, score, 0.0)

    def chance(self) -> np.ndarray:
        """How often each language's filter claims an n-gram that it doesn't have."""
        full = [((self.masks[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean()
                for k in range(len(self.languages))]
        return np.minimum(np.array(full) ** PROBES, 0.99)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        rows, grams = _grams(part.column("text"))
        names = part.column("lang").dictionary_encode()
        language, gram, uses = distinct_pairs(names.indices.to_numpy()[rows], grams)
        yield pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array(language)), pa.array(gram.view(np.int64)), pa.array(uses)],
            names=["lang", "gram", "uses"])


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fill the filters from ``docs(doc_id, text, lang)``; rows without a language or text are ignored."""
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.select("doc_id", "lang").dropna().withColumn("_place", F.row_number().over(drawn))
              .filter(F.col("_place") <= TRAINING_DOCUMENTS)
              .select(F.col("doc_id").alias("_chosen")).distinct())
    # At most TRAINING_DOCUMENTS ids of each language.
    sample = docs.select("doc_id", "text", "lang").dropna().join(
        F.broadcast(chosen), F.col("doc_id") == F.col("_chosen"), "left_semi")
    uses = (sample.select("text", "lang").mapInArrow(_counted, "lang string, gram long, uses long")
            .groupBy("lang", "gram").agg(F.sum("uses").alias("uses")).persist())
    size = Window.partitionBy("gram")
    totals = uses.groupBy("lang").agg(F.sum("uses").alias("total"))
    kept = (uses.filter("uses > 1").join(F.broadcast(totals), "lang")
            .withColumn("rate", F.col("uses") / F.col("total"))
            .withColumn("most", F.max("rate").over(size)).filter(F.col("rate") >= LEAST_SHARE * F.col("most"))
            .select("lang", "gram").toArrow())
    uses.unpersist()
    languages = tuple(sorted(set(kept["lang"].to_pylist())))
    masks = np.zeros((SLOTS, max(1, -(-len(languages) // 64))), dtype=np.uint64)
    names, grams = np.array(kept["lang"].to_pylist()), kept["gram"].to_numpy().astype(np.int64).view(np.uint64)
    for k, language in enumerate(languages):
        for slots in _slots(grams[names == language]):
            masks[slots, k // 64] |= np.uint64(1 << (k % 64))
    return LanguageModel(languages, masks)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    Null texts, texts without a letter, and all texts if no language was learned are ``und`` with score 0.
    """
    # The table has a fixed size: SLOTS positions of 8 bytes for up to 64 languages.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        chance = known.chance()
        for part in text_slices(batches):
            if known.languages:
                language, score = known.predict(part.column("text"), chance)
            else:
                language, score = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(language, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        named, "doc_id long, lang_pred string, score double")
