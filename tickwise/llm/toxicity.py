"""Toxic documents, by weak supervision.

Many weak voters each look for one thing: a word of a lexicon, or a pattern (any
word that begins in a certain way, whatever its ending). A generative model of
their votes estimates how often each fires in toxic and in clean documents and
which of them repeat each other, and gives every training document a
probability of being toxic. A linear classifier learns from these
probabilities and scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text_arrays import SpanHasher, distinct_pairs, mix, spans, text_slices, utf8

#: The classifier is fitted on at most this many labelled documents of up to so many bytes each.
TRAINING_DOCUMENTS = 6000
TRAINING_BYTES = 200_000
VOTERS = 400
#: A term is considered if at least so many toxic documents have it.
LEAST_TOXIC = 4
#: Voters with a higher correlation within a class count as repeats of each other.
SAME_VOTE = 0.5
THRESHOLD = 0.3

#: Patterns are the first so many bytes of a word; 0 is the whole word.
_BEGINNINGS = (0, 4, 5, 6, 7)

# Letters, digits and everything beyond ASCII make words.
_BETWEEN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word and word beginning, in lower case."""
    data, offsets = utf8(pc.utf8_lower(column))
    starts, ends, rows = spans(data, offsets, _BETWEEN_WORDS)
    hasher = SpanHasher(data)
    found = []
    for length in _BEGINNINGS:
        long = ends - starts >= length
        begin = starts[long]
        name = hasher(begin, begin + length if length else ends[long])
        found.append((rows[long], mix(name + np.uint64(length))))
    return tuple(np.concatenate(side) for side in zip(*found))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier on the presence of terms; ``terms`` are ascending hashes."""

    terms: np.ndarray
    weights: np.ndarray
    base: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        total = np.full(len(column), self.base)
        if len(self.terms):
            rows, terms = _terms(column)
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            hit = self.terms[at] == terms
            seen = np.unique(rows[hit] * len(self.terms) + at[hit])
            total += np.bincount(seen // len(self.terms), self.weights[seen % len(self.terms)], len(column))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def choose_voters(inside: np.ndarray, every: np.ndarray, share: float) -> np.ndarray:
    """The places of terms that are tied to toxic documents more firmly than chance would tie the best of so many.

    ``inside`` and ``every`` count the toxic documents and all documents with a term; ``share`` of all are toxic.
    """
    expected = every * share
    clean = np.maximum(every - inside, 1e-9)
    surprise = 2 * (inside * np.log(inside / expected) + clean * np.log(clean / (every - expected)))
    firm = np.flatnonzero((inside > expected) & (surprise > 2 * np.log(max(len(inside), 2)) + 2))
    return np.sort(firm[np.argsort(-surprise[firm], kind="stable")[:VOTERS]])


def label_model(votes: np.ndarray, first_guess: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each document is toxic, from 0/1 votes (document x voter).

    Expectation maximisation: how often each voter fires in either class, and the correlations between voters within
    a class. A voter that repeats others counts for a part only.
    """
    guess = np.clip(first_guess.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        weight = np.stack([1 - guess, guess])
        size = weight.sum(axis=1, keepdims=True)
        rate = (weight @ votes + 0.1) / (size + 1)
        spread = sum((votes - rate[k]).T @ ((votes - rate[k]) * weight[k][:, None]) for k in (0, 1))
        scale = np.sqrt(np.diag(spread)) + 1e-9
        alike = spread / scale / scale[:, None]
        repeats = np.where(alike > SAME_VOTE, alike, 0).sum(axis=1).clip(1)
        fired, silent = np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0]))
        odds = np.log(size[1] / size[0]) + (votes * fired + (1 - votes) * silent) @ (1 / repeats)
        new = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4)
        if np.abs(new - guess).max() < 1e-4:
            break
        guess = new
    return guess


def _fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Weights and, last, the constant of a logistic regression on probabilities, by Newton steps."""
    features = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.full(features.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        now = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (now - target) + ridge * weights
        curve = (features * (now * (1 - now) + 1e-6)[:, None]).T @ features + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _document_terms(sample: pa.Table, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, term) once for each document that has it; of ``wanted`` terms, (row, place in wanted)."""
    rows, terms, before = [np.empty(0, np.int64)], [np.empty(0, np.uint64 if wanted is None else np.int64)], 0
    for part in text_slices(sample.to_batches()):
        inside, found = _terms(part.column("text"))
        if wanted is not None:
            at = np.minimum(np.searchsorted(wanted, found), max(len(wanted) - 1, 0))
            hit = wanted[at] == found if len(wanted) else np.zeros(len(found), dtype=bool)
            inside, found = inside[hit], at[hit]
        inside, found, _ = distinct_pairs(inside, found)
        rows.append(inside + before)
        terms.append(found)
        before += part.num_rows
    return np.concatenate(rows), np.concatenate(terms)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents: ``docs(doc_id, text)``, ``labels(doc_id, toxic)``.

    Null labels are ignored. With labels of one kind only, every document gets their share of toxic ones as its score.
    """
    labelled = (labels.select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("_toxic"))
                .dropna().orderBy(F.xxhash64("_labelled"), "_labelled", "_toxic").limit(TRAINING_DOCUMENTS))
    sample = (docs.select("doc_id", "text").join(F.broadcast(labelled), F.col("doc_id") == F.col("_labelled"))
              .filter(F.octet_length("text") <= TRAINING_BYTES).select("text", "_toxic").toArrow())
    toxic = sample["_toxic"].to_numpy().astype(float)
    nothing = ToxicityModel(np.empty(0, np.uint64), np.empty(0), -30.0)
    if not toxic.size:
        return nothing
    share = toxic.mean()
    if share in (0, 1):
        return ToxicityModel(nothing.terms, nothing.weights, -30.0 if share == 0 else 30.0)
    bad = sample.filter(pc.equal(sample["_toxic"], 1))
    _, terms = _document_terms(bad)
    terms, uses = np.unique(terms, return_counts=True)
    terms = terms[uses >= LEAST_TOXIC]
    rows, places = _document_terms(sample, terms)
    chosen = choose_voters(np.bincount(places, toxic[rows], len(terms)),
                           np.bincount(places, minlength=len(terms)).astype(float), share)
    votes = np.zeros((len(toxic), len(terms)), dtype=bool)
    votes[rows, places] = True
    votes, voters = votes[:, chosen].astype(float), terms[chosen]
    weights = _fit_linear(votes, label_model(votes, toxic))
    return ToxicityModel(voters, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; a null text counts as empty."""
    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, whose score is below ``threshold``."""
    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(model.scores(part.column("text")) < threshold))

    return docs.mapInArrow(kept, docs.schema)
