"""Runs of repeated words against a search over all periods, and suffix trees against plain comparison."""

import random

import numpy as np
import pytest

from tickwise.llm.repetitions import find_repetitions, runs_of
from tickwise.llm.suffix_tree import CommonPrefixes

DOCS = "doc_id long, text string, runs string, n_words int, part string"


def _runs(words):
    """Every run, by trying each period at each place."""
    found, size = set(), len(words)
    for period in range(1, size // 4 + 1):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and not shorter:
                found.add((start, length, period))
            start = end + 1
    return sorted(found)


def _repeating(seed):
    """Made-up words of which some end in a repeated stretch."""
    draw = random.Random(seed)
    words = [draw.choice("abcdefgh"[:draw.choice([1, 2, 3, 8])]) for _ in range(draw.randint(0, 70))]
    if words and seed % 3:
        first = draw.randrange(len(words))
        period = 1 + (len(words) - first) // draw.randint(3, 10)
        words[first:] = [words[first + k % period] for k in range(len(words) - first)]
    return words


def test_common_prefixes_and_order_of_suffixes():
    for seed in range(60):
        symbols = [ord(w) - 97 for w in _repeating(seed)][:25]
        ended = [*symbols, 99]
        found = CommonPrefixes(symbols)
        order = sorted(range(len(ended)), key=lambda k: ended[k:])
        assert found.rank[order].tolist() == list(range(len(ended)))
        for a in range(len(ended)):
            for b in range(a):
                same = next(k for k in range(len(ended)) if ended[a + k] != ended[b + k])
                assert found(np.array([a]), np.array([b])) == same


@pytest.mark.parametrize("first", range(0, 400, 100))
def test_runs_equal_a_search_over_all_periods(first):
    for seed in range(first, first + 100):
        words = _repeating(seed)
        assert not words or runs_of([ord(w) for w in words]) == _runs(words)


def test_documents(spark):
    texts = [" ".join(_repeating(k)) for k in range(150)]
    texts += [None, "", " \n\t", "a", "a a a a a a", "é  é\né é\x0bé é é", "a a " * 3, "x " * 30_000,
              " ".join(map(str, range(9000))) + " 1 2 3" * 2000, texts[7], texts[7]]
    rows = [(k, text, "r", 1, "p") for k, text in enumerate(texts)] + [(None, texts[8], None, None, None)] + [(4, texts[4], "r", 1, "p")] * 2
    found = find_repetitions(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[8 if row.doc_id is None else row.doc_id] or "").encode().split()
        runs = [tuple(r) for r in row.runs]
        if len(words) < 1000:
            assert runs == _runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.n_words == len(words)
        assert row.collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)
    long = {r.doc_id: [tuple(x) for x in r.runs] for r in found if r.n_words > 1000}
    assert sorted(long.values()) == [[(0, 30_000, 1)], [(9000, 6000, 3)]]
    assert find_repetitions(spark.createDataFrame([], DOCS)).count() == 0
