"""Token counts under a unigram vocabulary, without tokenising a word twice.

The best way to cut a word into pieces of the vocabulary is found from left to
right: the best score of every beginning of the word follows from those of
shorter beginnings. Words that begin alike share these scores. The distinct words of a batch
are the leaves of a trie; in sorted order they are visited depth first, so that each
beginning is scored once, when its first word is met. The number of pieces at a
word's end is kept for the documents that use it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tickwise.llm.text_arrays import text_slices

#: Stands for a space, also for the one in front of a text.
WORD_START = "▁"
#: A text is cut in front of each run of spaces, whose first one is left out, and of each run of line breaks.
_CUTS = re.compile(r"(?<! ) |(?<!\n)(?=\n)")


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a vocabulary file and their log-probabilities, which are the scores in a unigram file.

    Files of merged pieces list them by frequency and hold no probabilities; these follow from the rank by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    kind = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto()).trainer_spec
    if kind.model_type == kind.UNIGRAM:
        return {piece: model.get_score(model.piece_to_id(piece)) for piece in pieces}
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def cut_text(text: str) -> list[str]:
    """The parts of a text that are divided into pieces on their own; together they hold all of its white space.

    A part is a word with the white space in front of it, but for one space. Only a part that begins with a line break
    has no such space.
    """
    return _CUTS.split(" " + text)[1:] if text else []


class TokenCounter:
    """Counts the pieces in the best division of words. A character without a piece counts as its UTF-8 bytes."""

    def __init__(self, pieces: dict[str, float], kept_words: int = 500_000):
        self._pieces = pieces
        self._longest = max(map(len, pieces), default=1)
        self._unknown = min(pieces.values(), default=0.0) - 10
        self._kept: dict[str, int] = {}
        self._most = kept_words

    def _learn(self, words: list[str]) -> None:
        pieces, longest = self._pieces, self._longest
        last = ""
        scores, counts = [0.0], [0]  # of each beginning of the last word
        for word in sorted(words):
            marked = ("" if word.startswith("\n") else WORD_START) + word.replace(" ", WORD_START)
            shared = len(commonprefix((last, marked)))
            del scores[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode("utf-8", "surrogatepass"))
                best, count = scores[end - 1] + size * self._unknown, counts[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = pieces.get(marked[start:end])
                    if score is not None and scores[start] + score > best:
                        best, count = scores[start] + score, counts[start] + 1
                scores.append(best)
                counts.append(count)
            self._kept[word] = counts[-1]
            last = marked

    def count(self, texts: list[list[str]]) -> list[int]:
        """The number of tokens of each list of words, as ``cut_text`` gives them."""
        if len(self._kept) > self._most:
            self._kept = {}
        self._learn(list(set().union(*texts).difference(self._kept)))
        return [sum(map(self._kept.__getitem__, words)) for words in texts]


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(read_pieces(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, words, tokens`` for every row of ``docs(doc_id, text)``; a null or empty text has neither.

    Words are what white space separates; white space counts as tokens too. ``vocabulary`` is a SentencePiece file that every executor can open. Nothing
    is shuffled: each task keeps the words that it has met, up to a fixed number.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for part in text_slices(batches):
            texts = [text or "" for text in part.column("text").to_pylist()]
            words = [len(text.split()) for text in texts]
            tokens = counter.count([cut_text(text) for text in texts])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "words", "tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        counted, "doc_id long, words long, tokens long")
