"""Token ids of whole texts by a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import tiktoken

#: How a byte-level BPE vocabulary of this kind splits text before it merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ODD_SPACE = re.compile(r" (?=\s|$)")
_WORD_START = re.compile(r" (?=\S)")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if it prints, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    A word behind a space is split and merged without regard to what surrounds
    it, so its ids are kept and used again; up to ``kept_words`` of them.
    The vocabulary's special tokens are recognised in a text, as the file asks.
    """

    def __init__(self, path: str, kept_words: int = 1_000_000):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        symbols = byte_symbols()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(symbols[c] for c in piece): i
                 for piece, i in content["model"]["vocab"].items() if piece not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._kept: dict[str, bytes] = {}
        self._most = kept_words
        self._line_break = ranks[b"\n"]

    def _ids(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of words, encoded together with a line break behind each."""
        if not words:
            return
        ids = np.array(self._encoding.encode_ordinary(" " + "\n ".join(words) + "\n"), dtype="<u4")
        ends = np.flatnonzero(ids == self._line_break).tolist()
        content, start = ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self._kept[word] = content[4 * start:4 * end]
            start = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        split = [_WORD_START.split(text) if _ODD_SPACE.search(text) else text.split(" ") for text in texts]
        if len(self._kept) > self._most:
            self._kept = {}
        kept = self._kept
        new = set().union(*(words[1:] for words in split)).difference(kept)
        odd = {word for word in new if not word.isprintable()}  # may hold other white space
        self._learn(list(new - odd))
        for word in odd:
            kept[word] = self._ids(" " + word)
        found = []
        for text, (first, *words) in zip(texts, split):
            if self._special and self._special.search(text):
                found.append(array("I", self._encoding.encode(text, allowed_special="all")).tobytes())
            else:
                found.append(self._ids(first) + b"".join(map(kept.__getitem__, words)))
        return found
