"""Token files hold what the tokenizer makes of each text, in order, and are searched by document."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwise.llm.jobs import vocabulary_path
from tickwise.llm.token_files import END, WordEncoder, read_token_files, token_checksums, write_token_files

DOCS = "doc_id long, text string, part string, ids string, _text string"
#: Made-up texts with signs that tokenizers treat in their own ways.
ODD = ["", None, " \n\t ", "It's  A TEST of\nGaps", "é ́x Ö", "a\x1cb \x1f c", "<|endoftext|>x<|startoftext|> <|endoftext|>",
       "ΟΔΥΣΣΕΥΣ ΟΣ", "12345 3.14 x_y", "汉字 没有 空格", "😀😀 👩‍👩‍👧", " a\u0085b\x0bc\x0cd", "İstanbul ǅ ﬁ"]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("word_bpe_49k.json")


def _texts():
    draw = random.Random(5)
    return ODD + [" ".join(draw.choice(ODD[3:]) for _ in range(k % 9)) for k in range(200)] + ["word " * 80_000]


def test_files_give_back_every_token_in_order(spark, tmp_path, path):
    texts = _texts()
    rows = [(k * 3, text, "p", "i", "t") for k, text in enumerate(texts)] + [(None, texts[3], "", "", "")] * 40 + [(9, texts[3], "", "", "")] * 2
    folder = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame(rows, DOCS).repartition(4), folder, path)
    tokenizer = Tokenizer.from_file(path)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(str(r[0]) for r in rows)
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    start = 0
    for row in found:
        text = texts[3] if row.doc_id is None else texts[row.doc_id // 3]
        assert row.ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens
    sums = {r.start: r for r in token_checksums(read_token_files(spark, folder)).collect()}
    assert all(sums[r.start].ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
               and sums[r.start].n_tokens == r.n_tokens for r in found)
    one = read_token_files(spark, folder).filter("doc_id = 33")
    assert "EqualTo(doc_id,33)" in one._jdf.queryExecution().toString() and one.count() == 1


def test_no_documents(spark, tmp_path, path):
    write_token_files(spark.createDataFrame([], DOCS), str(tmp_path / "none"), path)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_known_words_stay_within_their_memory(path):
    encoder, tokenizer = WordEncoder(path, memory=3000), Tokenizer.from_file(path)
    for k in range(200):
        text = f"a{k} b x{'y' * k}, Z{'y' * k}! 'S it's, o'd. x's; "
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert len(encoder) + len(encoder._older) < 3000 / 200
