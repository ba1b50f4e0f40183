"""Corpus operators against plain versions of themselves, on small made-up documents with odd rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import archives, chat, cutting, exact_duplicates, fingerprints, jobs, languages, mixing
from tickwise.llm import near_duplicates, packing, token_counts, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "te", "ru") for b in ("n", "sta", "vel", "po", "ri", "da")]
DOCS = "doc_id long, text string, source string, lang string, key string, _row string, score int"


def _text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def rows():
    """Distinct texts, exact and near copies, null, empty and blank texts, a very long one and a null source."""
    texts = [_text(k, 30 + 7 * k) for k in range(40)]
    texts += [texts[3]] * 25 + [texts[5] + " end", texts[6].replace(" ", "  ", 3), None, "", " \n ", "one", "One",
                                _text(99, 60_000), "über 😀 straße\n\n x", "<|endoftext|> a"]
    texts += [" ".join((texts[7] + " ").split()[:-k]) for k in range(1, 12)]
    return [(k * 3, t, None if k % 9 == 0 else f"s{k % 4}", "xx", "k", "r", 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates.exact_duplicates(docs).collect()} == want
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_exact_duplicates_of_a_text_on_many_pages(docs, rows, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "PAGE_BYTES", 300)
    found = {r.doc_id: r.group_size for r in exact_duplicates.exact_duplicates(docs).collect()}
    sizes = Counter(r[1] or "" for r in rows)
    assert found == {r[0]: sizes[r[1] or ""] for r in rows}


def test_each_bucket_of_the_index_is_one_file_that_new_texts_are_looked_up_in(spark, docs, rows, empty, tmp_path):
    path = str(tmp_path / "index")
    index = exact_duplicates.write_index(docs, path)
    files = index.select("bucket", F.input_file_name().alias("file")).distinct().collect()
    assert len(files) == len({r.bucket for r in files}) == len({r.file for r in files}) > 1
    sizes, last = Counter(r[1] or "" for r in rows), {r[1] or "": r[0] for r in rows}
    asked = [rows[3][1], rows[3][1], None, "never seen", rows[50][1]]
    found = exact_duplicates.look_up(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), path)
    assert sorted(map(tuple, found.collect())) == [(k, last.get(t or ""), sizes[t or ""]) for k, t in enumerate(asked)]
    assert exact_duplicates.look_up(empty, path).count() == 0


def test_buckets_split_until_none_is_overfull():
    load = np.random.default_rng(1).random(256)
    buckets = exact_duplicates.split_buckets(load, 9)
    assert np.bincount(buckets, load).max() <= 9 and (np.diff(buckets) >= 0).all()


def _components(rows, words):
    sets = {}
    for doc_id, text, *_ in rows:
        found = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if root == before:
            break
    return {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("words, block", [(2, 4096), (5, 4096), (2, 4)])
def test_near_duplicates(docs, rows, empty, monkeypatch, words, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs, words).collect()} == _components(rows, words)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_targets_follow_the_weights_and_stop_at_twice_a_source(spark):
    for sizes in ([100, 100, 100], [10, 500, 500, 80], [1000, 1, 1, 1, 7], [3], [5, 0, 40]):
        weights = [(5, 2, 1)[k % 3] for k in range(len(sizes))]
        want, free = [0.0] * len(sizes), set(range(len(sizes)))
        while free:
            level = (1.5 * sum(sizes) - sum(want[k] for k in range(len(sizes)) if k not in free)) / sum(weights[k] for k in free)
            full = {k for k in free if weights[k] * level > 2 * sizes[k]}
            for k in full or free:
                want[k] = 2.0 * sizes[k] if full else weights[k] * level
            free = free - full if full else set()
        made = spark.createDataFrame([(f"s{k}", n) for k, n in enumerate(sizes)], "source string, size long")
        assert [r.target for r in mixing.source_targets(made).orderBy("source").collect()] == pytest.approx(want)


def test_every_stretch_of_the_schedule_has_the_sources_in_their_proportions(spark):
    made = [(k, _text(k, 4000), f"s{k % 3}") for k in range(90)]
    mixture, found = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string"))
    slots, first = defaultdict(set), {}
    for r in mixture.collect():
        slots[r.slot].add(r.doc_id % 3)
        first[r.doc_id] = min(r.slot, first.get(r.doc_id, r.slot))
    assert {r.doc_id: r.first_slot for r in found.collect() if r.taken} == first
    order = [min(slots[k]) for k in sorted(slots)]
    shares = {s: order.count(s) / len(order) for s in range(3)}
    for end in range(1, len(order) + 1):
        assert all(abs(order[:end].count(s) - shares[s] * end) < 4 for s in range(3))


def test_mixture(docs, rows, empty):
    _, found = mixing.mix_sources(docs)
    found = found.collect()
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(found) == len(rows) and all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in found))
    assert sorted(found) == sorted(mixing.mix_sources(docs)[1].collect())
    assert mixing.mix_sources(empty)[1].count() == 0


def test_packing_gives_back_every_token(docs, rows, empty):
    from tokenizers import Tokenizer
    path = jobs.vocabulary_path()
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack_documents(docs, path, with_ids=True).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        pieces[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids = [i for _, part in sorted(pieces[doc_id].items()) for i in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.ROOM
    assert packing.pack_documents(empty, path).count() == 0


def test_cutting_patterns_use_every_length():
    lengths, demand = np.array([3, 7, 11, 20, 33]), np.array([40, 31, 17, 9, 5])
    found = cutting.cutting_patterns(lengths, demand, 40)
    assert (sum(p * n for p, n in found) == demand).all() and all(p @ lengths <= 40 for p, _ in found)
    assert sum(n for _, n in found) <= np.ceil(lengths @ demand / 40) + 2


def test_fingerprints(docs, rows, empty):
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    texts = [r[1] or "" for r in rows]
    for (doc_id, *_), text, after in zip(rows, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert len({found[r[0]].fingerprint for r in rows if r[1] == rows[3][1]}) == 1
    assert np.mean([found[r[0]].near_edited for r in rows[10:39]]) > 0.2 > np.mean([found[r[0]].near_next for r in rows[10:39]])
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_toxicity_on_held_out_documents(spark, empty):
    # Made-up insults: a word, and a stem with changing endings.
    bad = {k: _text(k, 80) + (" blarg, x" if k % 2 else f" zonkel{WORDS[k % 30]} y") * 2 for k in range(0, 600, 6)}
    docs = spark.createDataFrame([(k, bad.get(k, _text(k, 80))) for k in range(600)] + [(601, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k in bad)) for k in range(0, 400)] + [(1, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[k] >= toxicity.THRESHOLD) == (k in bad) for k in range(400, 600)) and scores[601] < 0.3
    assert toxicity.fit_toxicity(empty, labels).scores(empty.select("text").toArrow()["text"].combine_chunks()).size == 0


def test_languages_on_held_out_documents(spark, empty):
    own = {"aa": "kalo mista teru", "bb": "vozhi grund schel", "cc": "õpik jää öö"}
    made = [(k, " ".join(random.Random(k).choices(own[lang].split() + ["the"], k=20)), lang)
            for k, lang in enumerate(list(own) * 30)]
    docs = spark.createDataFrame(made + [(900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = languages.fit_languages(docs.filter("doc_id < 60"))
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, model).collect()}
    assert all(found[k] == lang for k, _, lang in made) and found[900] == found[901] == languages.UNKNOWN
    assert {r.lang_pred for r in languages.identify_languages(docs, languages.fit_languages(empty)).collect()} == {"und"}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    made = [(1, "http://a.example/\r\nx", long), (2, None, long), (3, "u", None), (4, "u", "s"), (5, "u", "s"), (6, "u", long)]
    made += [(k, "u", f"<html>{_text(k, 90)}</html>") for k in range(7, 60)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    found = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, str(tmp_path / "w"))).collect()}
    for page_id, _, html in made:
        payload, revisit = (html or "").encode(), page_id in (1, 2)
        assert found[page_id][:5] == (page_id, len(payload), hashlib.sha1(payload).hexdigest(),
                                      "revisit" if revisit else "response", 6 if revisit else None)
        assert found[page_id].html == (None if revisit else html or "")
    assert archives.read_archives(archives.write_archives(pages.limit(0), str(tmp_path / "e"))).count() == 0


def test_archives_keep_every_payload_of_a_page(spark, tmp_path):
    a, b, c = (f"<html>{_text(k, 300)}</html>" for k in (1, 2, 3))
    made = [(1, a), (1, b), (2, a), (3, c), (3, b), (4, c), (4, b), (None, a)]
    pages = spark.createDataFrame([(i, "u", h) for i, h in made], "page_id long, url string, html string")
    found = archives.read_archives(archives.write_archives(pages, str(tmp_path / "w"))).collect()
    last = {a: 2, b: 4, c: 4}
    want = [(i, hashlib.sha1(h.encode()).hexdigest(), *((last[h], None) if i and i < last[h] else (None, h))) for i, h in made]
    assert Counter((r.page_id, r.payload_digest, r.refers_to, r.html) for r in found) == Counter(want)


def _cheapest(roles):
    """The least cost over all choices, by trying them in turn."""
    costs = {"": 0}
    for role in roles:
        new = {}
        for state, cost in costs.items():
            for a, b, step, *_ in chat._moves(role):
                if chat.STATES[a] == state:
                    new[chat.STATES[b]] = min(new.get(chat.STATES[b], 99), cost + step)
        costs = new
    return min(c + chat.INSERT * (s == "system") for s, c in costs.items())


def test_chats_become_legal_at_the_least_cost(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH", 3)
    made = [(c, t, random.Random(c * 50 + t).choice(["user", "assistant", "system", " User", None, "bot"]), f"t{t}<|user|>")
            for c in range(30) for t in range(c % 12 + 1)]
    turns = spark.createDataFrame(made + made[:5] + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    parts = defaultdict(list)
    for r in chat.format_chats(turns).collect():
        parts[r.conv_id].append((r.turn, r.place, r.rendered))
    assert sum(map(len, parts.values())) == len(made) + 1
    for found in parts.values():
        text = "".join(p for *_, p in sorted(found))
        roles = [line[2:-2] for line in text.split("\n") if line.startswith("<|") and line != "<|end|>"]
        state = ""
        for role in roles:
            assert role in chat.LEGAL[state]
            state = role
        assert text.endswith("<|end|>\n") and state != "system"


def test_repair_takes_the_cheapest_way():
    for seed in range(60):
        roles = tuple(random.Random(seed).choices(["user", "assistant", "system", "unknown"], k=seed % 7 + 1))
        ends = chat.repair(roles, 0)
        assert min(c + chat.INSERT * (k == 1) for k, (c, _) in enumerate(ends) if c is not None) == _cheapest(roles)


def test_token_counts(docs, rows):
    pieces = {"▁": -3.0, "▁ka": -2.0, "n": -4.0, "lo": -3.0, "sta": -3.5, "k": -5.0, "a": -4.5, "▁lo": -2.5, "l": -6.0, "o": -6.0}
    counter = token_counts.TokenCounter(pieces)

    def best(word):
        table = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(table[end - 1][0] + size * counter._unknown, table[end - 1][1] + size)]
            ways += [(table[k][0] + pieces[word[k:end]], table[k][1] + 1) for k in range(end) if word[k:end] in pieces]
            table.append(max(ways, key=lambda w: w[0]))
        return table[-1][1]

    words = WORDS + ["kan", "kalo", "über", "ka"]
    assert counter.count([[w] for w in words]) == [best("▁" + w) for w in words]
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, jobs.vocabulary_path("piece_bpe_32k.model")).collect()}
    assert all(found[i].words == len((t or "").split()) for i, t, *_ in rows)


def test_token_counts_equal_those_of_a_unigram_model(spark, tmp_path):
    import sentencepiece
    path = str(tmp_path / "unigram")
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter([_text(k, 40) for k in range(300)]), model_prefix=path, model_type="unigram", vocab_size=330,
        byte_fallback=True, normalization_rule_name="identity", remove_extra_whitespaces=False, hard_vocab_limit=False,
        minloglevel=2)
    model = sentencepiece.SentencePieceProcessor(model_file=f"{path}.model")
    texts = [_text(k, 50) for k in range(400, 430)]
    texts += [t.replace(" ", gap, 9) for t in texts for gap in ("\n", "  ", " \n\n", "\t", "\n   ", " \t ")] + [" ", " \n ", "\n", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.tokens for r in token_counts.count_tokens(docs, f"{path}.model").collect()}
    assert found == {k: len(model.encode(t or "")) for k, t in enumerate(texts)}


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    once = corpus_pipeline.keep_one_of_each_text(spark, docs, root)
    assert once.columns == docs.columns and once.count() == docs.select("text").distinct().count()
    assert corpus_pipeline.run(spark, root).agg(F.sum("length")).first()[0] > 0


def test_pipeline_decides_by_row_when_doc_ids_repeat_or_are_missing(spark):
    import corpus_pipeline
    a, b, c = (_text(k, 60) for k in (1, 2, 3))
    made = [(5, a), (5, b), (9, a), (7, c), (7, c), (None, "x y"), (None, "x y"), (None, c), (8, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in made], "doc_id long, text string, source string")

    def kept(stage, docs):
        return sorted(((r.doc_id, r.text or "") for r in stage(spark, docs, "").collect()), key=str)

    assert kept(corpus_pipeline.keep_one_of_each_text, docs) == sorted([(5, b), (9, a), (7, c), (None, "x y"), (8, "")], key=str)
    near = docs.filter("text != ''").union(spark.createDataFrame([(None, b + " end", "s"), (5, a + " end", "s")], docs.schema))
    found = kept(corpus_pipeline.keep_one_of_near_duplicates, near)
    assert [i for i, _ in found].count(5) == 2 and {(7, c), (None, "x y")} < set(found) and len(found) == 4


def test_pipeline_mixes_rows_without_a_doc_id_one_by_one(spark):
    import corpus_pipeline
    from tickwise.llm.mixing import mix_sources
    made = [(None if k % 2 else 4, _text(k, 50 + k), f"s{k % 3}") for k in range(90)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string").coalesce(1)
    want = Counter()
    for r in mix_sources(docs)[1].collect():
        want[r.doc_id, r.source, r.size] += -(-r.taken // r.size)
    found = Counter((r.doc_id, r.source, len(r.text.split())) for r in corpus_pipeline.mix_by_source(spark, docs, "").collect())
    assert found == +want and len(found) < len(made)
