"""Corpus operators against plain computations over small made-up texts.

Every table here holds null, empty and repeated texts and extra columns whose
names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kindred.llm import decontamination, lm_scoring, mixing, ngram_join, quality_rules, token_records, toxicity, url_filter, warc
from kindred.llm.tables import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size long, a string, key string, score double"


def _texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["ana", "Bel", "çop", "dû", "eel", "fig!", "gap", "hut", "ion", "jam"]
    line = lambda n: " ".join(draw.choices(words, k=n))
    base = [line(60) for _ in range(6)]
    texts = [None, "", "  \n\t", "one", "one two", "ONE two", *base, *base[:3], base[0].replace("ana", "ANA")]
    for text in base:  # near copies, at various distances
        for edits in (1, 2, 4):
            some = text.split()
            for _ in range(edits):
                some[draw.randrange(len(some))] = "new"
            texts.append(" ".join(some))
    texts += [f"{base[0]}\n{base[1]}\n{base[0]}", "\n".join(base[:4]), line(4000), *(line(draw.randint(1, 30)) for _ in range(30))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", i, "x", "y", 0.5) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _small(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_measures(docs, empty):
    got = {r["doc_id"]: r for r in quality_rules.rule_ledger(docs).collect()}
    for i, text in enumerate(_texts()):
        text, words, places, lines = text or "", WORD.findall(text or ""), defaultdict(list), Counter()
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        repeated = {j for at in places.values() if len(at) > 1 for k in at for j in range(k, k + 8)}
        lines.update(x for x in text.split("\n") if WORD.search(x))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected, i
    assert quality_rules.rule_ledger(empty).count() == 0


def test_ablation_counts(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (2,), (1,)], "failed long")
    got = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablate(ledger, "base-1").collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (2, 1)}


def test_similar_documents(spark, docs, empty):
    sets = {}
    for i, text in enumerate(_texts()):
        words = WORD.findall(_small(text))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:  # spread the least id along links
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    group[i] = group[j] = min(group[i], group[j])
    got = ngram_join.join_similar(docs, Workspace(spark, "test")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.join_similar(empty, Workspace(spark, "test")).count() == 0


def test_pipeline_drops_near_copies(spark):
    words = [f"w{k}" for k in range(100)]
    changed = [*words[:30], "new", *words[31:70], "new", *words[71:]]  # shares 86 of 106 5-word n-grams, 92 of 104 3-word ones
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(reversed(words))), (4, None)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()) == [1, 3, 4]


def test_benchmark_phrases(spark, docs, empty):
    texts = _texts()
    items = {"7": texts[6][20:200], "10": "two", "8": None, "9": "", "11": texts[7].upper()}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = defaultdict(set)
    for item, text in items.items():
        words = cut.findall(_small(text))
        for k in range(max(1, len(words) - 9)) if words else ():
            phrases[tuple(words[k : k + 10])].add(item)
    expected = {}
    for i, text in enumerate(texts):
        words, hits, names = cut.findall(_small(text)), set(), set()
        for phrase, of in phrases.items():
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k : k + len(phrase)]) == phrase:
                    hits |= set(range(k, k + len(phrase)))
                    names |= of
        expected[i] = (len(words), sorted(hits), sorted(names))
    index = Workspace(spark, "test").keep(decontamination.build_index(docs), "index")
    for block in (decontamination.BLOCK, 7):  # in one pass and in many
        found = decontamination.find_phrases(index, decontamination.item_phrases(table), block=block).collect()
        assert {r["doc_id"]: (r["n_words"], r["hits"], r["item_ids"]) for r in found} == expected
    assert decontamination.search_benchmark(empty, table, Workspace(spark, "test")).count() == 0


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red a b blue"), (2, "red a b c d blue"), (3, "red"), (4, "blue")], "doc_id long, text string")
    pair = decontamination.item_phrases(spark.createDataFrame([("x", "blue red")], "item_id string, text string"))
    index = Workspace(spark, "test").keep(decontamination.build_index(docs), "index")
    assert [r["doc_id"] for r in decontamination.find_phrases(index, pair, within=3).collect() if r["hits"]] == [1]


def test_backoff_scores(docs, empty):
    texts = [[w for w in WORD.findall(_small(t))] for t in _texts()]
    grams = lambda words: Counter(tuple(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    own = [grams(w) for w in texts]
    every, total = sum(own, Counter()), sum(map(len, texts))
    got = {r["doc_id"]: r for r in lm_scoring.score_documents(docs).collect()}
    for i, words in enumerate(texts):
        score = 0.0
        for k in range(len(words)):
            context = words[max(0, k - 2) : k]
            others = lambda gram: every[gram] - own[i][gram]
            factor = 1.0
            while context and not others((*context, words[k])):
                context, factor = context[1:], factor * lm_scoring.BACKOFF
            gram = (*context, words[k])
            score += np.log(factor * ((others(gram) / others(gram[:-1])) if context else (others(gram) or 0.5) / max(total - len(words), 1)))
        assert got[i]["n_words"] == len(words)
        assert got[i]["log_score"] == pytest.approx(score, abs=1e-6), i
        assert (got[i]["mean_log_score"] is None) == (not words)
    assert lm_scoring.score_documents(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    mix = mixing.mix_sources(docs).toPandas().merge(docs.select("doc_id", F.coalesce("source", F.lit("~")).alias("of")).toPandas())
    by = mix.groupby("of").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), given=("source_size", "first"))
    assert (by["size"] == by["given"]).all() and ((by["taken"] - by["target"]).abs() <= 0.5).all()
    assert (mix["taken"] <= 3 * mix["size"]).all() and by["target"].sum() == pytest.approx(mix["size"].sum())
    written = mixing.mixed_documents(docs, mixing.mix_sources(docs))
    assert written.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in written.collect()) == mix["taken"].sum()
    assert mixing.mix_sources(empty).count() == 0


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 10), ("d", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30.0, "b": 60.0, "c": 30.0, "d": 0.0})


def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = token_records.write_records(docs, path, Workspace(spark, "test"))
    assert sorted(map(tuple, token_records.read_records(files).collect())) == expected
    assert token_records.read_records(token_records.write_records(empty, path, Workspace(spark, "test"))).count() == 0


def test_rows_without_an_id_get_records(spark):
    table = spark.createDataFrame([(-5, "one"), (None, "two words"), (3, "one"), (None, None)], "doc_id long, text string")
    files = token_records.write_records(table, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), Workspace(spark, "test"))
    got = sorted(token_records.read_records(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, None, -5, 3] and got[0]["n_tokens"] == 1 < got[1]["n_tokens"]


def test_pieces_of_text_encode_like_whole_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from kindred.llm.spans import Texts

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        encoder = token_records.Encoder(f.read())
    draw, parts = random.Random(3), [" ", "  ", "\n", "\u00a0", "\u3000", "\u2003", "\u0085", "a", "é", "1", "'s", ".", "中", "😀", " ß", "foo"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)]
    ids, bounds = encoder(Texts(pa.array(texts)))
    whole = Tokenizer.from_file(path)
    assert all(ids[a:b].tolist() == whole.encode(t, add_special_tokens=False).ids for t, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True))


def test_damaged_record_is_noticed():
    import io

    record = token_records.frame(b"12345678ab")
    assert token_records.read_record(io.BytesIO(record)) == b"12345678ab"
    with pytest.raises(ValueError):
        token_records.read_record(io.BytesIO(record[:-6] + b"x" + record[-5:]))


def test_archives_round_trip(spark):
    long = "<p>ä" + "x" * 1000
    pages = [(1, "http://a/ü", long), (2, None, long), (3, "b\r\nc", None), (4, "d", ""), (5, "e", "short"), (6, "f", "short"), (7, "g", long)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    got = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(table, Workspace(spark, "test"))).collect()}
    for page_id, _, html in pages:
        payload, revisit = (html or "").encode(), page_id in (1, 2)
        row = got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 7) if revisit else ("response", None))
        assert row["payload"] == (None if revisit else payload)
    assert warc.read_archives(warc.write_archives(table.limit(0), Workspace(spark, "test"))).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_url_rules_and_model(spark):
    urls = [("http://Example.org/es/a?b", "example.org", "/es/a", "example.org/es/", "block"), ("x://sub.example.org/en/12", "sub.example.org", "/en/12", "example.org/en/1", "block"),
            ("http://notexample.org", "notexample.org", "", None, None), ("http://a.org/x#y", "a.org", "/x", "org/", "allow"),
            ("http://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow"), (None, "", "", None, None), ("a.com/de/", "", "", None, None), ("http://casino.net/1", "casino.net", "/1", None, None)]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, label string")
    labelled = spark.createDataFrame([(f"http://{w}{i}.net/{i}", w == "casino") for i in range(40) for w in ("casino", "garden")], "url string, blocked boolean")
    got = sorted(url_filter.judge_urls(pages, labelled).collect(), key=lambda r: r["page_id"])
    for row, (_, host, path, rule, verdict) in zip(got, urls, strict=True):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert verdict is None or row["verdict"] == verdict
    assert got[-1]["verdict"] == "block"
    assert url_filter.judge_urls(pages, labelled.limit(0)).where("rule IS NULL AND verdict <> 'allow'").count() == 0


def test_toxicity_on_held_out_texts(spark, empty, monkeypatch):
    monkeypatch.setattr(toxicity, "STEPS", 4000)
    draw = random.Random(9)  # made-up words stand for toxic ones
    words = [f"w{k}" for k in range(300)]
    rows = []
    for i in range(900):
        text = draw.choices(words, k=draw.randint(5, 80))
        if toxic := i % 4 == 0:
            for _ in range(2):
                text[draw.randrange(len(text))] = draw.choice(["grobble", "snarkle"])
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    network = toxicity.train_network(table.drop("toxic"), table.drop("text"))
    got = toxicity.score_texts(table, network).withColumn("held_out", toxicity.in_held_out()).collect()
    held_out = [(r["predicted"], rows[r["doc_id"]][2]) for r in got if r["held_out"] and r["doc_id"] < 900]
    assert np.mean([a == b for a, b in held_out]) > 0.9
    assert all(0 <= r["score"] <= 1 for r in got) and len(got) == 902
    clean = toxicity.without_toxic(table, network)
    assert clean.columns == table.columns and clean.count() == sum(r["predicted"] == 0 for r in got)
    assert toxicity.train_network(empty, table.limit(0)) is None
    assert toxicity.score_texts(empty, network).count() == 0
