"""Repeated passages against a count of every window of small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from kindred.llm import repeated_passages
from kindred.llm.tables import Workspace


def _expected(texts: list[str | None], length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(hash(d[p : p + length]) for d in data for p in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if counts[hash(d[p : p + length])] > 1:
                gone[p : p + length] = b"\1" * length
        edges = [p for p in range(len(d) + 1) if (gone[p - 1] if p else 0) != (gone[p] if p < len(d) else 0)]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(x for x, g in zip(d, gone) if not g)))
    return out


def _texts() -> list[str | None]:
    draw = random.Random(11)
    prose = lambda n: " ".join(draw.choice(["ab", "é", "lorem", "x", "ipsum", "dolor", "sit", "\n"]) + str(draw.randrange(40)) for _ in range(n))
    shared = [prose(draw.randint(5, 60)) for _ in range(12)]
    texts = [None, "", "short", "a" * 39, "b" * 40, "c" * 41, "d" * 500, "ab" * 300, "ab" * 301 + "d" * 60, shared[0], shared[0]]
    for _ in range(120):  # passages in changing surroundings, some cut short
        parts = []
        for _ in range(draw.randint(1, 5)):
            passage = draw.choice(shared)
            cut = draw.randrange(len(passage))
            parts.append(draw.choice([passage, passage[cut:], passage[:cut], prose(draw.randint(1, 30))]))
        texts.append(draw.choice(["", " "]).join(parts))
    near = prose(400)
    return texts + [near, near[:700] + "!" + near[701:], near[:40], near[300:341] + "?"]


@pytest.mark.parametrize("segment", [1 << 20, 333])
def test_matches_plain_count(spark, monkeypatch, segment):
    monkeypatch.setattr(repeated_passages, "SEGMENT", segment)
    texts = _texts()
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, first int, print string")
    for length in (40, 64):
        got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(docs, Workspace(spark, "repeats"), length).collect()}
        assert len(got) == len(texts)
        for k, (spans, kept) in enumerate(_expected(texts, length)):
            assert (got[k]["n_bytes"], [tuple(s) for s in got[k]["removed"]], bytes(got[k]["kept"])) == (len((texts[k] or "").encode()), spans, kept), k


def test_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other"), (2, "z" * 199), (None, "w" * 200), (None, "v" * 201)], "doc_id long, text string")
    got = repeated_passages.remove_repeats(docs, Workspace(spark, "repeats")).collect()
    assert sorted(((r["doc_id"] or 0, bytes(r["kept"])) for r in got)) == [(0, b""), (0, b"w" * 200), (1, b""), (1, b""), (1, b"other"), (2, b"z" * 199)]
    assert repeated_passages.remove_repeats(docs.limit(0), Workspace(spark, "repeats")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = [
        (r["doc_id"], len((r["text"] or "").encode()), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())
        for r, (spans, kept) in zip(rows, _expected([r["text"] for r in rows], 200))]
    got = repeated_passages.remove_repeated_passages(spark, source_dir).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
