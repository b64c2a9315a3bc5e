"""Every pipeline stage on made-up rows with repeats, missing ids, empty texts and clashing columns."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

draw = random.Random(8)
LINES = [" ".join(draw.choices("ana bel cot dun eel fig gap hut ion jam kit lob".split(), k=60)) for _ in range(12)]
SCHEMA = "doc_id long, text string, source string, size long, stays int, member string"


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("source"))
    spark.createDataFrame([("b1", LINES[5]), ("b2", None), ("b3", "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, 2, "x") for i, t, s in rows], SCHEMA)


def _kept(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_near_copies(spark, source):
    near = LINES[0].split()
    near[30] = "new"
    rows = [(4, LINES[0], "a"), (2, " ".join(near), "a"), (None, LINES[0], "a"), (7, LINES[1], "a"), (7, LINES[1], "a"), (7, LINES[2], None),
            (None, LINES[3], "a"), (None, LINES[3], "a"), (8, None, "a"), (9, "", "a"), (10, "", "a")]
    got = corpus_pipeline.drop_near_copies(spark, _docs(spark, rows), source)
    assert _kept(got) == Counter([(2, " ".join(near)), (7, LINES[1]), (7, LINES[2]), (None, LINES[3]), (8, None), (9, ""), (10, "")])
    assert got.columns == _docs(spark, []).columns


def test_leaks(spark, source):
    rows = [(1, LINES[5], "a"), (1, LINES[6], "a"), (1, LINES[6], "a"), (None, "x " + LINES[5], "a"), (None, LINES[7], "a"), (3, None, "a"), (4, "", "a")]
    got = corpus_pipeline.drop_leaks(spark, _docs(spark, rows), source)
    assert _kept(got) == Counter([(1, LINES[6]), (1, LINES[6]), (None, LINES[7]), (3, None), (4, "")])


def test_mix_never_multiplies_rows(spark, source):
    rows = [(k // 2, LINES[k], "a") for k in range(10)] + [(1, LINES[2], "a"), (None, LINES[10], "a"), (5, None, "a"), (6, " ", "a")]
    got = _kept(corpus_pipeline.mix(spark, _docs(spark, rows), source))  # one source is taken exactly once
    assert got == Counter([(k // 2, LINES[k]) for k in range(10)] + [(None, LINES[10])])


def test_stages_on_empty_tables_and_whole_run(spark, source):
    docs = _docs(spark, [(k, LINES[k % 12], "ab"[k % 2]) for k in range(14)] + [(None, LINES[11] + " end", "a"), (20, None, "b")])
    docs.write.mode("overwrite").parquet(f"{source}/documents.parquet")
    records = corpus_pipeline.run(spark, source).collect()
    assert {r["doc_id"] for r in records} <= {None, *range(14)} and not {5, 12, 13, 20} & {r["doc_id"] for r in records}
    kept = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, kept, source).count() == 0
