"""Fill-in-middle texts against a plain computation, and restored exactly."""

from __future__ import annotations

import hashlib
import re

from kindred.llm.fill_in_middle import fill_in_middle, rearrange_documents, restored_text

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "two\nlines", "two\nlines\n", "a\r\nb\n\nc", "é\nü\U0001f600\nß\n", "<", "P>\n<\nS>\n<S\n",
    "it has <P> in it\nand more", "<M>\n", *("\n".join(f"line {k} of {n}" for k in range(n)) for n in range(1, 40)), "long\n" * 300_000, "x" * 3_000_000,
]


def _expected(doc_id: int | None, text: str | None, percent: int = 100, suffix_first: int = 50) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text) or c % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if d % 100 < suffix_first else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(lines), form, len(prefix), len(middle), output


def test_matches_plain_computation(spark):
    rows = [(k, t, "x", 1) for k, t in enumerate(TEXTS)] + [(None, "no\nid\n", "x", 1), (7, TEXTS[7], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, draw_0 int")
    for options in ({}, {"percent": 60, "suffix_first": 20}):
        made = fill_in_middle(docs, **options)
        got = made.withColumn("restored", restored_text(made["form"], made["output"])).collect()
        key = lambda row: (row[0] is None, row[0] or 0)
        assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((_expected(r[0], r[1], **options) for r in rows), key=key)
        texts = dict(enumerate(TEXTS)) | {None: "no\nid\n"}
        assert all(r["restored"] == (texts[r["doc_id"]] or "") for r in got)
        assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_checksums_of_a_table(spark, tmp_path):
    rows = list(enumerate(TEXTS[:40]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    got = sorted(tuple(r) for r in rearrange_documents(spark, str(tmp_path)).collect())
    assert got == [(*(e := _expected(*row))[:5], digest(e[5]), digest(row[1])) for row in rows]
