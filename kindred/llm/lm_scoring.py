"""Score documents with a stupid-backoff n-gram model of the corpus they stand in.

Documents are grouped into slices by a hash of doc_id. A slice asks for the corpus
counts of its distinct n-grams, one packed row per slice and hash range; each
range sums what all slices hold of it and answers every slice; the slice joins
the answers to its documents' n-grams and sums a score per document. So an n-gram
crosses the network once per slice however often it occurs, and no task holds
more than a slice or a hash range.

A document's own occurrences are left out of the counts, or every document would
confirm itself. The score of a word after up to ``order - 1`` earlier words is
count(n-gram) / count(context) at the longest n-gram that other documents hold,
times ``BACKOFF`` for every word dropped from the context; a word that no other
document holds counts as half an occurrence.

Words are lower-cased (A-Z) runs of non-blank characters; n-grams don't cross
documents. A null or empty text has no words, a total of 0 and a null mean.
Repeated rows are documents of their own and confirm each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.spans import Hasher, Texts, ngrams, pack, unpack, word_bytes
from kindred.llm.tables import read_corpus

ORDER = 3
BACKOFF = 0.4
#: Text bytes in a slice, and n-grams in a hash range, about.
SLICE_BYTES = 4 << 20
RANGE_NGRAMS = 4 << 20
#: Bits that name an n-gram. Of D distinct n-grams, one in 2^48 / D shares its name with another.
NAME_BITS = 48


def _ngrams(texts: Texts, order: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each word's text, and per length 1 to ``order`` the n-grams' names and first words."""
    starts, ends, owner = texts.runs(word_bytes()[texts.data])
    words = Hasher(lower=True)(texts.data, starts, ends)
    short = np.uint64(64 - NAME_BITS)
    return owner, [(named >> short, first) for named, first in (ngrams(words, owner, n) for n in range(1, order + 1))]


def _slice_texts(table: pa.Table) -> Texts:
    return Texts(table.column("text"))


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, log_score (natural, summed) and mean_log_score."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_slices = size // SLICE_BYTES + 1
    n_ranges = size * order // 6 // RANGE_NGRAMS + 1
    width = (1 << NAME_BITS) // n_ranges + 1
    sliced = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(n_slices)).alias("slice"), "doc_id", "text")

    def ask(table: pa.Table) -> pa.Table:
        """The distinct n-grams of a slice with their counts, by length and hash range."""
        rows = []
        for n, (names, _) in enumerate(_ngrams(_slice_texts(table), order)[1], 1):
            distinct, counts = np.unique(names, return_counts=True)
            cuts = np.searchsorted(distinct, np.arange(n_ranges + 1, dtype=np.uint64) * np.uint64(width))
            rows += [(n, r, pack(distinct[a:b]), pack(np.cumsum(counts[a:b], dtype=np.uint64)))
                     for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        number = table.column("slice")[0].as_py()
        return pa.table([pa.array([number] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.int32()),
                         pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary()),
                         pa.array([r[3] for r in rows], pa.binary())], ["slice", "n", "range", "names", "counts"])

    def total(table: pa.Table) -> pa.Table:
        """The summed counts of one hash range, handed back to each slice in the order it asked."""
        names = [unpack(x.as_py()) for x in table.column("names")]
        counts = [np.diff(unpack(x.as_py()), prepend=np.uint64(0)) for x in table.column("counts")]
        distinct, place = np.unique(np.concatenate(names), return_inverse=True)
        sums = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.uint64)[place]
        cuts = np.cumsum([len(x) for x in names])[:-1]
        answers = [pack(np.cumsum(x, dtype=np.uint64)) for x in np.split(sums, cuts)]
        return table.select(["slice", "n", "range"]).append_column("totals", pa.array(answers, pa.binary()))

    asked = sliced.groupBy("slice").applyInArrow(ask, "slice long, n int, range long, names binary, counts binary")
    told = asked.groupBy("n", "range").applyInArrow(total, "slice long, n int, range long, totals binary")
    n_words = texts.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] or 0

    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _slice_texts(documents)
        owner, grams = _ngrams(texts, order)
        own_words = np.bincount(owner, minlength=texts.n)
        rows = sorted(answers.to_pylist(), key=lambda r: (r["n"], r["range"]))
        others = []  # per length, how often other documents hold the n-gram
        for n, (names, first) in enumerate(grams, 1):
            sums = [np.diff(unpack(r["totals"]), prepend=np.uint64(0)) for r in rows if r["n"] == n]
            distinct, place = np.unique(names, return_inverse=True)
            totals = np.concatenate(sums).astype(np.int64) if sums else np.zeros(0, np.int64)
            _, pair, own = np.unique(place + owner[first] * max(len(distinct), 1), return_inverse=True, return_counts=True)
            at = np.zeros(len(owner), np.int64)
            at[first] = totals[place] - own[pair]
            others.append(at)
        rest = (n_words - own_words)[owner]
        value = np.where(others[0] > 0, others[0], 0.5) / np.maximum(rest, 1)
        dropped = np.full(len(owner), order - 1)
        for n in range(2, order + 1):  # the longest n-gram that others hold decides
            last = grams[n - 1][1] + n - 1
            seen = others[n - 1][last - n + 1]
            known = last[seen > 0]
            value[known] = seen[seen > 0] / others[n - 2][known - n + 1]
            dropped[known] = order - n
        depth = np.arange(len(owner)) - np.searchsorted(owner, owner)  # words before it in its text
        dropped -= np.maximum(order - 1 - depth, 0)  # a context that the text doesn't have isn't dropped
        logs = np.log(value) + dropped * np.log(backoff)
        sums = np.bincount(owner, logs, texts.n)
        return pa.table([documents.column("doc_id"), pa.array(own_words, pa.int64()), pa.array(sums, pa.float64()),
                         pa.array(sums / np.maximum(own_words, 1), pa.float64(), mask=own_words == 0)],
                        ["doc_id", "n_words", "log_score", "mean_log_score"])

    return sliced.groupBy("slice").cogroup(told.groupBy("slice")).applyInArrow(
        score, "doc_id long, n_words long, log_score double, mean_log_score double")


def score_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's score under the model of all other documents."""
    return score_documents(read_corpus(spark, source_dir, "documents"))
