"""Rule ledger: every quality rule is evaluated once per document and stored as a bit.

``rule_ledger`` measures whole texts and keeps the measurements beside a bitmask
of failed rules. A policy is a named, versioned set of rules; applying one to
the ledger is a bitwise AND, so policies can be compared, and rules dropped from
them, without reading a text again (``apply_policy``, ``ablate``).

Words are runs of characters other than the six ASCII blanks. A null text has no
words and fails the rules that an empty text fails. Repeated rows are judged one
by one. Extra columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.spans import Hasher, Texts, ngrams, pieces, word_bytes
from kindred.llm.tables import read_corpus

SYMBOLS = b"#*$%&|<>"
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rule name to the SQL condition under which a document fails it. A rule's bit is its place here; append only.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)",
}

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "full-1": tuple(RULES),
}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    in_word, hasher = word_bytes(), Hasher()
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    for batch in pieces(batches):
        texts = Texts(batch.column("text"))
        data, n = texts.data, texts.n
        is_word = in_word[data]
        starts, ends, owner = texts.runs(is_word)
        n_words = np.bincount(owner, minlength=n)

        # lines that hold a word, and how many of them are new in their text
        line_start, line_end, line_owner = texts.runs(data != 10)
        seen = np.concatenate([[0], np.cumsum(is_word, dtype=np.int64)])
        full = seen[line_end] > seen[line_start]
        lines, line_owner = hasher(data, line_start[full], line_end[full]), line_owner[full]
        _, first = np.unique(np.stack([line_owner.astype(np.uint64), lines], axis=1), axis=0, return_index=True) if len(lines) else (None, np.zeros(0, np.int64))
        n_lines = np.bincount(line_owner, minlength=n)
        n_dup = n_lines - np.bincount(line_owner[first], minlength=n)

        # words inside a window that the same text holds twice or more
        grams, at = ngrams(hasher(data, starts, ends), owner, WINDOW)
        order = np.lexsort((grams, owner[at]))
        same = (np.diff(grams[order]) == 0) & (np.diff(owner[at][order]) == 0)
        twice = np.zeros(len(order), bool)
        twice[1:] |= same
        twice[:-1] |= same
        cover = np.zeros(len(starts) + 1, np.int64)
        np.add.at(cover, at[order][twice], 1)
        np.add.at(cover, at[order][twice] + WINDOW, -1)
        repeated = np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=n)

        columns = [n_words, texts.count(is_word & ((data & 0xC0) != 0x80)), texts.count(symbol[data]),
                   n_lines, n_dup, repeated]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *MEASURES])


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, the measurements and ``failed`` (bitmask)."""
    measured = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _measure, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def apply_policy(policy: str, failed: Column | str = "failed") -> Column:
    """True where a document passes every rule of ``policy``."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablate(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only this rule rejects."""
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count("*").alias("n"))
    rules = ledger.sparkSession.createDataFrame(
        [(rule, 1 << list(RULES).index(rule)) for rule in POLICIES[policy]], "rule string, bit long")
    total = lambda where: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0))
    return (
        rules.join(F.broadcast(counts), F.col("bits").bitwiseAND(F.col("bit")) != 0, "left")
        .groupBy("rule")
        .agg(total(F.col("bits").isNotNull()).alias("n_failed"), total(F.col("bits") == F.col("bit")).alias("n_only"))
    )


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its measurements, whether the base policy rejects it and whether it is kept."""
    ledger = rule_ledger(read_corpus(spark, source_dir, "documents"))
    return ledger.select(
        "doc_id", *MEASURES, "failed",
        (~apply_policy("base-1")).alias("base_failed"), apply_policy("full-1").alias("kept"))
