"""Rearrange documents so that a model learns to fill in a missing middle.

Every text is cut into lines at two places drawn from its doc_id, and its three
parts are written in another order behind sentinels:

    psm    <P> prefix <S> suffix <M> middle
    spm    <S> suffix <P> prefix <M> middle
    plain  the text as it is

Arrow's functions work on all texts of a batch at once: split them into lists of
lines, flatten these with the number of the text each line is from, compute each
line's place in its text, filter the lines by the part that they belong to,
rebuild lists and join them.

A null text counts as empty. Empty texts and texts that hold a sentinel stay
plain, as the parts could not be told apart again. Cuts depend on the doc_id and
the seed alone, so reruns agree, and rows that repeat a doc_id are cut by the same
draws; rows without a doc_id share the draws of an empty id. A batch takes some 40
bytes of memory for each of its lines beside its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.spans import pieces
from kindred.llm.tables import read_corpus

SEED = 7
#: Percentage of texts that are rearranged, and of these, the percentage written suffix first.
PERCENT_REARRANGED = 100
PERCENT_SUFFIX_FIRST = 50
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Lines:
    """The lines of many texts, each with its text's number and its place there."""

    def __init__(self, texts: pa.Array):
        parts = pc.split_pattern(texts, "\n")
        flat, parents = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
        sizes = pc.list_value_length(parts).to_numpy()
        places = np.arange(len(flat)) - (np.cumsum(sizes) - sizes)[parents]
        last = places == sizes[parents] - 1
        there = ~last | (pc.binary_length(flat).to_numpy() > 0)  # nothing follows a final line feed
        ended = pc.binary_join_element_wise(flat, pc.if_else(pa.array(last), "", "\n"), "")
        self.lines, self.parents, self.places = ended.filter(pa.array(there)), parents[there], places[there]
        self.counts = np.bincount(self.parents, minlength=len(texts))

    def part(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Per text, its lines from place ``start`` up to ``end``, joined."""
        chosen = (self.places >= start[self.parents]) & (self.places < end[self.parents])
        bounds = np.concatenate([[0], np.cumsum(np.bincount(self.parents[chosen], minlength=len(start)))])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.lines.filter(pa.array(chosen))), "")


def _rearrange(batches: Iterator[pa.RecordBatch], percent: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts = pc.fill_null(batch.column("text"), "").cast(pa.string())
        draws = [batch.column(f"draw_{k}").to_numpy() for k in range(4)]
        lines = Lines(texts)
        cuts = [draw % (lines.counts + 1) for draw in draws[:2]]
        low, high = np.minimum(*cuts), np.maximum(*cuts)
        prefix, middle, suffix = lines.part(np.zeros_like(low), low), lines.part(low, high), lines.part(high, lines.counts)
        marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE))).to_numpy(zero_copy_only=False)
        plain = pa.array((lines.counts == 0) | marked | (draws[2] % 100 >= percent))
        spm = pa.array(draws[3] % 100 < suffix_first)
        psm_text = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
        spm_text = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
        unless_plain = lambda part: pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lines.counts, pa.int64()), pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
             unless_plain(prefix), unless_plain(middle), pc.if_else(plain, texts, pc.if_else(spm, spm_text, psm_text))],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, *, seed: int = SEED, percent: int = PERCENT_REARRANGED,
                   suffix_first: int = PERCENT_SUFFIX_FIRST) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n lines, form, the characters of prefix and middle, and the output.

    The four draws of a row are the first groups of eight digits in the SHA-256 of seed and doc_id.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *draws).mapInArrow(
        lambda batches: _rearrange(batches, percent, suffix_first),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its form and output."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    at = lambda *places: F.concat(*(F.get(parts, F.lit(k)) for k in places))
    return F.when(form == "psm", at(1, 3, 2)).when(form == "spm", at(2, 3, 1)).otherwise(output)


def rearrange_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's cuts, with checksums of its rearranged and its restored text."""
    made = fill_in_middle(read_corpus(spark, source_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
