"""Mix sources to target weights: a random order per source, cut at its budget.

Every source gets a target number of words from its weight. Its documents are
put in a random order that depends on doc_id alone, their sizes are summed along
that order, and the order is cut where the target is reached; a source with a
target above its own size is gone through again, up to ``MAX_EPOCHS`` times. The
document at the cut is taken in part, so each source gets its target to the word.

The order's keys are uniform, so their leading bits part a source into ranges of
equal share: sizes are summed per range, then along each range, and no task
holds a whole source. Only ids and sizes are shuffled, never texts.

A null text has size 0 and nothing is taken from it; a null source is a source
of its own, last in order. Repeated doc_ids are separate documents, in the order
of their sizes. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.llm.tables import read_corpus

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
#: Ranges into which the random order of each source is parted.
RANGES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size; a row per source) with ``target``.

    Sources take ``weights`` in turn by code point and share the total of all
    sizes. None gets more than ``max_epochs`` times its size; what exceeds that
    is shared again by weight among the others. Sorted by limit over weight, the
    sources at their limit come first, so one pass of running sums finds the
    share per weight at which everything is given out.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("ratio", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    zero = F.lit(0.0)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), zero))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), zero))
        .withColumn("share", F.when(F.col("ratio") >= F.col("left") / F.col("open"), F.col("left") / F.col("open")))
        .withColumn("share", F.first("share", ignorenulls=True).over(
            by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size",
                F.least("most", F.coalesce(F.col("share") * F.col("weight"), F.col("most"))).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, size, source_size, target and taken (words)."""
    sized = docs.select(
        F.col("doc_id").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("key", F.xxhash64("doc_id", F.lit("mix"))).withColumn("part", F.shiftrightunsigned("key", 52))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(
        parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, max_epochs
    ).withColumnRenamed("source", "of_source")
    along = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(along), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .select("of_source", F.col("part").alias("of_part"), "part_start", "source_size", "target")
    )
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    return (
        sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
        .withColumn("start", F.col("start") + F.col("part_start"))
        .select("doc_id", "size", "source_size", "target",
                (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))).cast("long").alias("taken"))
    )


def first_words(text: str, n: str) -> F.Column:
    """The text up to the end of its ``n``-th word."""
    return F.array_join(F.slice(F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), F.lit(1), F.col(n)), "")


def mixed_documents(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of a mix: each as often as it is taken whole, then once in part if the cut runs through it.

    ``key`` is the column of ``docs`` that names a row as doc_id does in ``mix``.
    """
    cols = docs.columns
    taken = mix.where("taken > 0").select(
        F.col("doc_id").alias("_mixed_id"), F.col("size").alias("_mixed_size"), F.col("taken").alias("_mixed_words"))
    copies = F.sequence(F.lit(0), F.ceil(F.col("_mixed_words") / F.col("_mixed_size")) - 1)
    out = (
        docs.join(taken, F.col(key) == F.col("_mixed_id"))
        .withColumn("_mixed_copy", F.explode(copies))
        .withColumn("_mixed_rest", (F.col("_mixed_words") - F.col("_mixed_copy") * F.col("_mixed_size")).cast("int"))
        .withColumn("text", F.when(F.col("_mixed_rest") >= F.col("_mixed_size"), F.col("text")).otherwise(first_words("text", "_mixed_rest")))
    )
    if "n_chars" in cols:
        out = out.withColumn("n_chars", F.when(F.col("_mixed_rest") >= F.col("_mixed_size"), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*cols)


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(read_corpus(spark, source_dir, "documents"))
