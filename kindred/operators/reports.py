"""Segment reports: sizes, means, profiles, tag and cohort breakdowns, shares, examples.

Every report is an aggregate over the labelled catalogue. Crosstabs pivot on the
known segment labels (passing the values fixes the column order and saves the
distinct-values job) and are zero-filled, then unpivoted to long form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tags are maximal runs of characters that are not Unicode white space.
TAG_PATTERN = r"(?U)\S+"


def tag_array(col: Column) -> Column:
    """Tags of a whitespace-separated string; null, empty or blank gives an empty array."""
    return F.coalesce(F.regexp_extract_all(col, F.lit(TAG_PATTERN), 0), F.array().cast("array<string>"))


def explode_tags(df: DataFrame, keys: Sequence[str], tags_col: str, out: str = "tag") -> DataFrame:
    """One row per tag occurrence, with its 1-based ``position``."""
    return df.select(
        *keys, F.posexplode(tag_array(F.col(tags_col))).alias("_pos", out)
    ).select(*keys, (F.col("_pos") + 1).alias("position"), out)


def sizes(df: DataFrame, segment_col: str, labels: DataFrame) -> DataFrame:
    """Members per segment for every segment in ``labels``, 0 for empty ones."""
    counts = df.groupBy(segment_col).agg(F.count(F.lit(1)).alias("n"))
    return (
        labels.join(counts, segment_col, "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    )


def means(df: DataFrame, segment_col: str, features: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """Size and mean of each feature per non-empty segment."""
    return df.groupBy(segment_col).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(f).cast("double")).alias(prefix + f) for f in features],
    )


def unpivot_features(df: DataFrame, ids: Sequence[str], features: Sequence[str], prefix: str,
                     value: str) -> DataFrame:
    """Wide ``prefix+feature`` columns to rows of (feature, position, value)."""
    stack = "stack({}, {}) as (feature, position, {})".format(
        len(features),
        ", ".join(f"'{f}', {i + 1}, `{prefix}{f}`" for i, f in enumerate(features)),
        value,
    )
    return df.selectExpr(*[f"`{c}`" for c in ids], stack)


def zero_filled_crosstab(df: DataFrame, row_col: str, segment_col: str,
                         segments: Sequence[int]) -> DataFrame:
    """Counts per (row value, segment) for every row value present and every segment.

    Pivoting on the given segment values fills missing cells with 0 without
    any cross join; the wide row is then unpivoted.
    """
    wide = (
        df.groupBy(row_col)
        .pivot(segment_col, list(segments))
        .agg(F.count(F.lit(1)))
        .fillna(0)
    )
    stack = "stack({}, {}) as ({}, n)".format(
        len(segments),
        ", ".join(f"{int(s)}, cast(`{s}` as bigint)" for s in segments),
        segment_col,
    )
    return wide.selectExpr(f"`{row_col}`", stack)


def stacked_offsets(df: DataFrame, row_col: str, segment_col: str,
                    segments: Sequence[int]) -> DataFrame:
    """Crosstab with ``offset``: counts of the same row's lower segments.

    Computed on the pivoted row, where earlier segments are neighbouring
    columns, so it needs no window.
    """
    wide = (
        df.groupBy(row_col)
        .pivot(segment_col, list(segments))
        .agg(F.count(F.lit(1)))
        .fillna(0)
    )
    parts = []
    running = "cast(0 as bigint)"
    for s in segments:
        parts.append(f"{int(s)}, cast(`{s}` as bigint), {running}")
        running = f"{running} + cast(`{s}` as bigint)"
    stack = "stack({}, {}) as ({}, n, offset)".format(len(segments), ", ".join(parts), segment_col)
    return wide.selectExpr(f"`{row_col}`", stack)


def shares(crosstab: DataFrame, row_col: str, segment_col: str) -> DataFrame:
    """pct = 100 * n / (sum of n in the segment), 0 for a segment without occurrences."""
    totals = crosstab.groupBy(segment_col).agg(F.sum("n").alias("_total"))
    return (
        crosstab.join(totals, segment_col)
        .withColumn(
            "pct",
            F.when(F.col("_total") > 0, F.col("n") * F.lit(100.0) / F.col("_total")).otherwise(F.lit(0.0)),
        )
        .drop("_total")
    )


def rank_by_total(share_table: DataFrame, row_col: str) -> DataFrame:
    """Rows ordered by the sum of their shares, descending, ties by row value.

    The window runs over the aggregated row values (one per tag), not over
    entity rows.
    """
    totals = share_table.groupBy(row_col).agg(F.sum("pct").alias("total_pct"))
    order = Window.orderBy(F.desc("total_pct"), F.col(row_col))
    return totals.withColumn("position", F.row_number().over(order))


def high_cells(share_table: DataFrame, fraction: float = 0.55) -> DataFrame:
    """Cells whose pct is strictly above ``fraction`` of the largest pct."""
    top = share_table.agg(F.max("pct")).first()[0]
    if top is None:
        return share_table.limit(0)
    return share_table.where(F.col("pct") > F.lit(fraction * float(top)))


def md5_order_key(seed: int, cols: Sequence[str]) -> Column:
    """Lower-case hex MD5 of ``'{seed}:' + col1 + ':' + col2 ...``: a reproducible shuffle order."""
    parts = [F.lit(f"{seed}")]
    for c in cols:
        parts += [F.lit(":"), F.col(c).cast("string")]
    return F.md5(F.concat(*parts))


def examples(df: DataFrame, segment_col: str, name_col: str, order: Sequence[Column],
             n: int = 5, sep: str = ", ") -> DataFrame:
    """Up to ``n`` member names per segment in ``order``, joined by ``sep``.

    row_number() <= n becomes a per-partition group limit before the shuffle,
    so each map task sends at most n rows per segment.
    """
    w = Window.partitionBy(segment_col).orderBy(*order)
    firsts = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return firsts.groupBy(segment_col).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col(name_col)))),
                lambda s: s[name_col],
            ),
            sep,
        ).alias("examples")
    )
