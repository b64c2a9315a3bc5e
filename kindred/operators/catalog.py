"""Catalogue cleaning: validation, newest-row dedupe, key filter, cohorts, exclusion.

All operators are plain column expressions, aggregates and joins, so Catalyst
pushes filters and projections into the Parquet scan and keeps everything in
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred import STATS
from kindred.functions.patterns import any_of, strings

# Listing-number ranges of the generations: inclusive upper bounds of
# generations 1-8; numbers above the last bound are generation 9.
GENERATION_UPPER_BOUNDS = (151, 251, 386, 493, 649, 721, 809, 905)


def generation_ranges(upper_bounds: Sequence[int] = GENERATION_UPPER_BOUNDS):
    """(low, high, label) ranges from inclusive upper bounds; the last is open-ended."""
    ranges = []
    low = 1
    for label, high in enumerate(upper_bounds, start=1):
        ranges.append((low, high, label))
        low = high + 1
    ranges.append((low, None, len(upper_bounds) + 1))
    return ranges


def range_bucket(col: Column, ranges) -> Column:
    """Label of the first (low, high, label) range holding ``col``; null if none.

    ``high`` None means open-ended. Null input gives null.
    """
    expr = None
    for low, high, label in ranges:
        cond = col >= F.lit(low) if high is None else col.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("int")) if expr is not None else F.lit(None).cast("int")


def generation(col: Column) -> Column:
    return range_bucket(col, generation_ranges())


def any_null(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is null."""
    hit = F.col(cols[0]).isNull()
    for c in cols[1:]:
        hit = hit | F.col(c).isNull()
    return hit


def is_blank(col: Column) -> Column:
    """Null, empty, or made only of Unicode white space."""
    return col.isNull() | col.rlike(r"^(?U)\s*$")


def validation_reason(name_col: str = "name", stats: Sequence[str] = STATS) -> Column:
    """First failing check of a listing row, or null for a good row."""
    return (
        F.when(is_blank(F.col(name_col)), F.lit("null_name"))
        .when(any_null(stats), F.lit("null_stat"))
        .otherwise(F.lit(None).cast("string"))
    )


def quarantine_mask(name_col: str = "name", stats: Sequence[str] = STATS) -> Column:
    """Rows the catalogue cannot use: a null name or any null stat."""
    return F.col(name_col).isNull() | any_null(stats)


def latest_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns, the first of them deciding first.

    ``max_by`` aggregates partially on the map side, so a hot key costs one
    small partial row per partition rather than a skewed shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    )
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def non_null_keys(keys: DataFrame, key_col: str) -> DataFrame:
    return keys.select(key_col).where(F.col(key_col).isNotNull())


def semi_join_keys(df: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``; repeats in ``keys`` add nothing.

    A left-semi join never multiplies left rows. Catalyst and adaptive execution
    choose broadcast or sort-merge from the measured size of the key side.
    """
    return df.join(non_null_keys(keys, key_col), on=key_col, how="left_semi")


def distinct_keys(keys: DataFrame, key_col: str) -> DataFrame:
    return non_null_keys(keys, key_col).distinct()


def first_matching_pattern(col: Column, patterns: Sequence[str]) -> Column:
    """The first pattern (in the given order) that ``col`` contains literally; null if none."""
    caught = F.filter(strings(patterns), lambda pattern: col.contains(pattern))
    return F.when(contains_any(col, patterns), F.get(caught, F.lit(0)))


def contains_any(col: Column, patterns: Sequence[str]) -> Column:
    """True when ``col`` contains any pattern literally and case-sensitively.

    A null ``col`` gives false, so rows without a name are never excluded.
    An empty pattern list excludes nothing.
    """
    return F.coalesce(col.rlike(any_of(patterns)), F.lit(False))


def exclude_substrings(df: DataFrame, name_col: str, patterns: Sequence[str]) -> DataFrame:
    return df.where(~contains_any(F.col(name_col), patterns))


def excluded_rows(df: DataFrame, name_col: str, patterns: Sequence[str]) -> DataFrame:
    """Rows removed by :func:`exclude_substrings`, with the first pattern that caught each."""
    return df.where(contains_any(F.col(name_col), patterns)).withColumn(
        "pattern", first_matching_pattern(F.col(name_col), patterns)
    )


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None,
                   positions: dict[int, str] | None = None) -> DataFrame:
    """Rename columns by name and/or by 0-based position; names not present are ignored.

    Column names may hold dots (``Sp. Atk``); renaming resolves them literally.
    """
    renames = dict(mapping or {})
    for pos, new in (positions or {}).items():
        if 0 <= pos < len(df.columns):
            renames[df.columns[pos]] = new
    renames = {old: new for old, new in renames.items() if old in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded top-n, not a collect)."""
    return df.orderBy(*order).limit(n)
