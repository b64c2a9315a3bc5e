"""Name handling as column expressions: display labels, URL slugs, variant slugs.

A compound name is ``base`` + two spaces + ``variant``. All rules run as
built-in string functions (no Python UDF), so they stay inside whole-stage
code generation. White space means Unicode white space throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.patterns import ends_with_any, is_one_of, strings
from kindred.sources.rules import NameRules

VARIANT_SEPARATOR = "  "


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def words(col: Column) -> Column:
    """Array of the white-space-separated words of ``col`` (empty for null or blank)."""
    return F.coalesce(F.regexp_extract_all(col, F.lit(r"(?U)\S+"), 0), F.array().cast("array<string>"))


def first_word(col: Column) -> Column:
    """First white-space-separated word, '' if none."""
    return F.regexp_extract(col, r"(?U)^\s*(\S+)", 1)


def slugify(col: Column) -> Column:
    """Plain URL slug: lower-case letters, digits and single hyphens, none at the ends.

    Lower-case, '♀' -> '-f', '♂' -> '-m', delete ' . : %, 'é' -> 'e', turn every
    run of other characters outside a-z 0-9 (hyphens included, so runs of
    hyphens collapse) into one '-', and strip '-' from both ends. White space
    at the ends becomes '-' and is stripped with it.
    """
    s = F.replace(F.replace(F.lower(col), F.lit("♀"), F.lit("-f")), F.lit("♂"), F.lit("-m"))
    s = F.translate(s, "é'.:%", "e")
    s = F.regexp_replace(s, r"[^a-z0-9]+", "-")
    return F.regexp_replace(s, r"^-|-$", "")


def _with_override(df: DataFrame, col: str, overrides: dict[str, str]) -> DataFrame:
    """Add _override, the value that ``overrides`` has for ``col``, null if none.

    The rules are few enough to have been read to the driver, so Spark can send them to every task.
    """
    table = df.sparkSession.range(1).select(F.inline(F.arrays_zip(
        strings(list(overrides)).alias("_name"), strings(list(overrides.values())).alias("_override"))))
    return df.join(F.broadcast(table), F.col(col) == F.col("_name"), "left").drop("_name")


def _with_parts(df: DataFrame, col: str) -> DataFrame:
    """Add _has, _base, _variant, _vfirst: the split of ``col`` at its first double space."""
    c = F.col(col)
    pos = F.instr(c, VARIANT_SEPARATOR)
    return (
        df.withColumn("_has", pos > 0)
        .withColumn("_base", strip_ws(F.substring_index(c, VARIANT_SEPARATOR, 1)))
        .withColumn("_variant", strip_ws(c.substr(pos + F.lit(len(VARIANT_SEPARATOR)), F.lit(1 << 30))))
        .withColumn("_vfirst", first_word(F.col("_variant")))
    )


_PARTS = ["_has", "_base", "_variant", "_vfirst"]


def with_display_forms(df: DataFrame, col: str, prefixes: Sequence[str],
                       app_out: str = "app_form", download_out: str = "download_form") -> DataFrame:
    """Add the explorer's and the downloader's label of raw name ``col``.

    download_form is ``base (variant)``; app_form is the variant alone when its
    first word is one of ``prefixes``. A name without the separator keeps
    itself; an empty base or variant gives the whole name trimmed.
    """
    c = F.col(col)
    parts = _with_parts(df, col)
    plain = ~F.col("_has")
    degenerate = F.col("_has") & ((F.col("_base") == "") | (F.col("_variant") == ""))
    download = F.concat(F.col("_base"), F.lit(" ("), F.col("_variant"), F.lit(")"))
    is_prefixed = is_one_of(F.col("_vfirst"), prefixes)
    return (
        parts.withColumn(download_out, F.when(plain, c).when(degenerate, strip_ws(c)).otherwise(download))
        .withColumn(
            app_out,
            F.when(plain, c).when(degenerate, strip_ws(c)).when(is_prefixed, F.col("_variant"))
            .otherwise(F.col(download_out)),
        )
        .drop(*_PARTS)
    )


def with_variant_slug(df: DataFrame, col: str, rules: NameRules, out: str = "slug") -> DataFrame:
    """Add the canonical image slug of raw name ``col``, by the first rule that applies.

    1. an exact override; 2. without the separator, slugify(name);
    3. an empty base or variant, slugify(name); 4. a variant led by a prefix
    word: slugify(the other words) + '-' + the prefix's tag (rules without a
    value are ignored); 5. drop the first matching suffix (rank order); 6. drop
    a leading repeat of the base's first word; 7. slugify(base) + '-' +
    slugify(variant), or the base slug alone.
    """
    c = F.col(col)
    overrides = {name: slug for name, slug in rules.overrides if slug is not None}
    parts = _with_parts(_with_override(df, col, overrides), col)
    variant = F.col("_variant")
    tags = {prefix: tag for prefix, tag in rules.prefixes if tag is not None}
    is_prefixed = is_one_of(F.col("_vfirst"), tags)
    vwords = words(variant)
    rest = F.array_join(F.slice(vwords, 2, F.greatest(F.size(vwords) - 1, F.lit(0))), " ")

    matching = F.filter(strings(rules.suffixes), lambda suffix: variant.endswith(suffix))
    parts = parts.withColumn("_sfx", F.when(ends_with_any(variant, rules.suffixes), F.get(matching, F.lit(0))))
    cut = strip_ws(variant.substr(F.lit(1), F.length(variant) - F.length(F.col("_sfx"))))
    parts = parts.withColumn("_v1", F.when(F.col("_sfx").isNull(), variant).otherwise(cut))
    v1 = F.col("_v1")
    parts = parts.withColumn("_bfirst", first_word(F.col("_base"))).withColumn(
        "_v2",
        F.when(v1.startswith(F.concat(F.col("_bfirst"), F.lit(" "))),
               strip_ws(v1.substr(F.length(F.col("_bfirst")) + F.lit(1), F.lit(1 << 30))))
        .when(v1 == F.col("_bfirst"), F.lit(""))
        .otherwise(v1),
    ).withColumn("_vslug", slugify(F.col("_v2"))).withColumn("_bslug", slugify(F.col("_base")))
    combined = F.when(F.col("_vslug") == "", F.col("_bslug")).otherwise(
        F.concat(F.col("_bslug"), F.lit("-"), F.col("_vslug"))
    )
    tag = F.get(strings(list(tags.values())), (F.array_position(strings(list(tags)), F.col("_vfirst")) - 1).cast("int"))
    by_prefix = F.concat(slugify(rest), F.lit("-"), tag)
    result = (
        F.when(F.col("_override").isNotNull(), F.col("_override"))
        .when(~F.col("_has"), slugify(c))
        .when((F.col("_base") == "") | (variant == ""), slugify(c))
        .when(is_prefixed, by_prefix)
        .otherwise(combined)
    )
    return parts.withColumn(out, result).drop(*_PARTS, "_override", "_sfx", "_v1", "_bfirst", "_v2", "_vslug", "_bslug")
