"""Image assets: candidate URLs, fetch outcomes, resolution, manifest, paths, data URIs.

Image bytes are the heavy column. Every choice (latest response per URL, first
successful candidate per slug, latest stored file per slug) is made on ids,
statuses and content lengths only; the bytes are joined in at the end for the
winning rows, so the shuffles never carry images that lose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate image locations of a slug, in priority order: (source, URL template).
IMAGE_SOURCES = (
    ("primary", "https://art.dexassets.invalid/full/{slug}.png"),
    ("fallback", "https://cdn.dexassets.invalid/mini/{slug}.png"),
)
# Where a resolved image is kept, by slug.
IMAGE_PATH_TEMPLATE = "/images/{slug}.png"
# Folder that manifest paths are re-based into.
IMAGE_FOLDER = "/images/"
DATA_URI_PREFIX = "data:image/png;base64,"


def _fill(template: str, slug: Column) -> Column:
    before, after = template.split("{slug}")
    return F.concat(F.lit(before), slug, F.lit(after))


def asset_locations(slugs: DataFrame, slug_col: str = "slug",
                    sources: Sequence[tuple[str, str]] = IMAGE_SOURCES,
                    path_template: str = IMAGE_PATH_TEMPLATE) -> DataFrame:
    """One row per (slug, candidate): priority 1.., source, url and target path."""
    cands = F.array(*[
        F.struct(F.lit(i + 1).alias("priority"), F.lit(src).alias("source"),
                 _fill(tpl, F.col(slug_col)).alias("url"))
        for i, (src, tpl) in enumerate(sources)
    ])
    return slugs.select(F.col(slug_col).alias("slug"), F.inline(cands)).withColumn(
        "path", _fill(path_template, F.col("slug"))
    )


def latest_outcomes(responses: DataFrame) -> DataFrame:
    """Per URL, its latest response (by fetched_at, then response_id): id, status, content length."""
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    latest = responses.groupBy("url").agg(
        F.max_by(
            F.struct(
                F.col("response_id"),
                F.col("status"),
                F.coalesce(F.length("content"), F.lit(0)).alias("content_len"),
            ),
            order,
        ).alias("r")
    )
    return latest.select("url", F.col("r.response_id").alias("response_id"),
                         F.col("r.status").alias("status"), F.col("r.content_len").alias("content_len"))


def resolve(slugs: DataFrame, responses: DataFrame,
            sources: Sequence[tuple[str, str]] = IMAGE_SOURCES) -> DataFrame:
    """For each slug, the first candidate whose latest response has status 200.

    Returns slug, status ('ok' for non-empty content, else 'fail'), source, url,
    response_id (null when no candidate succeeded). Content is not attached.
    """
    return resolve_from_outcomes(slugs, latest_outcomes(responses), sources)


def resolve_from_outcomes(slugs: DataFrame, outcomes: DataFrame,
                          sources: Sequence[tuple[str, str]] = IMAGE_SOURCES) -> DataFrame:
    """:func:`resolve` from per-URL outcomes (url, response_id, status, content_len)."""
    locs = asset_locations(slugs, "slug", sources)
    hits = (
        locs.join(outcomes, "url")
        .where(F.col("status") == 200)
        .groupBy("slug")
        .agg(F.min_by(F.struct("source", "url", "response_id", "content_len"), F.col("priority")).alias("w"))
    )
    return (
        slugs.select("slug").join(hits, "slug", "left")
        .select(
            "slug",
            F.when(F.col("w.content_len") > 0, F.lit("ok")).otherwise(F.lit("fail")).alias("status"),
            F.col("w.source").alias("source"),
            F.col("w.url").alias("url"),
            F.col("w.response_id").alias("response_id"),
        )
    )


def attach_response_content(resolved: DataFrame, responses: DataFrame) -> DataFrame:
    """Join the winning responses' bytes onto resolved rows (null where none)."""
    content = responses.select("response_id", "content")
    return resolved.join(content, "response_id", "left").drop("response_id")


def rebase_path(col: Column, folder: str = IMAGE_FOLDER) -> Column:
    """File name of a Windows or POSIX path under ``folder``; null or empty gives ''."""
    file = F.substring_index(F.replace(col, F.lit("\\"), F.lit("/")), "/", -1)
    return F.when(col.isNull() | (col == ""), F.lit("")).otherwise(F.concat(F.lit(folder), file))


def latest_stored(stored: DataFrame) -> DataFrame:
    """Per slug, the file_id of its latest stored file (by stored_at, then file_id)."""
    return stored.groupBy("slug").agg(
        F.max_by(F.col("file_id"), F.struct(F.col("stored_at"), F.col("file_id"))).alias("file_id")
    )


def data_uri(content: Column, prefix: str = DATA_URI_PREFIX) -> Column:
    """``prefix`` + standard padded base64 on one line; null content gives null."""
    return F.when(
        content.isNotNull(),
        F.concat(F.lit(prefix), F.regexp_replace(F.base64(content), r"[\r\n]", "")),
    )


def manifest_statuses(names: DataFrame, stored_slugs: DataFrame, resolved: DataFrame,
                      path_template: str = IMAGE_PATH_TEMPLATE) -> DataFrame:
    """Manifest rows: one per name, with status, source and path.

    names:        name, display_name, slug
    stored_slugs: slug (already in the store)
    resolved:     slug, status, source, url (for slugs not in the store)

    A stored slug's names are 'cached'. Of the names sharing a newly resolved
    slug, the least name is 'ok' and the rest 'cached'; an unresolved slug's
    names are 'fail'. A name without a slug is 'fail'.
    """
    stored = stored_slugs.select("slug").distinct().withColumn("_stored", F.lit(True))
    first_name = names.where(F.col("slug").isNotNull()).groupBy("slug").agg(F.min("name").alias("_first"))
    joined = (
        names.join(stored, "slug", "left")
        .join(resolved.select("slug", F.col("status").alias("_res"), F.col("source").alias("_src"),
                              F.col("url")), "slug", "left")
        .join(first_name, "slug", "left")
    )
    status = (
        F.when(F.col("slug").isNull(), F.lit("fail"))
        .when(F.col("_stored").isNotNull(), F.lit("cached"))
        .when(F.col("_res") == "ok", F.when(F.col("name") == F.col("_first"), F.lit("ok")).otherwise(F.lit("cached")))
        .otherwise(F.lit("fail"))
    )
    return joined.withColumn("status", status).select(
        "name",
        "display_name",
        "slug",
        "status",
        F.when(F.col("status") == "ok", F.col("_src")).alias("source"),
        F.when(F.col("status") == "fail", F.lit("")).otherwise(_fill(path_template, F.col("slug"))).alias("path"),
        F.when(F.col("status") == "ok", F.col("url")).alias("url"),
    )
