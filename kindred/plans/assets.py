"""Image jobs: which slugs need a fetch, how fetches resolve, the manifest and the store.

The image store is the ``stored_images`` table plus an append-only folder of
images this library resolved (``store_dir``). A slug in either is stored, so
a rerun over the same store reports earlier downloads as 'cached' and
appends nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions import names as nm
from kindred.operators import assets as ast
from kindred.plans.catalogue import CATALOGUE_CTE, load_catalogue
from kindred.plans.names import variant_slugs_sql
from kindred.sources.files import asset_scan, optional_scan
from kindred.sources.rules import load_name_rules
from kindred.sources.tables import SCHEMAS, read_table, table_path
from kindred.sources.workspace import run_dir

STORE_SCHEMA = "slug string, source string, url string, path string, content binary, stored_at timestamp_ntz"


def catalogue_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct catalogue names with their download-form label and variant slug."""
    rules = load_name_rules(spark, source_dir)
    names = load_catalogue(spark, source_dir).select("name").distinct()
    labelled = nm.with_display_forms(names, "name", [p for p, _ in rules.prefixes],
                                     download_out="display_name")
    return nm.with_variant_slug(labelled, "name", rules).select("name", "display_name", "slug")


def catalogue_slugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null variant slugs of the catalogue names."""
    return catalogue_names(spark, source_dir).select("slug").where(F.col("slug").isNotNull()).distinct()


def stored_slugs(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Slugs in the stored_images table and, where ``store_dir`` is given, those appended there so far."""
    slugs = read_table(spark, source_dir, "stored_images").select("slug")
    return slugs.unionByName(optional_scan(spark, store_dir, STORE_SCHEMA).select("slug")) if store_dir else slugs


def missing_slugs(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    return catalogue_slugs(spark, source_dir).join(
        stored_slugs(spark, source_dir, store_dir), "slug", "left_anti"
    )


def missing_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue slugs the image store does not hold: the only ones needing a fetch."""
    return missing_slugs(spark, source_dir)


def asset_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogue slug's candidate URLs in priority order, with its target path."""
    return ast.asset_locations(catalogue_slugs(spark, source_dir)).select(
        "slug", "priority", "source", "url", "path"
    )


def resolve_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each missing slug, the first candidate whose latest fetch succeeded, with its bytes."""
    responses = read_table(spark, source_dir, "image_responses")
    resolved = ast.resolve(missing_slugs(spark, source_dir), responses)
    return ast.attach_response_content(resolved, responses).select(
        "slug", "status", "source", "url", "content"
    )


def entity_image_manifest(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """The manifest a sync would write: one row per catalogue name (lazy, nothing written)."""
    names = catalogue_names(spark, source_dir)
    responses = read_table(spark, source_dir, "image_responses")
    stored = stored_slugs(spark, source_dir, store_dir)
    missing = names.select("slug").where(F.col("slug").isNotNull()).distinct().join(stored, "slug", "left_anti")
    resolved = ast.resolve(missing, responses)
    return ast.manifest_statuses(names, stored, resolved)


MANIFEST_COLUMNS = ("name", "display_name", "slug", "status", "source", "path")


def sync_entity_images(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Resolve an image for every catalogue name, write the manifest, then append new images.

    The manifest is written first and the new images are taken from the
    written manifest, so appending to the store cannot change the manifest
    this run reports. Returns the manifest as read back.
    """
    out_dir = out_dir or run_dir(spark, "image-sync")
    store_dir = store_dir or os.path.join(out_dir, "store")
    manifest_path = os.path.join(out_dir, "manifest")
    entity_image_manifest(spark, source_dir, store_dir).write.mode("overwrite").parquet(manifest_path)
    manifest = spark.read.parquet(manifest_path)

    responses = read_table(spark, source_dir, "image_responses")
    new = (
        manifest.where(F.col("status") == "ok")
        .select("slug", "source", "url", "path")
        .join(ast.latest_outcomes(responses).select("url", "response_id"), "url")
    )
    new_images = ast.attach_response_content(new, responses).select(
        "slug", "source", "url", "path", "content", F.localtimestamp().alias("stored_at")
    )
    new_images.write.mode("append").parquet(store_dir)
    counts = manifest.agg(
        F.count_if(F.col("status").isin("ok", "cached")).alias("saved"),
        F.count_if(F.col("status") == "fail").alias("failed"),
    ).first()
    print(f"images saved: {counts['saved']}, failed: {counts['failed']}")
    return manifest.select(*MANIFEST_COLUMNS)


def asset_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names with an image after a sync (ok or cached), names that failed, and all names."""
    m = entity_image_manifest(spark, source_dir)
    return m.agg(
        F.count_if(F.col("status").isin("ok", "cached")).alias("saved"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.count(F.lit(1)).alias("total"),
    )


def failed_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names whose image could not be resolved, with their slug, for manual overrides."""
    return entity_image_manifest(spark, source_dir).where(F.col("status") == "fail").select("name", "slug")


def rebase_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    manifest = read_table(spark, source_dir, "image_manifest")
    return manifest.select("line_no", ast.rebase_path(F.col("path")).alias("new_path"))


def image_paths(spark: SparkSession, source_dir: str, names: DataFrame) -> DataFrame:
    """The image path of each of ``names`` (name) in the previous manifest (its last line wins), '' if none.

    Before the first sync there is no manifest; then every path is ''.
    """
    manifest = optional_scan(spark, table_path(source_dir, "image_manifest"), SCHEMAS["image_manifest"])
    last = manifest.groupBy("csv_name").agg(F.max_by(F.col("path"), F.col("line_no")).alias("path"))
    return (
        names.join(last.withColumnRenamed("csv_name", "name"), "name", "left")
        .select("name", F.when(F.col("path").isNull(), F.lit("")).otherwise(ast.rebase_path(F.col("path"))).alias("path"))
    )


def attach_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalogue name's image path from the previous manifest, see ``image_paths``."""
    return image_paths(spark, source_dir, load_catalogue(spark, source_dir).select("name").distinct())


def asset_data_uris(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalogue slug's latest stored image as a base64 data URI, null when not stored."""
    stored = read_table(spark, source_dir, "stored_images")
    winners = ast.latest_stored(stored).join(stored.select("file_id", "content"), "file_id")
    return (
        catalogue_slugs(spark, source_dir)
        .join(winners, "slug", "left")
        .select("slug", ast.data_uri(F.col("content")).alias("uri"))
    )


def audit_image_folder(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Compares the image files of ``folder`` with the catalogue and the image store: a status per slug.

    'missing': the catalogue has the slug, the folder no file; 'extra': there is a file but no such slug in
    the catalogue; 'changed': the store's latest image of the slug has other bytes, or it has none; else
    'same'. Images are compared by their SHA-256 and read where they lie, so none is moved.
    """
    print_of = F.sha2("content", 256)
    files = asset_scan(spark, folder).select("slug", F.col("size").alias("file_bytes"), print_of.alias("file_print"))
    newest = F.max_by("print", F.struct("stored_at", "file_id"))
    stored = (
        read_table(spark, source_dir, "stored_images").select("slug", "stored_at", "file_id", print_of.alias("print"))
        .groupBy("slug").agg(newest.alias("stored_print"))
    )
    listed = catalogue_slugs(spark, source_dir).withColumn("listed", F.lit(True))
    status = (
        F.when(F.col("file_bytes").isNull(), "missing").when(F.col("listed").isNull(), "extra")
        .when(F.col("file_print").eqNullSafe(F.col("stored_print")), "same").otherwise("changed")
    )
    return listed.join(files, "slug", "full").join(stored, "slug", "left").select("slug", status.alias("status"), "file_bytes")


# Reference SQL (DuckDB dialect) over tables registered as views under their
# own names; tests compare the Spark plans above with these.
_REBASE = ("CASE WHEN {p} IS NULL OR {p} = '' THEN '' "
           "ELSE '/images/' || regexp_extract(replace({p}, chr(92), '/'), '[^/]*$') END")

REBASE_PATHS_SQL = "SELECT line_no, " + _REBASE.format(p="path") + " AS new_path FROM image_manifest"

ATTACH_ASSETS_SQL = "WITH" + CATALOGUE_CTE + """,
last AS (
    SELECT csv_name, path FROM (
        SELECT csv_name, path, row_number() OVER (PARTITION BY csv_name ORDER BY line_no DESC) AS rn
        FROM image_manifest) WHERE rn = 1
)
SELECT n.name, coalesce(""" + _REBASE.format(p="l.path") + """, '') AS path
FROM (SELECT DISTINCT name FROM catalogue) n LEFT JOIN last l ON l.csv_name = n.name"""

_CATALOGUE_SLUGS = (
    "SELECT DISTINCT slug FROM ("
    + variant_slugs_sql("WITH" + CATALOGUE_CTE + " SELECT DISTINCT name FROM catalogue")
    + ") WHERE slug IS NOT NULL"
)

MISSING_ASSETS_SQL = (
    "SELECT slug FROM (" + _CATALOGUE_SLUGS + ") WHERE slug NOT IN (SELECT slug FROM stored_images)"
)

ASSET_LOCATIONS_SQL = " UNION ALL ".join(
    f"SELECT slug, {i + 1} AS priority, '{src}' AS source, "
    f"'{tpl.split('{slug}')[0]}' || slug || '{tpl.split('{slug}')[1]}' AS url, "
    f"'/images/' || slug || '.png' AS path FROM ({_CATALOGUE_SLUGS})"
    for i, (src, tpl) in enumerate(ast.IMAGE_SOURCES)
)
