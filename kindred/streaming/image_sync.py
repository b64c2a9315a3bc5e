"""Keep the image manifest current while fetch responses arrive as a stream.

A streaming aggregation keeps each URL's latest response (by fetched_at,
then response_id) in the state store, so a response that arrives late but
was fetched earlier never replaces a newer one. Each micro-batch:

1. appends the URLs it touched, with their latest outcome, to an outcome log;
2. re-resolves only the slugs with a touched candidate URL, from the log;
3. upserts the manifest rows of those slugs' names (a change log by batch);
4. appends each newly resolved slug's image to the store once.

Before the first batch every name gets its starting row ('cached' when the
store already holds its slug, else 'fail'). The manifest is each name's
latest row; it equals a batch sync over all responses seen so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import assets as ast
from kindred.plans.assets import MANIFEST_COLUMNS, catalogue_names
from kindred.sources.files import path_status
from kindred.sources.tables import read_table
from kindred.sources.workspace import run_dir
from kindred.streaming.common import latest_per_key, read_batches, run_until_caught_up, stream_table, write_batch

OUTCOME_SCHEMA = "url string, response_id bigint, fetched_at timestamp_ntz, status int, content_len int, content binary"
MANIFEST_SCHEMA = "name string, display_name string, slug string, status string, source string, path string, url string"
STORE_SCHEMA = "slug string, source string, url string, path string, content binary"
START_BATCH = -1


def stream_image_sync(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming sync over the responses available now; return the current manifest."""
    out_dir = out_dir or run_dir(spark, "stream-image-sync")
    outcomes_path = os.path.join(out_dir, "outcomes")
    manifest_path = os.path.join(out_dir, "manifest")
    store_path = os.path.join(out_dir, "store")

    names = catalogue_names(spark, source_dir).checkpoint(eager=True)
    stored = read_table(spark, source_dir, "stored_images").select("slug").distinct().checkpoint(eager=True)
    pending_slugs = (
        names.select("slug").where(F.col("slug").isNotNull()).distinct().join(stored, "slug", "left_anti")
    ).checkpoint(eager=True)
    candidates = ast.asset_locations(pending_slugs).select("slug", "url")

    if path_status(spark, os.path.join(manifest_path, f"batch_id={START_BATCH}")) is None:
        start = ast.manifest_statuses(names, stored, pending_slugs.select("slug", *[
            F.lit(None).cast(t).alias(c) for c, t in (("status", "string"), ("source", "string"), ("url", "string"))
        ]))
        write_batch(start, manifest_path, START_BATCH)

    responses = stream_table(spark, source_dir, "image_responses", max_files_per_trigger)
    latest = responses.groupBy("url").agg(
        F.max_by(
            F.struct(
                F.col("response_id"), F.col("fetched_at"), F.col("status"),
                F.coalesce(F.length("content"), F.lit(0)).alias("content_len"),
                F.when(F.col("status") == 200, F.col("content")).alias("content"),
            ),
            F.struct(F.col("fetched_at"), F.col("response_id")),
        ).alias("r")
    ).select("url", "r.*")

    def sync(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, outcomes_path, batch_id)
        log = read_batches(spark, outcomes_path, OUTCOME_SCHEMA)
        touched = log.where(F.col("batch_id") == batch_id).select("url")
        affected = candidates.join(touched, "url", "left_semi").select("slug").distinct().checkpoint(eager=True)
        outcomes = latest_per_key(
            log.join(candidates.join(affected, "slug", "left_semi").select("url"), "url", "left_semi"),
            ["url"], F.struct(F.col("fetched_at"), F.col("response_id")),
        ).checkpoint(eager=True)
        resolved = ast.resolve_from_outcomes(affected, outcomes.drop("content"))
        affected_names = names.join(affected, "slug", "left_semi")
        rows = ast.manifest_statuses(affected_names, stored, resolved).checkpoint(eager=True)
        write_batch(rows, manifest_path, batch_id)

        have = read_batches(spark, store_path, STORE_SCHEMA).select("slug")
        new = (
            rows.where(F.col("status") == "ok")
            .join(have, "slug", "left_anti")
            .join(resolved.select("slug", "response_id"), "slug")
            .join(outcomes.select("response_id", "content"), "response_id")
            .select("slug", "source", "url", "path", "content")
        )
        write_batch(new, store_path, batch_id)

    run_until_caught_up(latest, sync, os.path.join(out_dir, "checkpoint"), output_mode="update")
    return current_manifest(spark, out_dir)


def current_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each name's latest manifest row."""
    log = read_batches(spark, os.path.join(out_dir, "manifest"), MANIFEST_SCHEMA)
    return latest_per_key(log, ["name"], F.col("batch_id")).select(*MANIFEST_COLUMNS)
