"""Streaming jobs: catalogue upserts, request scoring and search answers.

Each job keeps its output under ``out_dir`` (a fresh folder in the shared
checkpoint folder by default) together with its streaming checkpoint, so a
later call with the same ``out_dir`` resumes where the last one stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import STATS
from kindred.operators.catalog import any_null
from kindred.plans import classification as cf
from kindred.plans.explorer import SimilarEntities
from kindred.plans.segments import prepare, segmented
from kindred.sources.files import path_status
from kindred.sources.tables import SCHEMAS
from kindred.sources.workspace import run_dir
from kindred.streaming.common import latest_per_key, read_batches, run_until_caught_up, stream_table, write_batch

LISTING_COLUMNS = [f.name for f in SCHEMAS["dex_entries"].fields]


def upsert_catalogue(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge listing rows, read as a stream, into a table keyed by (dex_no, name); newest scrape wins.

    A streaming aggregation keeps, per key, the row with the greatest
    scraped_at in the state store (so a late, older row never wins) and
    emits the keys each batch touched; those rows are appended to a change
    log partitioned by batch. The table is the latest change per key.
    """
    out_dir = out_dir or run_dir(spark, "upsert-catalogue")
    changes = os.path.join(out_dir, "changes")
    rows = stream_table(spark, source_dir, "dex_entries", max_files_per_trigger).where(F.col("name").isNotNull())
    others = [c for c in LISTING_COLUMNS if c not in ("dex_no", "name")]
    winners = rows.groupBy("dex_no", "name").agg(
        F.max_by(F.struct(*others), F.col("scraped_at")).alias("_r")
    ).select("dex_no", "name", *[F.col("_r")[c].alias(c) for c in others])

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    run_until_caught_up(winners, merge, os.path.join(out_dir, "checkpoint"), output_mode="update")
    return catalogue_table(spark, out_dir)


def catalogue_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged table: each key's row from its latest change."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["dex_entries"].fields)
    log = read_batches(spark, os.path.join(out_dir, "changes"), schema)
    order = F.struct(F.col("scraped_at"), F.col("batch_id"))
    return latest_per_key(log, ["dex_no", "name"], order).select(*LISTING_COLUMNS)


def stream_scoring(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                   model_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score stat lines as they arrive; every batch uses the saved index of labelled rows as it is.

    Each batch's answers go to ``answers/`` and lines with a missing stat to
    ``quarantine/``, both partitioned by batch; nothing is dropped as late.
    """
    out_dir = out_dir or run_dir(spark, "stream-scoring")
    if model_dir is None:
        model_dir = os.path.join(out_dir, "model")
        if path_status(spark, os.path.join(model_dir, "names", "_SUCCESS")) is None:
            cf.save_scoring_model(spark, source_dir, model_dir)
    index, profiles = cf.scoring_inputs(spark, model_dir)
    answers = os.path.join(out_dir, "answers")

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(any_null(STATS)), os.path.join(out_dir, "quarantine"), batch_id)
        write_batch(cf.score_requests(batch, index, profiles), answers, batch_id)
        batch.unpersist()

    run_until_caught_up(stream_table(spark, source_dir, "score_requests", max_files_per_trigger), score,
                        os.path.join(out_dir, "checkpoint"))
    return read_batches(spark, answers, "request_id bigint, cluster int, archetype string").select(
        "request_id", "cluster", "archetype"
    )


def stream_similarity_answers(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer logged searches as they arrive, from one index of the catalogue as it was at the start of the run."""
    out_dir = out_dir or run_dir(spark, "stream-similarity")
    p = prepare(spark, source_dir)
    seg = segmented(p).checkpoint(eager=True)
    answers, similar = os.path.join(out_dir, "answers"), SimilarEntities(p, seg)

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(similar.answer(batch), answers, batch_id)
        batch.unpersist()

    run_until_caught_up(stream_table(spark, source_dir, "search_log", max_files_per_trigger), answer,
                        os.path.join(out_dir, "checkpoint"))
    return read_batches(
        spark, answers, "query_id bigint, rank int, dex_no bigint, name string, archetype string, distance double"
    ).select("query_id", "rank", "dex_no", "name", "archetype", "distance")
