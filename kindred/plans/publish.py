"""The table that the similarity explorer loads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import STATS
from kindred.functions import names as nm
from kindred.operators import assets as ast
from kindred.operators import features as fe
from kindred.operators import reports as rp
from kindred.plans.assets import image_paths
from kindred.plans.projection import fit_projection
from kindred.plans.segments import prepare, segmented
from kindred.sources.files import optional_scan
from kindred.sources.rules import load_name_rules
from kindred.sources.tables import SCHEMAS, table_path
from kindred.sources.workspace import run_dir

EXPLORER_COLUMNS = ("dex_no", "name", "display_name", "tags", "generation", "total", *STATS,
                    "cluster", "archetype", "pc1", "pc2", "image")


def name_images(spark: SparkSession, source_dir: str, names: DataFrame) -> DataFrame:
    """(name, image) for those of ``names`` whose manifest path is in the image store, as data URIs.

    Of several files stored under one path the latest counts. Bytes are joined in
    last, for the winning files only.
    """
    stored = optional_scan(spark, table_path(source_dir, "stored_images"), SCHEMAS["stored_images"])
    latest = (
        stored.select("file_id", "stored_at", ast.rebase_path(F.col("path")).alias("path")).where("path <> ''")
        .groupBy("path").agg(F.max_by("file_id", F.struct("stored_at", "file_id")).alias("file_id"))
    )
    return (
        image_paths(spark, source_dir, names).join(latest, "path")
        .join(stored.select("file_id", "content"), "file_id")
        .select("name", ast.data_uri(F.col("content")).alias("image"))
    )


def explorer_catalogue(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every entity with label, tags, stats, segment, map position and image (null if none).

    Overwrites ``explorer_catalogue/`` under ``out_dir`` and returns it as read back.
    Without a manifest or an image store yet, all images are null.
    """
    path = os.path.join(out_dir or run_dir(spark, "explorer-catalogue"), "explorer_catalogue")
    p = prepare(spark, source_dir)
    projection = fit_projection(fe.standardize(p.catalogue, p.scaler))
    entities = projection.scores(fe.standardize(segmented(p), p.scaler))
    prefixes = [x for x, _ in load_name_rules(spark, source_dir).prefixes]
    images = name_images(spark, source_dir, p.catalogue.select("name").distinct())
    (
        nm.with_display_forms(entities, "name", prefixes, app_out="display_name")
        .withColumn("tags", rp.tag_array(F.col("types")))
        .join(images, "name", "left")
        .select(*EXPLORER_COLUMNS).write.mode("overwrite").parquet(path)
    )
    return spark.read.parquet(path)
