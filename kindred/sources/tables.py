"""Declared schemas of the input tables and a reader that enforces them.

Inputs are read with an explicit schema rather than inferred, so a drifted
file fails loudly at the scan instead of silently changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STAT_FIELDS = [
    T.StructField(c, T.IntegerType())
    for c in ("hp", "attack", "defense", "sp_atk", "sp_def", "speed")
]

SCHEMAS: dict[str, T.StructType] = {
    "dex_entries": T.StructType(
        [
            T.StructField("dex_no", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("types", T.StringType()),
            T.StructField("total", T.IntegerType()),
            *_STAT_FIELDS,
            T.StructField("scraped_at", T.TimestampNTZType()),
        ]
    ),
    "evolved_list": T.StructType(
        [
            T.StructField("dex_no", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("types", T.StringType()),
            *_STAT_FIELDS,
            T.StructField("total", T.IntegerType()),
            T.StructField("average", T.DoubleType()),
            T.StructField("listed_at", T.TimestampNTZType()),
        ]
    ),
    "dex_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("site", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("html", T.StringType()),
        ]
    ),
    "image_responses": T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "stored_images": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("slug", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("content", T.BinaryType()),
            T.StructField("stored_at", T.TimestampNTZType()),
        ]
    ),
    "image_manifest": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("csv_name", T.StringType()),
            T.StructField("display_name", T.StringType()),
            T.StructField("slug", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "search_log": T.StructType(
        [
            T.StructField("query_id", T.LongType()),
            T.StructField("asked_at", T.TimestampNTZType()),
            T.StructField("name", T.StringType()),
            T.StructField("compare_name", T.StringType()),
            T.StructField("k", T.IntegerType()),
            T.StructField("same_segment", T.BooleanType()),
        ]
    ),
    "score_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("submitted_at", T.TimestampNTZType()),
            *_STAT_FIELDS,
        ]
    ),
    "name_rules": T.StructType(
        [
            T.StructField("rule_id", T.IntegerType()),
            T.StructField("kind", T.StringType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField("pattern", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "archetypes": T.StructType(
        [
            T.StructField("cluster", T.IntegerType()),
            T.StructField("archetype", T.StringType()),
            *[
                T.StructField(c, T.DoubleType())
                for c in ("hp", "attack", "defense", "sp_atk", "sp_def", "speed")
            ],
        ]
    ),
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir`` (one Parquet file or folder)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
