"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, latest views.

Every job reads a table as a file stream, processes micro-batches in
``foreachBatch`` and writes each batch's output under a ``batch_id``
partition with dynamic partition overwrite. Structured Streaming's checkpoint
records which input files each batch consumed; after a restart the last
batch may run again, and because it rewrites exactly its own partition, a
replay leaves the output unchanged. Nothing is lost and nothing is doubled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kindred.sources.files import optional_scan, path_status
from kindred.sources.tables import SCHEMAS, table_path


#: Input that a micro-batch takes when no number of files is given. Every batch has fixed costs, however small its files are.
BATCH_BYTES = 512 << 20


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``source_dir`` as a file stream with its declared schema.

    The table may be one Parquet file or a folder of part files; new files
    dropped into the folder are picked up by later triggers. A micro-batch takes
    files up to ``BATCH_BYTES``, or ``max_files_per_trigger`` of them.
    """
    path = table_path(source_dir, name)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(SCHEMAS[name]).option(*limit)
    status = path_status(spark, path)
    if status is None or status.isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing any earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` (empty, with ``schema`` and batch_id, if none yet)."""
    return optional_scan(spark, path, schema + ", batch_id long")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the one with the greatest ``order``."""
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_r")).select(
        *keys, *[F.col("_r")[c].alias(c) for c in others]
    )


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> StreamingQuery:
    """Run ``process`` over every micro-batch available now, then stop.

    The checkpoint folder keeps progress between runs, so calling this again
    later processes only what arrived since.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
