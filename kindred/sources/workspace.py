"""Where jobs write their tables, models and streaming checkpoints.

Outputs go under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor sees them and a lost executor's work can be re-read.
Each run gets its own sub-folder, so concurrent runs never overwrite each other.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails if the session names none."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables or "
            "checkpoints need a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "kindred-runs", f"{job}-{uuid.uuid4().hex}")
