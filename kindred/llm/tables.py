"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kindred.sources.tables import table_path
from kindred.sources.workspace import run_dir


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` (documents, pages, benchmark, labels) under ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


class Workspace:
    """A fresh folder of one run for tables that later steps read more than once.

    A table written here needs no lineage: when an executor is lost, readers
    go back to the files instead of to earlier shuffles.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path = spark, run_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.path, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Deletes the folder, which is this run's own, once nothing reads its tables any more."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
