"""Start from a catalogue that comes as CSV files instead of scraped pages.

Files have a header and ten fields a record: number, name, types, total and six
stats. Text is quoted, with inner quotes doubled, and may hold line breaks; an
empty field without quotes is null, a quoted empty one is empty text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import STATS
from kindred.sources.workspace import run_dir

CSV_COLUMNS = f"dex_no bigint, name string, types string, total int, {', '.join(f'{s} int' for s in STATS)}"
#: Stands for null while fields are read; no text holds it.
_NO_TEXT = "\x00null\x00"


def read_catalogue_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """One row per record, damaged ones with their whole text in ``damaged`` and null elsewhere.

    A record is damaged if it has other than ten fields, or no integer where one belongs. As quoted text
    may hold line breaks, a file is read by one task, so a large catalogue should come in many files.
    """
    records = spark.read.csv(
        csv_dir, schema=f"{CSV_COLUMNS}, damaged string", columnNameOfCorruptRecord="damaged", mode="PERMISSIVE",
        header=True, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue=_NO_TEXT, emptyValue="")
    numbers = ("dex_no", "total", *STATS)
    # A number that is missing altogether is no error to the reader, but its record can't be used.
    whole = F.col("damaged").isNull()
    for c in numbers:
        whole = whole & F.col(c).isNotNull()
    return records.select(*(F.when(whole, F.col(c)).alias(c) for c in records.columns if c != "damaged"), "damaged")


def import_catalogue_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the good records of ``csv_dir`` as a table, and keeps damaged ones with their text for repair.

    Writes ``records/kind=catalogue`` and ``records/kind=damaged`` under ``out_dir`` (a fresh folder in the
    shared folder by default) and returns both in one table.
    """
    out_dir = out_dir or run_dir(spark, "csv-import")
    records = read_catalogue_csv(spark, csv_dir)
    path = os.path.join(out_dir, "records")
    records.withColumn("kind", F.when(F.col("damaged").isNull(), "catalogue").otherwise("damaged")).write.partitionBy("kind").parquet(path)
    return spark.read.parquet(path).select(*records.columns)
