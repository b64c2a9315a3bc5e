"""Jobs over fetched listing pages: table extraction and the catalogue built from pages.

Only pages with status 200 are used, and of several fetches of one URL only
the latest (ties: the larger page_id). Listing rows come from the 'full'
site's tables; the key list from the 'final' site's '#' column. Columns are
found by header text, so column order may differ between sites and pages.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import STATS
from kindred.operators import catalog as cat
from kindred.plans.catalogue import catalogue_from_frames, stage_counts_from_frames
from kindred.sources.html import html_table_rows as extract_rows
from kindred.sources.rules import load_name_rules
from kindred.sources.tables import read_table
from kindred.sources.workspace import run_dir

# Header texts of the listing columns on the 'full' site.
LISTING_HEADERS = {
    "dex_no": "#", "name": "Name", "total": "Total", "hp": "HP",
    "attack": "Attack", "defense": "Defense", "sp_atk": "Sp. Atk", "sp_def": "Sp. Def", "speed": "Speed",
}
TYPES_HEADERS = ("Type", "Types")
LISTING_SITE = "full"
KEY_SITE = "final"


def html_table_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Body rows of the first table of every fetched page (any status) with its header."""
    return extract_rows(read_table(spark, source_dir, "dex_pages"))


def latest_ok_pages(pages: DataFrame) -> DataFrame:
    """Status-200 pages, one per URL: the latest fetch, ties to the larger page_id."""
    ok = pages.where(F.col("status") == 200)
    latest = ok.groupBy("url").agg(
        F.max_by(F.col("page_id"), F.struct(F.col("fetched_at"), F.col("page_id"))).alias("page_id")
    )
    return ok.join(latest, ["url", "page_id"])


def cell(header_text: str) -> Column:
    """The text of the cell under ``header_text`` (null if the page lacks that column)."""
    pos = F.array_position(F.col("header"), F.lit(header_text))
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def parse_int(text: Column, dtype: str) -> Column:
    """Decimal integer text (optional sign, leading zeros allowed) as ``dtype``; null if it does not parse."""
    clean = F.when(text.rlike(r"^[+-]?[0-9]+$"), text)
    return clean.try_cast("decimal(38,0)").try_cast(dtype)


def _page_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    pages = latest_ok_pages(read_table(spark, source_dir, "dex_pages"))
    rows = extract_rows(pages)
    return rows.join(pages.select("page_id", "site", "fetched_at"), "page_id")


def listing_from_rows(rows: DataFrame) -> DataFrame:
    """Listing rows with the page and row they come from; ``_bad`` marks those whose '#' or a stat does not parse."""
    listing = rows.where(F.col("site") == LISTING_SITE).select(
        parse_int(cell(LISTING_HEADERS["dex_no"]), "bigint").alias("dex_no"),
        cell(LISTING_HEADERS["name"]).alias("name"),
        F.coalesce(*(cell(header) for header in TYPES_HEADERS)).alias("types"),
        parse_int(cell(LISTING_HEADERS["total"]), "int").alias("total"),
        *[parse_int(cell(LISTING_HEADERS[s]), "int").alias(s) for s in STATS],
        F.col("fetched_at").alias("scraped_at"), "page_id", "row_no",
    )
    return listing.withColumn("_bad", F.col("dex_no").isNull() | cat.any_null(STATS))


def keys_from_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("site") == KEY_SITE).select(
        parse_int(cell(LISTING_HEADERS["dex_no"]), "bigint").alias("dex_no")
    ).where(F.col("dex_no").isNotNull())


def build_catalogue_from_pages(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean catalogue built straight from the listing pages of both sites.

    Writes ``quarantine/`` (unparsable listing rows), ``catalogue/``
    (overwritten) and ``stage_counts/`` under ``out_dir``; returns the
    catalogue as read back.
    """
    out_dir = out_dir or run_dir(spark, "catalogue-from-pages")
    rules = load_name_rules(spark, source_dir)
    rows = _page_rows(spark, source_dir).checkpoint(eager=True)
    listing = listing_from_rows(rows)
    listing.where(F.col("_bad")).drop("_bad").write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    good = listing.where(~F.col("_bad")).drop("_bad")
    keys = keys_from_rows(rows)
    path = os.path.join(out_dir, "catalogue")
    catalogue_from_frames(good, keys, rules, "page_id", "row_no").write.mode("overwrite").parquet(path)
    stage_counts_from_frames(listing, keys, rules, unparsed=listing["_bad"]).write.mode("overwrite").parquet(
        os.path.join(out_dir, "stage_counts")
    )
    return spark.read.parquet(path)
