"""How entities changed over their scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred import STATS
from kindred.operators import features as fe
from kindred.plans.catalogue import ENTITY_KEY, usable_listing_rows
from kindred.plans.segments import SEGMENT_PREFIX, prepare
from kindred.sources.tables import read_table


def segment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalogue entity's successive stat lines, when they held, and the segment they fell into.

    Scrapes that repeat the stats before them continue a version; any change, also
    back to earlier stats, starts the next one. Segments use today's scaler, so the
    last version's segment is the entity's present one.
    """
    p = prepare(spark, source_dir)
    scrapes = (
        usable_listing_rows(read_table(spark, source_dir, "dex_entries"))
        .join(p.catalogue.select(*ENTITY_KEY), list(ENTITY_KEY), "left_semi")
        .select(*ENTITY_KEY, "scraped_at", *STATS).distinct()
    )
    in_time = Window.partitionBy(*ENTITY_KEY).orderBy("scraped_at")
    stats = F.struct(*STATS)
    versions = (
        scrapes.withColumn("before", F.lag(stats).over(in_time))
        .where(F.col("before").isNull() | (F.col("before") != stats))
        .select(*ENTITY_KEY, F.row_number().over(in_time).alias("version"), F.col("scraped_at").alias("valid_from"),
                F.lead("scraped_at").over(in_time).alias("valid_to"), *STATS)
    )
    return fe.assign_to_profiles(versions, p.scaler, p.profiles).drop("sq_distance").select(
        *ENTITY_KEY, "version", "valid_from", "valid_to", *STATS, "cluster", "archetype")


# Reference SQL (DuckDB dialect) over tables registered as views under their own names.
_STATS = ", ".join(STATS)
_DISTANCE = " + ".join(f"pow((v.{s} - a.{s}) / scaler.s_{s}, 2)" for s in STATS)

SEGMENT_HISTORY_SQL = SEGMENT_PREFIX + f""",
scrapes AS (
    SELECT DISTINCT dex_no, name, scraped_at, {_STATS} FROM dex_entries
    WHERE (dex_no, name) IN (SELECT (dex_no, name) FROM catalogue) AND {" AND ".join(f"{s} IS NOT NULL" for s in STATS)}
),
changes AS (
    SELECT *, lag([{_STATS}]) OVER (PARTITION BY dex_no, name ORDER BY scraped_at) AS before FROM scrapes
),
versions AS (
    SELECT dex_no, name, CAST(row_number() OVER w AS INTEGER) AS version, scraped_at AS valid_from,
           lead(scraped_at) OVER w AS valid_to, {_STATS}
    FROM changes WHERE before IS DISTINCT FROM [{_STATS}]
    WINDOW w AS (PARTITION BY dex_no, name ORDER BY scraped_at)
)
SELECT v.*, a.cluster, a.archetype
FROM versions v CROSS JOIN archetypes a CROSS JOIN scaler
QUALIFY row_number() OVER (PARTITION BY v.dex_no, v.name, v.version ORDER BY {_DISTANCE}, a.cluster) = 1"""
