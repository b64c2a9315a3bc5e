"""Checks of the catalogue: key-list entries that select nothing, entities that stand there twice, searches that find nothing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred import STATS
from kindred.functions import names as nm
from kindred.operators import catalog as cat
from kindred.operators.ordering import dense_positions
from kindred.plans.assets import failed_assets
from kindred.plans.catalogue import CATALOGUE_CTE, ENTITY_KEY, load_catalogue, newest_kept_rows
from kindred.plans.explorer import find_similar_entities, lookup_entity
from kindred.plans.names import DISPLAY_NAMES_SQL, SQL_WHITE_SPACE, trim_sql
from kindred.sources.rules import load_name_rules
from kindred.sources.tables import read_table


def audit_key_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each (dex_no, name) of the key list with its rows, a status and, where it is wrong, the right number.

    A listing row agrees with an entry if name and all six stats are equal.
    'ok': one agrees under the entry's number; 'stats_differ': the listing has
    number and name only; 'wrong_number': one agrees under another number, the
    least of which is ``found_dex_no``; else 'unknown'. Names are compared without
    surrounding white space. A null number or name matches nothing.
    """
    named = read_table(spark, source_dir, "dex_entries").where(F.col("name").isNotNull())
    listing = cat.latest_per_key(named, ENTITY_KEY, "scraped_at").select(
        "dex_no", nm.strip_ws(F.col("name")).alias("name"), *STATS)
    complete = listing.dropna(subset=list(STATS))
    entries = (
        read_table(spark, source_dir, "evolved_list")
        .select("dex_no", nm.strip_ws(F.col("name")).alias("name"), *STATS)
        .groupBy("dex_no", "name", *STATS).agg(F.count(F.lit(1)).alias("n"))
    )
    same = complete.select("dex_no", "name", *STATS).distinct().withColumn("agrees", F.lit(True))
    listed = listing.select("dex_no", "name").distinct().withColumn("listed", F.lit(True))
    elsewhere = complete.groupBy("name", *STATS).agg(F.min("dex_no").alias("other"))
    groups = (
        entries.join(same, ["dex_no", "name", *STATS], "left")
        .join(elsewhere, ["name", *STATS], "left")
        .groupBy("dex_no", "name")
        .agg(F.sum("n").alias("n"), F.max("agrees").alias("agrees"), F.min("other").alias("other"))
        .join(listed, ["dex_no", "name"], "left")
    )
    status = (
        F.when(F.col("agrees"), "ok").when(F.col("listed"), "stats_differ")
        .when(F.col("other").isNotNull(), "wrong_number").otherwise("unknown")
    )
    return groups.withColumn("status", status).select(
        "dex_no", "name", "n", "status", F.when(F.col("status") == "wrong_number", F.col("other")).alias("found_dex_no"))


def plain_form(name: Column) -> Column:
    """Lower case, with single spaces between words and none around them."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def normal_form(name: Column) -> Column:
    """``plain_form`` of a name whose accents are composed, however they were written (Unicode NFC)."""
    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return plain_form(composed(name))


def duplicate_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue entities that another entity repeats under a differently written name.

    Entities with one number whose names have the same ``normal_form`` are one creature. The one with
    the newest scrape stays (``keep_name``; the least name if several do), the others are listed,
    with ``same_stats`` telling whether they can go without loss.
    """
    entities = newest_kept_rows(
        read_table(spark, source_dir, "dex_entries"), read_table(spark, source_dir, "evolved_list"), load_name_rules(spark, source_dir))
    stats = F.struct(*STATS)
    creature = Window.partitionBy("dex_no", "plain").orderBy(F.desc("scraped_at"), "name")
    return (
        entities.withColumn("plain", normal_form(F.col("name")))
        .select("dex_no", "name", stats.alias("stats"), F.first(F.struct("name", stats.alias("stats"))).over(creature).alias("keep"))
        .where(F.col("name") != F.col("keep.name"))
        .select("dex_no", "name", F.col("keep.name").alias("keep_name"), (F.col("stats") == F.col("keep.stats")).alias("same_stats"))
    )


def rank_missing_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue names without an image, those that users meet most often first.

    ``searched`` counts searches that found the name, ``shown`` its places in all answers.
    """
    times = lambda rows, count: rows.groupBy("name").agg(F.count(F.lit(1)).alias(count))
    met = F.col("searched") + F.col("shown")
    missing = (
        failed_assets(spark, source_dir)
        .join(times(lookup_entity(spark, source_dir), "searched"), "name", "left")
        .join(times(find_similar_entities(spark, source_dir), "shown"), "name", "left")
        .fillna(0, ["searched", "shown"])
    )
    ranked = dense_positions(missing, [met.desc(), F.col("name")])
    return ranked.select(F.col("position").cast("long").alias("position"), "name", "slug", "searched", "shown")


def failed_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each searched name that the catalogue lacks, how often it was searched, and why it found nothing.

    'spelling': it has the plain form of a catalogue name or of one of its display
    labels (``suggestion`` is the least such name); 'left_out': the listing has the
    name but the catalogue doesn't; else 'unknown', a null name too.
    """
    catalogue = load_catalogue(spark, source_dir).select("name").distinct().checkpoint(eager=True)
    prefixes = [p for p, _ in load_name_rules(spark, source_dir).prefixes]
    spellings = (
        nm.with_display_forms(catalogue, "name", prefixes)
        .select(F.col("name").alias("suggestion"), F.explode(F.array("name", "app_form", "download_form")).alias("form"))
        .groupBy(plain_form(F.col("form")).alias("plain")).agg(F.min("suggestion").alias("suggestion"))
    )
    listed = read_table(spark, source_dir, "dex_entries").select("name").distinct().withColumn("listed", F.lit(True))
    failed = (
        read_table(spark, source_dir, "search_log").groupBy("name").agg(F.count(F.lit(1)).alias("searches"))
        .join(catalogue, "name", "left_anti")
    )
    reason = (
        F.when(F.col("suggestion").isNotNull(), "spelling").when(F.col("listed"), "left_out").otherwise("unknown")
    )
    return (
        failed.withColumn("plain", plain_form(F.col("name")))
        .join(spellings, "plain", "left").join(listed, "name", "left")
        .select("name", "searches", reason.alias("reason"), "suggestion")
    )


# Reference SQL (DuckDB dialect) over tables registered as views under their
# own names; tests compare the Spark plans above with these.
_AGREE = " AND ".join(f"l.{s} = e.{s}" for s in STATS)

AUDIT_KEY_LIST_SQL = f"""
WITH listing AS (
    SELECT * REPLACE ({trim_sql('name')} AS name) FROM (
        SELECT *, row_number() OVER (PARTITION BY dex_no, name ORDER BY scraped_at DESC NULLS LAST) AS rn
        FROM dex_entries WHERE name IS NOT NULL) WHERE rn = 1
),
entries AS (SELECT * REPLACE ({trim_sql('name')} AS name) FROM evolved_list),
groups AS (SELECT dex_no, name, count(*) AS n FROM entries GROUP BY ALL),
agreeing AS (
    SELECT e.dex_no, e.name, bool_or(coalesce(l.dex_no = e.dex_no, false)) AS here, min(l.dex_no) AS other
    FROM entries e JOIN listing l ON l.name = e.name AND {_AGREE} GROUP BY ALL
),
judged AS (
    SELECT g.*, a.other,
           CASE WHEN a.here THEN 'ok'
                WHEN EXISTS (SELECT 1 FROM listing l WHERE l.dex_no = g.dex_no AND l.name = g.name) THEN 'stats_differ'
                WHEN a.other IS NOT NULL THEN 'wrong_number' ELSE 'unknown' END AS status
    FROM groups g LEFT JOIN agreeing a ON a.dex_no IS NOT DISTINCT FROM g.dex_no AND a.name = g.name
)
SELECT dex_no, name, CAST(n AS BIGINT) AS n, status, CASE WHEN status = 'wrong_number' THEN other END AS found_dex_no
FROM judged"""


def _plain_sql(x: str) -> str:
    return f"trim(regexp_replace(lower({x}), '{SQL_WHITE_SPACE}+', ' ', 'g'), ' ')"


FAILED_SEARCHES_SQL = "WITH" + CATALOGUE_CTE + f""",
labels AS ({DISPLAY_NAMES_SQL}),
forms AS (
    SELECT name, unnest([name, app_form, download_form]) AS form
    FROM labels WHERE name IN (SELECT name FROM catalogue)
),
spellings AS (SELECT {_plain_sql('form')} AS plain, min(name) AS suggestion FROM forms GROUP BY ALL),
failed AS (
    SELECT name, CAST(count(*) AS BIGINT) AS searches FROM search_log s
    WHERE NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.name = s.name) GROUP BY name
)
SELECT f.name, f.searches,
       CASE WHEN p.suggestion IS NOT NULL THEN 'spelling'
            WHEN EXISTS (SELECT 1 FROM dex_entries d WHERE d.name = f.name) THEN 'left_out'
            ELSE 'unknown' END AS reason,
       p.suggestion
FROM failed f LEFT JOIN spellings p ON p.plain = {_plain_sql('f.name')}"""

DUPLICATE_ENTITIES_SQL = "WITH" + CATALOGUE_CTE + f""",
newest AS (
    SELECT c.*, (SELECT max(scraped_at) FROM dex_entries e WHERE e.dex_no = c.dex_no AND e.name = c.name
                 AND {" AND ".join(f"e.{s} IS NOT NULL" for s in STATS)}) AS scraped_at,
           {_plain_sql('nfc_normalize(c.name)')} AS plain
    FROM catalogue c
), kept AS (
    SELECT * FROM newest QUALIFY row_number() OVER (PARTITION BY dex_no, plain ORDER BY scraped_at DESC, name) = 1
)
SELECT n.dex_no, n.name, k.name AS keep_name, {" AND ".join(f"n.{s} = k.{s}" for s in STATS)} AS same_stats
FROM newest n JOIN kept k ON n.dex_no = k.dex_no AND n.plain = k.plain WHERE n.name <> k.name"""
