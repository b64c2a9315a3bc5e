"""Build the clean catalogue from scraped listing rows.

Steps: quarantine rows without a name or with a missing stat, keep the newest
scrape of each (dex_no, name), keep final-stage numbers from the key list,
drop excluded variants by literal substring, and derive the generation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kindred import STATS
from kindred.operators import catalog as cat
from kindred.sources.rules import NameRules, load_name_rules
from kindred.sources.tables import read_table
from kindred.sources.workspace import run_dir

CATALOGUE_COLUMNS = ("dex_no", "name", "types", "total", *STATS, "generation")
ENTITY_KEY = ("dex_no", "name")


def usable_listing_rows(listing: DataFrame) -> DataFrame:
    return listing.where(~cat.quarantine_mask())


def entities_from_listing(listing: DataFrame, *ties: str) -> DataFrame:
    """One row per (dex_no, name): the newest usable scrape, the greatest ``ties`` columns among equally new ones."""
    return cat.latest_per_key(usable_listing_rows(listing), ENTITY_KEY, "scraped_at", *ties)


def _with_generation(entities: DataFrame) -> DataFrame:
    return entities.withColumn("generation", cat.generation(F.col("dex_no"))).select(*CATALOGUE_COLUMNS)


def catalogue_from_frames(listing: DataFrame, key_list: DataFrame, rules: NameRules, *ties: str) -> DataFrame:
    """The clean catalogue, lazily, from listing rows, a key list and the name rules."""
    return _with_generation(newest_kept_rows(listing, key_list, rules, *ties))


def newest_kept_rows(listing: DataFrame, key_list: DataFrame, rules: NameRules, *ties: str) -> DataFrame:
    """The listing row behind every catalogue entity.

    Both filters look at the entity key only, so they run before the dedupe
    and its shuffle carries no row that they drop.
    """
    kept = cat.exclude_substrings(cat.semi_join_keys(listing, key_list, "dex_no"), "name", rules.excludes)
    return entities_from_listing(kept, *ties)


def load_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean catalogue of the tables under ``source_dir`` (lazy, nothing written)."""
    return catalogue_from_frames(
        read_table(spark, source_dir, "dex_entries"),
        read_table(spark, source_dir, "evolved_list"),
        load_name_rules(spark, source_dir),
    )


def stage_counts_from_frames(listing: DataFrame, key_list: DataFrame, rules: NameRules,
                             unparsed: Column | None = None) -> DataFrame:
    """Row counts of each build stage, computed in two aggregate passes.

    Rows under ``unparsed`` count as quarantined too.

    One pass over the listing rows per (dex_no, name) group gives the entity,
    quarantine, key-filter and exclusion counts together; one pass over the key
    list gives its row and distinct-key counts.
    """
    bad = cat.quarantine_mask()
    flagged = listing.withColumn("_bad", bad if unparsed is None else bad | unparsed)
    listing_counts = flagged.agg(
        F.count(F.lit(1)).alias("listing_rows"), F.count_if("_bad").alias("quarantined")
    )
    entities = flagged.where(~F.col("_bad")).select(*ENTITY_KEY).distinct()
    keys = cat.distinct_keys(key_list, "dex_no").withColumn("_key", F.lit(True))
    joined = entities.join(keys, "dex_no", "left").withColumn(
        "_excluded", cat.contains_any(F.col("name"), rules.excludes)
    )
    entity_counts = joined.agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("_key").isNotNull()).alias("after_key_filter"),
        F.count_if(F.col("_key").isNotNull() & F.col("_excluded")).alias("excluded"),
    ).withColumn("final", F.col("after_key_filter") - F.col("excluded"))
    key_counts = key_list.agg(
        F.count(F.lit(1)).alias("key_list_rows"),
        F.count_distinct("dex_no").alias("distinct_keys"),
    )
    return (
        _stages(listing_counts)
        .unionByName(_stages(entity_counts))
        .unionByName(_stages(key_counts))
    )


def _stages(one_row: DataFrame) -> DataFrame:
    """Turn a one-row frame of counts into (stage, n) rows."""
    cols = one_row.columns
    return one_row.selectExpr(
        "stack({}, {}) as (stage, n)".format(
            len(cols), ", ".join(f"'{c}', cast({c} as bigint)" for c in cols)
        )
    )


def build_catalogue(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the catalogue, its quarantine, exclusion audit and stage counts.

    Writes under ``out_dir`` (a fresh folder in the shared checkpoint folder by
    default): ``quarantine/``, ``keys/``, ``entities/`` (those on the key list, with
    the pattern that excludes them), ``excluded/``, ``catalogue/`` and
    ``stage_counts/``. Returns the catalogue as read back from storage, so later
    steps start from the written table rather than re-running the lineage.

    The jobs that write the tables count their rows as these pass. Every count is
    taken in a job's last stage, where Spark counts each partition once, even
    if a lost executor's tasks run again. As all entities are to be counted,
    the newest rows are found before the key list is applied.
    """
    out_dir = out_dir or run_dir(spark, "catalogue")
    listing = read_table(spark, source_dir, "dex_entries")
    rules = load_name_rules(spark, source_dir)
    counts: dict[str, int] = {}

    def write(rows: DataFrame, name: str, kept: Column | None = None, **stages: Column) -> DataFrame:
        """Writes the ``kept`` ones of ``rows``, counting ``stages`` over all of them."""
        if stages:
            seen = Observation()
            rows = rows.observe(seen, *(F.coalesce(n, F.lit(0)).alias(stage) for stage, n in stages.items()))
        path = os.path.join(out_dir, name)
        (rows if kept is None else rows.where(kept)).write.mode("overwrite").parquet(path)
        if stages:
            counts.update(seen.get)
        return spark.read.parquet(path)

    bad = cat.quarantine_mask()
    write(listing, "quarantine", bad, listing_rows=F.count(F.lit(1)), quarantined=F.count_if(bad))
    listed = read_table(spark, source_dir, "evolved_list").groupBy("dex_no").agg(F.count(F.lit(1)).alias("n"))
    numbered = F.col("dex_no").isNotNull()
    keys = write(listed, "keys", numbered, key_list_rows=F.sum("n"), distinct_keys=F.count_if(numbered))

    final_stage = F.col("key").isNotNull()
    entities = (
        entities_from_listing(listing).join(keys.select(F.col("dex_no").alias("key")), F.col("dex_no") == F.col("key"), "left")
        .withColumn("pattern", cat.first_matching_pattern(F.col("name"), rules.excludes))
    )
    entities = write(
        entities, "entities", final_stage, entities=F.count(F.lit(1)), after_key_filter=F.count_if(final_stage),
        excluded=F.count_if(final_stage & F.col("pattern").isNotNull()))
    write(entities.where("pattern IS NOT NULL").select("dex_no", "name", "pattern"), "excluded")
    catalogue = write(_with_generation(entities.where("pattern IS NULL")), "catalogue", final=F.count(F.lit(1)))
    write(spark.createDataFrame(list(counts.items()), "stage string, n long"), "stage_counts")
    return catalogue


def validate_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing row with ``reason``: null when good, else the first failing check."""
    listing = read_table(spark, source_dir, "dex_entries")
    return listing.withColumn("reason", cat.validation_reason())


def write_validated(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split listing rows into ``good/`` and ``quarantine/`` tables; returns both tagged."""
    out_dir = out_dir or run_dir(spark, "validate")
    tagged = validate_entries(spark, source_dir)
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
        os.path.join(out_dir, "good")
    )
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine")
    )
    good = spark.read.parquet(os.path.join(out_dir, "good")).withColumn(
        "reason", F.lit(None).cast("string")
    )
    return good.unionByName(spark.read.parquet(os.path.join(out_dir, "quarantine")))


def range_bucket_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generation of each distinct listing number."""
    listing = read_table(spark, source_dir, "dex_entries")
    return listing.select("dex_no").distinct().withColumn("generation", cat.generation(F.col("dex_no")))


def exclude_substrings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows kept by the exclusion patterns, repeats kept."""
    rules = load_name_rules(spark, source_dir)
    return cat.exclude_substrings(read_table(spark, source_dir, "dex_entries"), "name", rules.excludes)


def excluded_rows_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows removed by the exclusion patterns, with the lowest-rank pattern."""
    rules = load_name_rules(spark, source_dir)
    return cat.excluded_rows(
        read_table(spark, source_dir, "dex_entries"), "name", rules.excludes
    ).select("dex_no", "name", "scraped_at", "pattern")


def stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_counts_from_frames(
        read_table(spark, source_dir, "dex_entries"),
        read_table(spark, source_dir, "evolved_list"),
        load_name_rules(spark, source_dir),
    )


def semi_join_keys_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows whose number is on the key list."""
    return cat.semi_join_keys(
        read_table(spark, source_dir, "dex_entries"),
        read_table(spark, source_dir, "evolved_list"),
        "dex_no",
    )


def distinct_keys_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return cat.distinct_keys(read_table(spark, source_dir, "evolved_list"), "dex_no")


# Reference SQL (DuckDB dialect) for the clean catalogue, over tables registered
# as views under their own names. Used by tests to check the Spark plan.
CATALOGUE_CTE = """
catalogue AS (
    SELECT dex_no, name, types, total, hp, attack, defense, sp_atk, sp_def, speed,
           CASE WHEN dex_no BETWEEN 1 AND 151 THEN 1
                WHEN dex_no BETWEEN 152 AND 251 THEN 2
                WHEN dex_no BETWEEN 252 AND 386 THEN 3
                WHEN dex_no BETWEEN 387 AND 493 THEN 4
                WHEN dex_no BETWEEN 494 AND 649 THEN 5
                WHEN dex_no BETWEEN 650 AND 721 THEN 6
                WHEN dex_no BETWEEN 722 AND 809 THEN 7
                WHEN dex_no BETWEEN 810 AND 905 THEN 8
                WHEN dex_no >= 906 THEN 9 END AS generation
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dex_no, name ORDER BY scraped_at DESC) AS rn
        FROM dex_entries
        WHERE name IS NOT NULL AND hp IS NOT NULL AND attack IS NOT NULL
          AND defense IS NOT NULL AND sp_atk IS NOT NULL AND sp_def IS NOT NULL
          AND speed IS NOT NULL
    ) latest
    WHERE rn = 1
      AND dex_no IN (SELECT dex_no FROM evolved_list WHERE dex_no IS NOT NULL)
      AND NOT EXISTS (
          SELECT 1 FROM name_rules r
          WHERE r.kind = 'exclude' AND strpos(latest.name, r.pattern) > 0)
)"""

BUILD_CATALOGUE_SQL = "WITH" + CATALOGUE_CTE + "\nSELECT * FROM catalogue"

_STAT_NOT_NULL = " AND ".join(f"{s} IS NOT NULL" for s in STATS)
_STAT_ANY_NULL = " OR ".join(f"{s} IS NULL" for s in STATS)
_EXCLUDED = "EXISTS (SELECT 1 FROM name_rules r WHERE r.kind = 'exclude' AND strpos({col}, r.pattern) > 0)"
_GENERATION = """CASE WHEN dex_no BETWEEN 1 AND 151 THEN 1
                WHEN dex_no BETWEEN 152 AND 251 THEN 2
                WHEN dex_no BETWEEN 252 AND 386 THEN 3
                WHEN dex_no BETWEEN 387 AND 493 THEN 4
                WHEN dex_no BETWEEN 494 AND 649 THEN 5
                WHEN dex_no BETWEEN 650 AND 721 THEN 6
                WHEN dex_no BETWEEN 722 AND 809 THEN 7
                WHEN dex_no BETWEEN 810 AND 905 THEN 8
                WHEN dex_no >= 906 THEN 9 END"""

VALIDATE_ENTRIES_SQL = f"""
SELECT *, CASE WHEN name IS NULL OR regexp_matches(name, '^[\\s\\x{{000B}}\\x{{00A0}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{1680}}\\x{{0085}}]*$') THEN 'null_name'
               WHEN {_STAT_ANY_NULL} THEN 'null_stat' END AS reason
FROM dex_entries"""

RANGE_BUCKET_SQL = f"SELECT DISTINCT dex_no, {_GENERATION} AS generation FROM dex_entries"

EXCLUDE_SUBSTRINGS_SQL = "SELECT * FROM dex_entries l WHERE name IS NULL OR NOT " + _EXCLUDED.format(col="l.name")

EXCLUDED_ROWS_SQL = """
SELECT l.dex_no, l.name, l.scraped_at,
       (SELECT r.pattern FROM name_rules r
        WHERE r.kind = 'exclude' AND strpos(l.name, r.pattern) > 0
        ORDER BY r.rank, r.rule_id LIMIT 1) AS pattern
FROM dex_entries l
WHERE l.name IS NOT NULL AND """ + _EXCLUDED.format(col="l.name")

SEMI_JOIN_KEYS_SQL = """
SELECT * FROM dex_entries WHERE dex_no IN (SELECT dex_no FROM evolved_list WHERE dex_no IS NOT NULL)"""

DISTINCT_KEYS_SQL = "SELECT DISTINCT dex_no FROM evolved_list WHERE dex_no IS NOT NULL"

STAGE_COUNTS_SQL = f"""
WITH good AS (SELECT DISTINCT dex_no, name FROM dex_entries WHERE name IS NOT NULL AND {_STAT_NOT_NULL}),
keys AS (SELECT DISTINCT dex_no FROM evolved_list WHERE dex_no IS NOT NULL),
kept AS (SELECT * FROM good WHERE dex_no IN (SELECT dex_no FROM keys)),
dropped AS (SELECT * FROM kept WHERE {_EXCLUDED.format(col="kept.name")})
SELECT 'listing_rows' AS stage, CAST(count(*) AS BIGINT) AS n FROM dex_entries
UNION ALL SELECT 'quarantined', CAST(count(*) AS BIGINT) FROM dex_entries WHERE name IS NULL OR {_STAT_ANY_NULL}
UNION ALL SELECT 'entities', CAST(count(*) AS BIGINT) FROM good
UNION ALL SELECT 'key_list_rows', CAST(count(*) AS BIGINT) FROM evolved_list
UNION ALL SELECT 'distinct_keys', CAST(count(*) AS BIGINT) FROM keys
UNION ALL SELECT 'after_key_filter', CAST(count(*) AS BIGINT) FROM kept
UNION ALL SELECT 'excluded', CAST(count(*) AS BIGINT) FROM dropped
UNION ALL SELECT 'final', CAST((SELECT count(*) FROM kept) - (SELECT count(*) FROM dropped) AS BIGINT)"""
