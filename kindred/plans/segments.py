"""Catalogue segments from fixed profiles, and the reports built on them.

Each entity is z-scored by the catalogue's population mean and deviation and
assigned to the nearest named profile (standardised the same way). The
catalogue is checkpointed once per job: the scaler needs one pass over it and
the report another, and the checkpoint keeps the second pass from re-running
the dedupe and key join.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import STATS
from kindred.operators import features as fe
from kindred.operators import reports as rp
from kindred.plans.catalogue import CATALOGUE_CTE, ENTITY_KEY, load_catalogue
from kindred.sources.rules import Profiles, load_profiles
from kindred.sources.workspace import run_dir, shared_dir

# Fixed display scales of the explorer's bars: a stat out of 200, the total out of 700.
STAT_SCALE = 200.0
TOTAL_SCALE = 700.0
# Profile charts show a segment's mean stat as a share of 160.
PROFILE_SCALE = 160.0
# Seed of the reproducible example and split order.
ORDER_SEED = 42


@dataclass
class Prepared:
    """The catalogue (checkpointed), its fitted scaler and, optionally, the profiles."""

    catalogue: DataFrame
    scaler: fe.Scaler
    profiles: Profiles | None


def prepare(spark: SparkSession, source_dir: str, with_profiles: bool = True) -> Prepared:
    shared_dir(spark)
    catalogue = load_catalogue(spark, source_dir).checkpoint(eager=True)
    scaler = fe.fit_scaler(catalogue, STATS)
    profiles = load_profiles(spark, source_dir) if with_profiles else None
    return Prepared(catalogue, scaler, profiles)


def segmented(p: Prepared) -> DataFrame:
    """Catalogue rows with ``cluster``, ``archetype`` and ``sq_distance``."""
    return fe.assign_to_profiles(p.catalogue, p.scaler, p.profiles)


def scaler_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population mean, deviation and scale of each stat over the catalogue."""
    p = prepare(spark, source_dir, with_profiles=False)
    return p.scaler.frame(spark)


def standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    p = prepare(spark, source_dir, with_profiles=False)
    return fe.standardize(p.catalogue, p.scaler).select(*ENTITY_KEY, *[f"z_{f}" for f in STATS])


def assign_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest fixed profile of every entity, with the squared z-distance to it."""
    p = prepare(spark, source_dir)
    return segmented(p).select(*ENTITY_KEY, "cluster", "archetype", "sq_distance")


def cluster_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    p = prepare(spark, source_dir)
    return (
        rp.sizes(segmented(p), "cluster", p.profiles.frame(spark))
        .select("cluster", "archetype", "n")
        .orderBy("cluster")
    )


def cluster_means(spark: SparkSession, source_dir: str) -> DataFrame:
    p = prepare(spark, source_dir)
    return rp.means(segmented(p), "cluster", STATS).select(
        "cluster", "n", *[f"mean_{f}" for f in STATS]
    )


def _profiles_table(p: Prepared) -> DataFrame:
    wide = rp.means(segmented(p), "cluster", STATS)
    long = rp.unpivot_features(wide, ["cluster", "n"], STATS, "mean_", "mean")
    return long.select(
        "cluster",
        "feature",
        "position",
        p.profiles.name_of(F.col("cluster")).alias("archetype"),
        "n",
        "mean",
        (F.col("mean") / F.lit(PROFILE_SCALE)).alias("share"),
    )


def segment_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment and stat: size, mean raw value and mean / 160 (uncapped)."""
    return _profiles_table(prepare(spark, source_dir))


def explode_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    catalogue = load_catalogue(spark, source_dir)
    return rp.explode_tags(catalogue, ENTITY_KEY, "types")


def _tag_crosstab(p: Prepared) -> DataFrame:
    tags = rp.explode_tags(segmented(p), ["cluster"], "types")
    return rp.zero_filled_crosstab(tags, "tag", "cluster", p.profiles.clusters)


def tag_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tag_crosstab(prepare(spark, source_dir)).select("tag", "cluster", "n")


def _tag_shares(p: Prepared) -> DataFrame:
    return rp.shares(_tag_crosstab(p), "tag", "cluster").select("tag", "cluster", "n", "pct")


def tag_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tag's share of its segment's tag occurrences (a two-tag entity counts twice)."""
    return _tag_shares(prepare(spark, source_dir))


def rank_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    p = prepare(spark, source_dir)
    return rp.rank_by_total(_tag_shares(p), "tag").select("tag", "total_pct", "position")


def high_share_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    p = prepare(spark, source_dir)
    shares_table = _tag_shares(p).checkpoint(eager=True)
    return rp.high_cells(shares_table, 0.55).select("tag", "cluster", "pct")


def _cohort_members(p: Prepared) -> DataFrame:
    return segmented(p).where(F.col("generation").isNotNull())


def cohort_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    p = prepare(spark, source_dir)
    return rp.zero_filled_crosstab(_cohort_members(p), "generation", "cluster", p.profiles.clusters)


def cohort_stack(spark: SparkSession, source_dir: str) -> DataFrame:
    p = prepare(spark, source_dir)
    return rp.stacked_offsets(_cohort_members(p), "generation", "cluster", p.profiles.clusters)


def _examples(p: Prepared) -> DataFrame:
    members = segmented(p).withColumn("_h", rp.md5_order_key(ORDER_SEED, ENTITY_KEY))
    ex = rp.examples(members, "cluster", "name", [F.col("_h"), F.col("dex_no")], n=5)
    return ex.select("cluster", p.profiles.name_of(F.col("cluster")).alias("archetype"), "examples")


def segment_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five member names per segment, smallest seeded MD5 first."""
    return _examples(prepare(spark, source_dir))


def _summary(df: DataFrame) -> F.Column:
    def num(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("-"))

    types = F.when(F.col("types").isNull(), F.lit("-")).otherwise(
        F.array_join(rp.tag_array(F.col("types")), " ")
    )
    return F.concat(
        F.col("name"), F.lit(" | #"), F.col("dex_no").cast("string"),
        F.lit(" | "), types,
        F.lit(" | "), F.col("archetype"),
        F.lit(" | HP "), num("hp"), F.lit(" / Atk "), num("attack"),
        F.lit(" / Def "), num("defense"), F.lit(" / SpA "), num("sp_atk"),
        F.lit(" / SpD "), num("sp_def"), F.lit(" / Spe "), num("speed"),
        F.lit(" | Total "), num("total"),
    )


def entity_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line of text per entity: name, number, tags, segment, stats and total."""
    p = prepare(spark, source_dir)
    seg = segmented(p)
    return seg.select(*ENTITY_KEY, _summary(seg).alias("summary"))


def percent_of_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stats as capped percentages of 200 and the total of 700, as the bars show them."""
    catalogue = load_catalogue(spark, source_dir)
    return catalogue.select(
        *ENTITY_KEY,
        *[fe.percent_of_scale(F.col(f), STAT_SCALE).alias(f"{f}_pct") for f in STATS],
        fe.percent_of_scale(F.col("total"), TOTAL_SCALE).alias("total_pct"),
    )


LABELLED_COLUMNS = ("dex_no", "name", "types", "generation", *STATS, "total", "cluster", "archetype")
LABELLED_SCHEMA = (
    "dex_no bigint, name string, types string, generation int, hp int, attack int, "
    "defense int, sp_atk int, sp_def int, speed int, total int, cluster int, archetype string"
)
# Written CSV: quoted fields keep commas, quotes and padding; an empty string is
# written as "" and a null as nothing. Reading with a null marker that never
# occurs in text keeps the two apart; multiLine keeps embedded line breaks.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\u0000",
    "multiLine": True,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def export_labelled_catalogue(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled catalogue as one headed CSV folder and return it as read back."""
    out_dir = out_dir or run_dir(spark, "labelled-export")
    p = prepare(spark, source_dir)
    path = os.path.join(out_dir, "labelled_catalogue.csv")
    write_csv(segmented(p).select(*LABELLED_COLUMNS), path)
    return read_csv(spark, path, LABELLED_SCHEMA)


def segment_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full segment report in one long table of (section, cluster, archetype, item, value, text).

    Sections: size, mean (per stat), profile share, tag_pct, tag_rank,
    high_share, generation (count and stack offset) and examples. Each section
    is also written as its own Parquet table under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "segment-report")
    p = prepare(spark, source_dir)
    name = p.profiles.name_of

    sizes = rp.sizes(segmented(p), "cluster", p.profiles.frame(spark))
    profiles = _profiles_table(p)
    shares_table = _tag_shares(p).checkpoint(eager=True)
    ranked = rp.rank_by_total(shares_table, "tag")
    high = rp.high_cells(shares_table, 0.55)
    stack = rp.stacked_offsets(_cohort_members(p), "generation", "cluster", p.profiles.clusters)
    ex = _examples(p)

    tables = {"sizes": sizes, "profiles": profiles, "tag_shares": shares_table,
              "tag_rank": ranked, "high_share": high, "cohort_stack": stack, "examples": ex}
    for key, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(out_dir, key))

    def cols(section, cluster, item, value, text):
        return [F.lit(section).alias("section"), cluster.cast("int").alias("cluster"),
                name(cluster).alias("archetype"), item.cast("string").alias("item"),
                value.cast("double").alias("value"), text.cast("string").alias("text")]

    null = F.lit(None)
    parts = [
        sizes.select(*cols("size", F.col("cluster"), null, F.col("n"), null)),
        profiles.select(*cols("mean", F.col("cluster"), F.col("feature"), F.col("mean"), null)),
        profiles.select(*cols("profile_share", F.col("cluster"), F.col("feature"), F.col("share"), null)),
        shares_table.select(*cols("tag_pct", F.col("cluster"), F.col("tag"), F.col("pct"), null)),
        ranked.select(*cols("tag_rank", null, F.col("tag"), F.col("position"), F.col("total_pct"))),
        high.select(*cols("high_share", F.col("cluster"), F.col("tag"), F.col("pct"), null)),
        stack.select(*cols("generation_count", F.col("cluster"), F.col("generation"), F.col("n"), null)),
        stack.select(*cols("generation_offset", F.col("cluster"), F.col("generation"), F.col("offset"), null)),
        ex.select(*cols("examples", F.col("cluster"), null, null, F.col("examples"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB dialect) over tables registered as views under their
# own names; tests compare the Spark plans above with these.

# A tag in RE2 syntax: a run of characters outside Unicode white space.
SQL_TAG_PATTERN = "[^\\s\\x{000B}\\x{00A0}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{1680}\\x{0085}]+"
def _sq_terms(left: str, right: str) -> str:
    return " + ".join(
        f"(({left}.{f} - {right}.{f}) / scaler.s_{f}) * (({left}.{f} - {right}.{f}) / scaler.s_{f})"
        for f in STATS
    )


SCALER_CTE = """
scaler AS (
    SELECT {}
    FROM catalogue
)""".format(
    ", ".join(
        f"avg({f}) AS m_{f}, stddev_pop({f}) AS sd_{f}, "
        f"CASE WHEN stddev_pop({f}) = 0 THEN 1 ELSE stddev_pop({f}) END AS s_{f}"
        for f in STATS
    )
)

SEGMENTED_CTE = """
segmented AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT c.*, a.cluster, a.archetype, {} AS sq_distance,
               row_number() OVER (PARTITION BY c.dex_no, c.name
                                  ORDER BY {}, a.cluster) AS rn
        FROM catalogue c CROSS JOIN archetypes a CROSS JOIN scaler
    ) WHERE rn = 1
)""".format(_sq_terms("c", "a"), _sq_terms("c", "a"))

SEGMENT_PREFIX = "WITH" + CATALOGUE_CTE + "," + SCALER_CTE + "," + SEGMENTED_CTE

SCALER_FIT_SQL = "WITH" + CATALOGUE_CTE + "," + SCALER_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i + 1} AS position, m_{f} AS mean, sd_{f} AS sd, s_{f} AS scale FROM scaler"
    for i, f in enumerate(STATS)
)

STANDARDIZE_SQL = "WITH" + CATALOGUE_CTE + "," + SCALER_CTE + "\nSELECT dex_no, name, " + ", ".join(
    f"(c.{f} - scaler.m_{f}) / scaler.s_{f} AS z_{f}" for f in STATS
) + " FROM catalogue c CROSS JOIN scaler"

ASSIGN_CLUSTERS_SQL = SEGMENT_PREFIX + "\nSELECT dex_no, name, cluster, archetype, sq_distance FROM segmented"

CLUSTER_SIZES_SQL = SEGMENT_PREFIX + """
SELECT a.cluster, a.archetype, CAST(count(s.dex_no) AS BIGINT) AS n
FROM archetypes a LEFT JOIN segmented s ON s.cluster = a.cluster
GROUP BY a.cluster, a.archetype"""

CLUSTER_MEANS_SQL = SEGMENT_PREFIX + "\nSELECT cluster, CAST(count(*) AS BIGINT) AS n, " + ", ".join(
    f"avg({f}) AS mean_{f}" for f in STATS
) + " FROM segmented GROUP BY cluster"

SEGMENT_PROFILES_SQL = SEGMENT_PREFIX + "\n" + " UNION ALL ".join(
    f"SELECT cluster, '{f}' AS feature, {i + 1} AS position, archetype, CAST(count(*) AS BIGINT) AS n, "
    f"avg({f}) AS mean, avg({f}) / 160.0 AS share FROM segmented GROUP BY cluster, archetype"
    for i, f in enumerate(STATS)
)

EXPLODE_TAGS_SQL = "WITH" + CATALOGUE_CTE + """
SELECT dex_no, name, CAST(generate_subscripts(tags, 1) AS INTEGER) AS position, unnest(tags) AS tag
FROM (SELECT dex_no, name, regexp_extract_all(types, '@TAG@') AS tags
      FROM catalogue WHERE types IS NOT NULL)""".replace("@TAG@", SQL_TAG_PATTERN)

_TAGS_CTE = """,
tags AS (
    SELECT s.cluster, unnest(regexp_extract_all(s.types, '@TAG@')) AS tag
    FROM segmented s WHERE s.types IS NOT NULL
),
crosstab AS (
    SELECT t.tag, a.cluster, CAST(count(x.tag) AS BIGINT) AS n
    FROM (SELECT DISTINCT tag FROM tags) t CROSS JOIN archetypes a
    LEFT JOIN tags x ON x.tag = t.tag AND x.cluster = a.cluster
    GROUP BY t.tag, a.cluster
),
shares AS (
    SELECT tag, cluster, n,
           CASE WHEN sum(n) OVER (PARTITION BY cluster) > 0
                THEN n * 100.0 / sum(n) OVER (PARTITION BY cluster) ELSE 0.0 END AS pct
    FROM crosstab
)""".replace("@TAG@", SQL_TAG_PATTERN)

TAG_CROSSTAB_SQL = SEGMENT_PREFIX + _TAGS_CTE + "\nSELECT tag, cluster, n FROM crosstab"
TAG_SHARES_SQL = SEGMENT_PREFIX + _TAGS_CTE + "\nSELECT tag, cluster, n, pct FROM shares"
RANK_TAGS_SQL = SEGMENT_PREFIX + _TAGS_CTE + """
SELECT tag, total_pct, CAST(row_number() OVER (ORDER BY total_pct DESC, tag) AS INTEGER) AS position
FROM (SELECT tag, sum(pct) AS total_pct FROM shares GROUP BY tag)"""
HIGH_SHARE_CELLS_SQL = SEGMENT_PREFIX + _TAGS_CTE + """
SELECT tag, cluster, pct FROM shares WHERE pct > 0.55 * (SELECT max(pct) FROM shares)"""

_COHORT_CTE = """,
cohorts AS (
    SELECT g.generation, a.cluster, CAST(count(s.dex_no) AS BIGINT) AS n
    FROM (SELECT DISTINCT generation FROM segmented WHERE generation IS NOT NULL) g
    CROSS JOIN archetypes a
    LEFT JOIN segmented s ON s.generation = g.generation AND s.cluster = a.cluster
    GROUP BY g.generation, a.cluster
)"""
COHORT_CROSSTAB_SQL = SEGMENT_PREFIX + _COHORT_CTE + "\nSELECT generation, cluster, n FROM cohorts"
COHORT_STACK_SQL = SEGMENT_PREFIX + _COHORT_CTE + """
SELECT generation, cluster, n,
       CAST(coalesce(sum(n) OVER (PARTITION BY generation ORDER BY cluster
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset
FROM cohorts"""

SEGMENT_EXAMPLES_SQL = SEGMENT_PREFIX + """
SELECT cluster, archetype, string_agg(name, ', ' ORDER BY h, dex_no) AS examples
FROM (SELECT cluster, archetype, name, dex_no, h,
             row_number() OVER (PARTITION BY cluster ORDER BY h, dex_no) AS rn
      FROM (SELECT *, md5('42:' || CAST(dex_no AS VARCHAR) || ':' || name) AS h FROM segmented))
WHERE rn <= 5
GROUP BY cluster, archetype"""

PERCENT_OF_SCALE_SQL = "WITH" + CATALOGUE_CTE + "\nSELECT dex_no, name, " + ", ".join(
    f"CASE WHEN {f} IS NOT NULL THEN least({f} / 200.0 * 100, 100.0) END AS {f}_pct" for f in STATS
) + ", CASE WHEN total IS NOT NULL THEN least(total / 700.0 * 100, 100.0) END AS total_pct FROM catalogue"

ENTITY_SUMMARIES_SQL = SEGMENT_PREFIX + """
SELECT dex_no, name,
       name || ' | #' || CAST(dex_no AS VARCHAR) || ' | '
       || CASE WHEN types IS NULL THEN '-' ELSE array_to_string(regexp_extract_all(types, '@TAG@'), ' ') END
       || ' | ' || archetype
       || ' | HP ' || CAST(hp AS VARCHAR) || ' / Atk ' || CAST(attack AS VARCHAR)
       || ' / Def ' || CAST(defense AS VARCHAR) || ' / SpA ' || CAST(sp_atk AS VARCHAR)
       || ' / SpD ' || CAST(sp_def AS VARCHAR) || ' / Spe ' || CAST(speed AS VARCHAR)
       || ' | Total ' || coalesce(CAST(total AS VARCHAR), '-') AS summary
FROM segmented""".replace("@TAG@", SQL_TAG_PATTERN)
