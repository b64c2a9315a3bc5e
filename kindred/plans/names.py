"""Name jobs: display labels, slugs, variant slugs and the explorer's pick list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions import names as nm
from kindred.operators.ordering import dense_positions
from kindred.plans.catalogue import CATALOGUE_CTE, load_catalogue
from kindred.sources.rules import load_name_rules
from kindred.sources.tables import read_table


def _distinct_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        read_table(spark, source_dir, "dex_entries")
        .select("name")
        .where(F.col("name").isNotNull())
        .distinct()
    )


def display_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct listing name in the explorer's form and the downloader's form."""
    rules = load_name_rules(spark, source_dir)
    return nm.with_display_forms(
        _distinct_names(spark, source_dir), "name", [p for p, _ in rules.prefixes]
    ).select("name", "app_form", "download_form")


def slugify(spark: SparkSession, source_dir: str) -> DataFrame:
    return _distinct_names(spark, source_dir).select("name", nm.slugify(F.col("name")).alias("slug"))


def variant_slugs(spark: SparkSession, source_dir: str) -> DataFrame:
    rules = load_name_rules(spark, source_dir)
    return nm.with_variant_slug(_distinct_names(spark, source_dir), "name", rules).select("name", "slug")


def name_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per display label: the greatest raw name with it, numbered in raw-name order."""
    rules = load_name_rules(spark, source_dir)
    names = load_catalogue(spark, source_dir).select("name").distinct()
    labels = (
        nm.with_display_forms(names, "name", [p for p, _ in rules.prefixes], app_out="display_name")
        .groupBy("display_name")
        .agg(F.max("name").alias("name"))
    )
    return dense_positions(labels, ["name"]).select("display_name", "name", "position")


# Reference SQL (DuckDB dialect) over tables registered as views under their
# own names; tests compare the Spark plans above with these.
SQL_WHITE_SPACE = "[\\s\\x{000B}\\x{00A0}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{1680}\\x{0085}]"


def trim_sql(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '^{SQL_WHITE_SPACE}+', ''), '{SQL_WHITE_SPACE}+$', '')"


def _slug_sql(x: str) -> str:
    s = f"replace(replace(lower({x}), '♀', '-f'), '♂', '-m')"
    s = f"replace(regexp_replace({s}, '[''.:%]', '', 'g'), 'é', 'e')"
    s = f"regexp_replace({s}, '[^a-z0-9]+', '-', 'g')"
    return f"regexp_replace({s}, '^-|-$', '', 'g')"


SLUGIFY_SQL = "SELECT name, " + _slug_sql("name") + " AS slug FROM (SELECT DISTINCT name FROM dex_entries WHERE name IS NOT NULL)"

def _display_forms_sql(names_sql: str) -> str:
    """SELECT name, app_form, download_form over the distinct names of ``names_sql``."""
    sql = """
WITH names AS (""" + names_sql + """),
parts AS (
    SELECT name, strpos(name, '  ') AS pos,
           """ + trim_sql("substr(name, 1, strpos(name, '  ') - 1)") + """ AS base,
           """ + trim_sql("substr(name, strpos(name, '  ') + 2)") + """ AS variant
    FROM names
),
forms AS (
    SELECT name, pos, base, variant,
           CASE WHEN pos = 0 THEN name
                WHEN base = '' OR variant = '' THEN """ + trim_sql("name") + """
                ELSE base || ' (' || variant || ')' END AS download_form,
           regexp_extract(variant, '^([^@WS@]+)', 1) AS first_word
    FROM parts
)
SELECT name,
       CASE WHEN pos = 0 THEN name
            WHEN base = '' OR variant = '' THEN download_form
            WHEN first_word IN (SELECT pattern FROM name_rules WHERE kind = 'prefix') THEN variant
            ELSE download_form END AS app_form,
       download_form
FROM forms"""
    return sql.replace("@WS@", SQL_WHITE_SPACE[1:-1])


DISPLAY_NAMES_SQL = _display_forms_sql("SELECT DISTINCT name FROM dex_entries WHERE name IS NOT NULL")

NAME_INDEX_SQL = """
SELECT app_form AS display_name, max(name) AS name,
       CAST(row_number() OVER (ORDER BY max(name)) AS INTEGER) AS position
FROM (""" + _display_forms_sql(
    "WITH" + CATALOGUE_CTE + " SELECT DISTINCT name FROM catalogue"
) + """)
GROUP BY app_form"""


def variant_slugs_sql(names_sql: str) -> str:
    """SELECT name, slug (the variant slug) over the distinct names of ``names_sql``."""
    ws = SQL_WHITE_SPACE[1:-1]
    sql = """
WITH names AS (""" + names_sql + """),
parts AS (
    SELECT name, strpos(name, '  ') AS pos,
           """ + trim_sql("substr(name, 1, strpos(name, '  ') - 1)") + """ AS base,
           """ + trim_sql("substr(name, strpos(name, '  ') + 2)") + """ AS variant
    FROM names
),
steps AS (
    SELECT p.*,
           (SELECT value FROM name_rules r WHERE r.kind = 'override' AND r.value IS NOT NULL AND r.pattern = p.name
            ORDER BY r.rank, r.rule_id LIMIT 1) AS override,
           regexp_extract_all(p.variant, '[^@WS@]+') AS vwords,
           regexp_extract(p.base, '^([^@WS@]+)', 1) AS base_first,
           (SELECT r.pattern FROM name_rules r WHERE r.kind = 'suffix' AND ends_with(p.variant, r.pattern)
            ORDER BY r.rank, r.rule_id LIMIT 1) AS sfx
    FROM parts p
),
prefixed AS (
    SELECT s.*, (SELECT count(*) FROM name_rules r WHERE r.kind = 'prefix' AND r.value IS NOT NULL AND r.pattern = s.vwords[1]) > 0 AS is_prefix,
           (SELECT r.value FROM name_rules r WHERE r.kind = 'prefix' AND r.value IS NOT NULL AND r.pattern = s.vwords[1]
            ORDER BY r.rank, r.rule_id LIMIT 1) AS tag,
           CASE WHEN s.sfx IS NULL THEN s.variant
                ELSE """ + trim_sql("substr(s.variant, 1, length(s.variant) - length(s.sfx))") + """ END AS v1
    FROM steps s
),
final AS (
    SELECT *, CASE WHEN starts_with(v1, base_first || ' ') THEN """ + trim_sql("substr(v1, length(base_first) + 1)") + """
                   WHEN v1 = base_first THEN '' ELSE v1 END AS v2
    FROM prefixed
)
SELECT name,
       CASE WHEN override IS NOT NULL THEN override
            WHEN pos = 0 THEN """ + _slug_sql("name") + """
            WHEN base = '' OR variant = '' THEN """ + _slug_sql("name") + """
            WHEN is_prefix THEN """ + _slug_sql("array_to_string(vwords[2:], ' ')") + """ || '-' || tag
            WHEN """ + _slug_sql("v2") + """ = '' THEN """ + _slug_sql("base") + """
            ELSE """ + _slug_sql("base") + """ || '-' || """ + _slug_sql("v2") + """ END AS slug
FROM final"""
    return sql.replace("@WS@", ws)


VARIANT_SLUGS_SQL = variant_slugs_sql("SELECT DISTINCT name FROM dex_entries WHERE name IS NOT NULL")
