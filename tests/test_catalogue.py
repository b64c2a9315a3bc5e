"""The catalogue build and its stages against reference SQL and small invented cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest_data import data_dir, duck_for
from frames import assert_same_rows, spark_rows
from kindred.operators import catalog as cat
from kindred.plans import catalogue as C

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("which", SETS)
def test_catalogue_matches_sql(spark, which):
    d = data_dir(which)
    got = spark_rows(C.load_catalogue(spark, d))
    assert_same_rows(got, duck_for(d).execute(C.BUILD_CATALOGUE_SQL).df())


@pytest.mark.parametrize("which", SETS)
def test_stage_counts_law(spark, which):
    d = data_dir(which)
    counts = {r["stage"]: r["n"] for r in C.stage_counts(spark, d).collect()}
    assert counts["final"] == counts["after_key_filter"] - counts["excluded"]
    assert counts["final"] == C.load_catalogue(spark, d).count()
    assert counts["listing_rows"] == spark.read.parquet(f"{d}/dex_entries.parquet").count()


@pytest.mark.parametrize("which", SETS)
def test_exclusion_partitions_input(spark, which):
    d = data_dir(which)
    kept = C.exclude_substrings_query(spark, d).count()
    removed = C.excluded_rows_query(spark, d).count()
    assert kept + removed == spark.read.parquet(f"{d}/dex_entries.parquet").count()


def test_validation_partitions_input(spark):
    d = data_dir("odd")
    tagged = C.validate_entries(spark, d)
    total = spark.read.parquet(f"{d}/dex_entries.parquet").count()
    assert tagged.count() == total
    reasons = {r["reason"] for r in tagged.select("reason").distinct().collect()}
    assert reasons <= {None, "null_name", "null_stat"}


def test_range_bucket_small_case(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 151, 152, 905, 906, 5000, None)], "dex_no bigint")
    got = [r[0] for r in df.select(cat.generation(F.col("dex_no"))).collect()]
    assert got == [None, 1, 1, 2, 8, 9, 9, None]


def test_exclude_is_literal_and_keeps_null(spark):
    # Invented names: a trailing-space pattern and a dot that must not act as a wildcard.
    df = spark.createDataFrame(
        [(n,) for n in ("Max Gear", "Maxim", "max gear", "a.b", "axb", None)], "name string"
    )
    kept = [r[0] for r in cat.exclude_substrings(df, "name", ["Max ", "a.b"]).collect()]
    assert sorted(kept, key=lambda x: (x is None, x)) == ["Maxim", "axb", "max gear", None]
    assert cat.exclude_substrings(df, "name", []).count() == 6


def test_many_patterns(spark):
    patterns = [f"Gear {k}!" for k in range(100_000)] + ["Rod", "Rod Long", "+.", "é\n"]
    df = spark.createDataFrame([(n,) for n in ("a Gear 99999! b", "Gear 99999", "Rod Long", "x+.", "xx.", "é\n", None)], "name string")
    got = {r["name"]: r["pattern"] for r in cat.excluded_rows(df, "name", patterns).collect()}
    assert got == {"a Gear 99999! b": "Gear 99999!", "Rod Long": "Rod", "x+.": "+.", "é\n": "é\n"}
    assert cat.exclude_substrings(df, "name", patterns).count() == 3


@pytest.mark.parametrize("which", SETS)
def test_build_counts_its_stages_while_writing(spark, which, tmp_path):
    d = data_dir(which)
    built = C.build_catalogue(spark, d, str(tmp_path))
    assert_same_rows(spark_rows(built), spark_rows(C.load_catalogue(spark, d)))
    assert_same_rows(spark_rows(spark.read.parquet(f"{tmp_path}/stage_counts")), spark_rows(C.stage_counts(spark, d)))
    gone = spark.read.parquet(f"{tmp_path}/excluded").join(built, ["dex_no", "name"], "left_anti")
    assert gone.count() == spark.read.parquet(f"{tmp_path}/entities").where("pattern IS NOT NULL").count()


def test_semi_join_never_multiplies(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "dex_no bigint, name string")
    right = spark.createDataFrame([(1,), (1,), (3,), (None,)], "dex_no bigint")
    got = sorted(r["name"] for r in cat.semi_join_keys(left, right, "dex_no").collect())
    assert got == ["a", "b"]


def test_latest_per_key_takes_newest(spark):
    df = spark.createDataFrame(
        [(1, "a", 10, "2026-01-01 00:00:00"), (1, "a", 20, "2026-02-01 00:00:00"),
         (1, "a", 10, "2026-01-01 00:00:00")],
        "dex_no bigint, name string, hp int, ts string",
    ).withColumn("ts", F.to_timestamp_ntz("ts"))
    rows = cat.latest_per_key(df, ["dex_no", "name"], "ts").collect()
    assert len(rows) == 1 and rows[0]["hp"] == 20


SQL_CASES = [
    (C.write_validated, C.VALIDATE_ENTRIES_SQL),
    (C.range_bucket_query, C.RANGE_BUCKET_SQL),
    (C.exclude_substrings_query, C.EXCLUDE_SUBSTRINGS_SQL),
    (C.excluded_rows_query, C.EXCLUDED_ROWS_SQL),
    (C.semi_join_keys_query, C.SEMI_JOIN_KEYS_SQL),
    (C.distinct_keys_query, C.DISTINCT_KEYS_SQL),
    (C.stage_counts, C.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("which", SETS)
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_stage_queries_match_sql(spark, which, query, sql):
    d = data_dir(which)
    got = spark_rows(query(spark, d))
    assert_same_rows(got, duck_for(d).execute(sql).df())
