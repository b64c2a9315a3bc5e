"""Scaler, profile segments and reports against reference SQL."""

from __future__ import annotations

import pytest

from conftest_data import data_dir, duck_for
from frames import assert_same_rows, spark_rows
from kindred.plans import segments as S

CASES = [
    (S.scaler_fit, S.SCALER_FIT_SQL),
    (S.standardize, S.STANDARDIZE_SQL),
    (S.assign_clusters, S.ASSIGN_CLUSTERS_SQL),
    (S.cluster_sizes, S.CLUSTER_SIZES_SQL),
    (S.cluster_means, S.CLUSTER_MEANS_SQL),
    (S.segment_profiles, S.SEGMENT_PROFILES_SQL),
    (S.explode_tags, S.EXPLODE_TAGS_SQL),
    (S.tag_crosstab, S.TAG_CROSSTAB_SQL),
    (S.tag_shares, S.TAG_SHARES_SQL),
    (S.rank_tags, S.RANK_TAGS_SQL),
    (S.high_share_cells, S.HIGH_SHARE_CELLS_SQL),
    (S.cohort_crosstab, S.COHORT_CROSSTAB_SQL),
    (S.cohort_stack, S.COHORT_STACK_SQL),
    (S.segment_examples, S.SEGMENT_EXAMPLES_SQL),
    (S.percent_of_scale, S.PERCENT_OF_SCALE_SQL),
    (S.entity_summaries, S.ENTITY_SUMMARIES_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, query, sql):
    d = data_dir(which)
    got = spark_rows(query(spark, d))
    assert_same_rows(got, duck_for(d).execute(sql).df(), rel=1e-7, abs_tol=1e-7)


def test_standardized_columns_have_unit_spread(spark):
    d = data_dir("sf0.01")
    z = S.standardize(spark, d).toPandas()
    for c in [c for c in z.columns if c.startswith("z_")]:
        assert abs(z[c].mean()) < 1e-9
        assert abs(z[c].std(ddof=0) - 1) < 1e-9


def test_tag_shares_sum_to_100(spark):
    shares = S.tag_shares(spark, data_dir("odd")).toPandas()
    for _, grp in shares.groupby("cluster"):
        if grp["n"].sum() > 0:
            assert abs(grp["pct"].sum() - 100) < 1e-9


def test_labelled_csv_round_trip(spark):
    d = data_dir("odd")
    back = spark_rows(S.export_labelled_catalogue(spark, d))
    p = S.prepare(spark, d)
    expected = spark_rows(S.segmented(p).select(*S.LABELLED_COLUMNS))
    assert list(back.columns) == list(S.LABELLED_COLUMNS)
    assert_same_rows(back, expected)
