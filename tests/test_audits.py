"""Key-list audit, failed searches, segment history and the explorer's table."""

from __future__ import annotations

import os

import pytest

from conftest_data import data_dir, duck_for
from frames import assert_same_rows, spark_rows
from kindred.plans import assets, audits, history, projection, publish, segments

CASES = [
    (audits.audit_key_list, audits.AUDIT_KEY_LIST_SQL),
    (audits.failed_searches, audits.FAILED_SEARCHES_SQL),
    (audits.duplicate_entities, audits.DUPLICATE_ENTITIES_SQL),
    (history.segment_history, history.SEGMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, which, query, sql):
    d = data_dir(which)
    assert_same_rows(spark_rows(query(spark, d)), duck_for(d).execute(sql).df())


def test_last_version_has_the_present_segment(spark):
    d = data_dir("odd")
    rows = history.segment_history(spark, d).where("valid_to IS NULL").select("dex_no", "name", "cluster")
    assert_same_rows(spark_rows(rows), spark_rows(segments.assign_clusters(spark, d).select("dex_no", "name", "cluster")))


def test_explorer_table_joins_what_the_single_jobs_give(spark, tmp_path):
    d = data_dir("sf0.01")
    got = publish.explorer_catalogue(spark, d, str(tmp_path))
    for job in (segments.assign_clusters, projection.pca_project):
        expected = job(spark, d).drop("sq_distance")
        assert_same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))
    stored = {}
    for r in spark.read.parquet(f"{d}/stored_images.parquet").orderBy("stored_at", "file_id").collect():
        stored["/images/" + (r["path"] or "").replace("\\", "/").split("/")[-1]] = r["content"]
    paths = {r["name"]: r["path"] for r in assets.attach_assets(spark, d).collect()}
    rows = got.collect()
    assert any(r["image"] for r in rows)
    for r in rows:
        assert (r["image"] is None) == (stored.get(paths[r["name"]]) is None)


def test_explorer_table_before_the_first_image_run(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    for name in ("dex_entries", "evolved_list", "name_rules", "archetypes"):
        os.symlink(f"{data_dir('odd')}/{name}.parquet", source / f"{name}.parquet")
    got = publish.explorer_catalogue(spark, str(source), str(tmp_path))
    assert got.count() == segments.assign_clusters(spark, str(source)).count()
    assert got.where("image IS NOT NULL").count() == 0
