"""Streaming jobs: split inputs, restarts and replays give the batch answers."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from conftest_data import data_dir
from frames import assert_same_rows, spark_rows
from kindred.operators import catalog as cat
from kindred.streaming import jobs as SJ

TABLES = ("dex_entries", "evolved_list", "name_rules", "archetypes", "search_log", "score_requests")


def _split_source(src: str, table: str, parts: int, first: int) -> tuple[str, list[str]]:
    """A private copy of ``src`` where ``table`` is a folder of ``parts`` files, ``first`` of them present.

    Files are written newest rows first, so later files bring older (late) rows.
    """
    root = tempfile.mkdtemp(prefix="kindred-stream-src-")
    for t in TABLES:
        if t != table:
            shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    n = data.num_rows
    folder = os.path.join(root, f"{table}.parquet")
    os.makedirs(folder)
    pending = []
    for i in range(parts):
        lo, hi = n - (i + 1) * n // parts, n - i * n // parts
        chunk = data.slice(lo, hi - lo)
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        if i < first:
            pq.write_table(chunk, name)
        else:
            pending.append((chunk, name))
    return root, pending


def _add(pending):
    for chunk, name in pending:
        pq.write_table(chunk, name)


def test_upsert_survives_restart_and_late_rows(spark):
    src = data_dir("odd")
    root, pending = _split_source(src, "dex_entries", 4, 2)
    out = "file://" + tempfile.mkdtemp(prefix="kindred-upsert-")  # a URI, as on a cluster
    SJ.upsert_catalogue(spark, root, out_dir=out, max_files_per_trigger=1)
    _add(pending)
    got = spark_rows(SJ.upsert_catalogue(spark, root, out_dir=out, max_files_per_trigger=1))
    SJ.upsert_catalogue(spark, root, out_dir=out, max_files_per_trigger=1)
    again = spark_rows(SJ.catalogue_table(spark, out))
    listing = spark.read.parquet(os.path.join(src, "dex_entries.parquet")).where("name is not null")
    expected = spark_rows(cat.latest_per_key(listing, ["dex_no", "name"], "scraped_at"))
    assert_same_rows(got, expected)
    assert_same_rows(again, expected)


def test_stream_image_sync_matches_batch(spark):
    from kindred.plans import assets as A
    from kindred.streaming.image_sync import stream_image_sync

    src = data_dir("sf0.01")
    root, pending = _split_source(src, "image_responses", 3, 1)
    for t in ("stored_images",):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    out = "file://" + tempfile.mkdtemp(prefix="kindred-imgsync-")
    stream_image_sync(spark, root, out_dir=out, max_files_per_trigger=1)
    _add(pending)
    got = spark_rows(stream_image_sync(spark, root, out_dir=out, max_files_per_trigger=1))
    expected = spark_rows(A.entity_image_manifest(spark, src).select(*A.MANIFEST_COLUMNS))
    assert_same_rows(got, expected)
    store = spark.read.parquet(os.path.join(out, "store"))
    assert store.count() == store.select("slug").distinct().count()
    stored = {r["slug"] for r in store.select("slug").collect()}
    assert set(got.loc[got["status"] == "ok", "slug"]) <= stored


def test_small_files_share_a_batch(spark):
    root, _ = _split_source(data_dir("odd"), "dex_entries", 4, 4)
    out = tempfile.mkdtemp(prefix="kindred-batches-")
    assert SJ.upsert_catalogue(spark, root, out_dir=out).count() > 0
    assert [f for f in os.listdir(os.path.join(out, "changes")) if f.startswith("batch_id=")] == ["batch_id=0"]
