"""Optional tables, image folders, column renames and previews."""

from __future__ import annotations

import os
import tempfile
from kindred.operators.catalog import preview_rows, rename_columns
from kindred.sources.files import asset_scan, asset_sink, optional_scan


def test_optional_scan_missing_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="kindred-optional-")
    df = optional_scan(spark, os.path.join(folder, "absent"), "csv_name string, path string")
    assert df.count() == 0 and df.columns == ["csv_name", "path"]
    spark.createDataFrame([("a", "p")], "csv_name string, path string").write.parquet(os.path.join(folder, "there"))
    assert optional_scan(spark, os.path.join(folder, "there"), "csv_name string, path string").count() == 1


def test_asset_scan_reads_files(spark):
    folder = tempfile.mkdtemp(prefix="kindred-assets-")
    # Invented bytes standing in for images.
    for slug, data in (("rod-long", b"\x89PNG-a"), ("cafe", b"\x89PNG-bb")):
        with open(os.path.join(folder, f"{slug}.png"), "wb") as fh:
            fh.write(data)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an image")
    rows = {r["slug"]: bytes(r["content"]) for r in asset_scan(spark, folder).collect()}
    assert rows == {"rod-long": b"\x89PNG-a", "cafe": b"\x89PNG-bb"}


def test_any_slug_finds_its_file_again(spark, tmp_path):
    # Invented slugs that no file could have as they are.
    slugs = ["", ".", "..", "_hidden", "a/b", "a b+c%d", "~tilde~", "long-" * 150, "é" * 90, "x" * 200, "x" * 201, "*.png", "plain"]
    images = spark.createDataFrame([(s, s.encode()) for s in slugs] + [(None, b"x"), ("no-bytes", None)], "slug string, content binary")
    assert asset_sink(images, str(tmp_path / "images")) == len(slugs) + 1
    got = {r["slug"]: bytes(r["content"]) for r in asset_scan(spark, str(tmp_path / "images")).collect()}
    assert got == {s: s.encode() for s in slugs} | {"no-bytes": b""}


def test_rename_and_preview(spark):
    df = spark.createDataFrame([(3, 1, 2)], ["#", "Sp. Atk", "HP"])
    out = rename_columns(df, {"Sp. Atk": "sp_atk", "Missing": "x"}, positions={0: "dex_no", 9: "y"})
    assert out.columns == ["dex_no", "sp_atk", "HP"]
    many = spark.range(20).withColumnRenamed("id", "k")
    assert [r["k"] for r in preview_rows(many, ["k"], 3).collect()] == [0, 1, 2]


def test_images_are_spread_over_folders(spark, tmp_path):
    images = spark.range(60).selectExpr("concat('slug-', id) AS slug", "encode(cast(id AS string), 'UTF-8') AS content")
    assert asset_sink(images, str(tmp_path / "images")) == 60
    assert len(os.listdir(tmp_path / "images")) > 20
    assert {r["slug"] for r in asset_scan(spark, str(tmp_path / "images")).select("slug").collect()} == {f"slug-{k}" for k in range(60)}
