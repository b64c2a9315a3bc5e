"""Image jobs against a plain-pandas oracle, plus the rerun and round-trip laws."""

from __future__ import annotations

import base64
import shutil
import tempfile

import pandas as pd
import pytest

from conftest_data import data_dir, duck_for
from frames import assert_same_rows, spark_rows
from kindred.plans import assets as A
from kindred.plans.catalogue import BUILD_CATALOGUE_SQL
from kindred.plans.names import DISPLAY_NAMES_SQL, VARIANT_SLUGS_SQL

PRIMARY = "https://art.dexassets.invalid/full/{}.png"
FALLBACK = "https://cdn.dexassets.invalid/mini/{}.png"


def _oracle(spark, d):
    con = duck_for(d)
    label = con.execute(DISPLAY_NAMES_SQL).df().set_index("name")["download_form"]
    names = sorted(set(con.execute(BUILD_CATALOGUE_SQL).df()["name"]))
    slug = con.execute(VARIANT_SLUGS_SQL).df().set_index("name")["slug"].to_dict()
    slug = {n: slug[n] for n in names}
    stored = con.execute("SELECT * FROM stored_images").df()
    stored_set = set(stored["slug"])
    resp = con.execute("SELECT * FROM image_responses").df()
    resp = resp.sort_values(["fetched_at", "response_id"]).groupby("url").tail(1).set_index("url")
    return names, slug, stored, stored_set, resp, label


def _resolve(s, resp):
    for source, tpl in (("primary", PRIMARY), ("fallback", FALLBACK)):
        url = tpl.format(s)
        status = resp.loc[url, "status"] if url in resp.index else None
        if status is not None and pd.notna(status) and int(status) == 200:
            content = resp.loc[url, "content"]
            content = None if content is None or content is pd.NA or isinstance(content, float) else content
            ok = content is not None and len(content) > 0
            return ("ok" if ok else "fail", source, url, bytes(content) if content is not None else None)
    return ("fail", None, None, None)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sync_manifest_matches_oracle(spark, which):
    d = data_dir(which)
    names, slug, _, stored_set, resp, label = _oracle(spark, d)
    rows = []
    taken = set()
    for n in names:  # ascending code-point order: the least name of a slug comes first
        s = slug[n]
        if s is None:
            status, source = "fail", None
        elif s in stored_set or s in taken:
            status, source = "cached", None
        else:
            status, source, _, _ = _resolve(s, resp)
            if status == "ok":
                taken.add(s)
            else:
                source = None
        path = "" if status == "fail" else f"/images/{s}.png"
        rows.append((n, label[n], s, status, source, path))
    expected = pd.DataFrame(rows, columns=list(A.MANIFEST_COLUMNS))
    store = "file://" + tempfile.mkdtemp(prefix="kindred-store-")  # a URI, as on a cluster
    got = spark_rows(A.sync_entity_images(spark, d, store_dir=store))
    assert_same_rows(got, expected)
    again = spark_rows(A.sync_entity_images(spark, d, store_dir=store))
    assert not (again["status"] == "ok").any()
    assert (again["status"] == "fail").sum() == (got["status"] == "fail").sum()
    stored_now = spark.read.parquet(store)
    assert stored_now.count() == (got["status"] == "ok").sum()
    cov = A.asset_coverage(spark, d).first()
    assert cov["saved"] + cov["failed"] == cov["total"] == len(names)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_resolve_fallback_matches_oracle(spark, which):
    d = data_dir(which)
    names, slug, _, stored_set, resp, _ = _oracle(spark, d)
    missing = sorted({s for s in slug.values() if s is not None} - stored_set)
    expected = pd.DataFrame(
        [(s, *_resolve(s, resp)) for s in missing], columns=["slug", "status", "source", "url", "content"]
    )
    assert_same_rows(spark_rows(A.resolve_fallback(spark, d)), expected)
    got_missing = spark_rows(A.missing_assets(spark, d))
    assert sorted(got_missing["slug"]) == missing


def test_data_uris_match_oracle(spark):
    d = data_dir("odd")
    names, slug, stored, _, _, _ = _oracle(spark, d)
    latest = stored.sort_values(["stored_at", "file_id"]).groupby("slug").tail(1).set_index("slug")
    rows = []
    for s in sorted({s for s in slug.values() if s is not None}):
        uri = None
        if s in latest.index:
            uri = "data:image/png;base64," + base64.b64encode(bytes(latest.loc[s, "content"])).decode()
        rows.append((s, uri))
    assert_same_rows(spark_rows(A.asset_data_uris(spark, d)), pd.DataFrame(rows, columns=["slug", "uri"]))


def test_rebase_and_attach(spark):
    d = data_dir("odd")
    con = duck_for(d)
    man = con.execute("SELECT * FROM image_manifest").df()

    def rebase(p):
        if p is None or (isinstance(p, float)) or p == "":
            return ""
        return "/images/" + p.replace("\\", "/").split("/")[-1]

    expected = pd.DataFrame({"line_no": man["line_no"], "new_path": [rebase(p) for p in man["path"]]})
    assert_same_rows(spark_rows(A.rebase_paths(spark, d)), expected)
    last = man.sort_values("line_no").groupby("csv_name").tail(1).set_index("csv_name")["path"]
    names = sorted(set(con.execute(BUILD_CATALOGUE_SQL).df()["name"]))
    expected = pd.DataFrame({"name": names, "path": [rebase(last[n]) if n in last.index else "" for n in names]})
    assert_same_rows(spark_rows(A.attach_assets(spark, d)), expected)


def test_locations_two_per_slug(spark):
    locs = spark_rows(A.asset_locations(spark, data_dir("sf0.01")))
    assert (locs.groupby("slug").size() == 2).all()
    one = locs.iloc[0]
    tpl = PRIMARY if one["priority"] == 1 else FALLBACK
    assert one["url"] == tpl.format(one["slug"])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_path_queries_match_sql(spark, which):
    d = data_dir(which)
    con = duck_for(d)
    assert_same_rows(spark_rows(A.rebase_paths(spark, d)), con.execute(A.REBASE_PATHS_SQL).df())
    assert_same_rows(spark_rows(A.attach_assets(spark, d)), con.execute(A.ATTACH_ASSETS_SQL).df())
    assert_same_rows(spark_rows(A.missing_assets(spark, d)), con.execute(A.MISSING_ASSETS_SQL).df())
    assert_same_rows(spark_rows(A.asset_locations(spark, d)), con.execute(A.ASSET_LOCATIONS_SQL).df())


def test_attach_without_manifest(spark, tmp_path):
    for table in ("dex_entries", "evolved_list", "name_rules"):
        shutil.copy(f"{data_dir('sf0.001')}/{table}.parquet", tmp_path)
    assert {r["path"] for r in A.attach_assets(spark, str(tmp_path)).collect()} == {""}
