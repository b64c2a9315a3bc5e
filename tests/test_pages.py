"""HTML table extraction on invented pages, and the catalogue built from pages."""

from __future__ import annotations

import pytest

from conftest_data import data_dir
from kindred.plans import pages as PG
from kindred.plans.catalogue import stage_counts_from_frames
from kindred.sources.html import first_table, html_table_rows
from kindred.sources.rules import NameRules

# Invented pages for the test.
TWO_TABLES = (
    "<html><body><p>x</p><table><thead><tr><th>#</th><th>Name</th></tr></thead><tbody>"
    "<tr><td>007</td><td><a>Rod</a><br><small>Long</small></td></tr>"
    "<tr><td>8<td>Caf&eacute; &amp; d&#39;Or </td></tr>"
    "<tr><td> 9 </td><td>Nest <table><tr><td>inner</td></tr></table> end</td></tr>"
    "</tbody></table><table><tr><th>Other</th></tr><tr><td>ignored</td></tr></table></body></html>"
)
NO_TABLE = "<html><body><p>Service unavailable</p></body></html>"


def test_first_table_small_cases():
    header, rows = first_table(TWO_TABLES)
    assert header == ["#", "Name"]
    assert rows == [["007", "Rod  Long"], ["8", "Café & d'Or"], ["9", "Nest inner end"]]
    assert first_table(NO_TABLE) is None


def test_rows_per_page(spark):
    pages = spark.createDataFrame(
        [(1, TWO_TABLES), (2, NO_TABLE), (3, None), (4, TWO_TABLES)], "page_id bigint, html string"
    )
    rows = html_table_rows(pages).orderBy("page_id", "row_no").collect()
    assert [(r["page_id"], r["row_no"]) for r in rows] == [(1, 1), (1, 2), (1, 3), (4, 1), (4, 2), (4, 3)]
    assert rows[0]["cells"] == ["007", "Rod  Long"]


def test_number_parsing(spark):
    df = spark.createDataFrame([("0042",), ("+7",), ("x1",), ("",), (None,), ("99999999999",)], "t string")
    got = [r[0] for r in df.select(PG.parse_int(df["t"], "int")).collect()]
    assert got == [42, 7, None, None, None, None]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pages_catalogue_shape(spark, which):
    d = data_dir(which)
    rows = PG.html_table_rows(spark, d)
    assert rows.where("row_no < 1").count() == 0
    cat = PG.build_catalogue_from_pages(spark, d).toPandas()
    assert not cat.duplicated(["dex_no", "name"]).any()
    assert cat[["hp", "attack", "defense", "sp_atk", "sp_def", "speed"]].notna().all().all()


@pytest.mark.parametrize("types_header", ["Type", "Types"])
def test_unparsed_listing_rows_are_quarantined_and_counted(spark, types_header):
    header = ["#", "Name", types_header, "Total", "HP", "Attack", "Defense", "Sp. Atk", "Sp. Def", "Speed"]
    # Invented rows: one good, one without a number, one with a damaged stat.
    cells = [
        ["1", "Rod", "Wood", "6", "1", "1", "1", "1", "1", "1"],
        ["-", "Reel", "Iron", "6", "1", "1", "1", "1", "1", "1"],
        ["3", "Hook", "Iron", "6", "x", "1", "1", "1", "1", "1"],
    ]
    rows = spark.createDataFrame(
        [(PG.LISTING_SITE, header, c, None, 1, n) for n, c in enumerate(cells)],
        "site string, header array<string>, cells array<string>, fetched_at timestamp, page_id bigint, row_no int",
    )
    listing = PG.listing_from_rows(rows)
    assert [(r["name"], r["types"], r["_bad"]) for r in listing.orderBy("total", "name").collect()] == [
        ("Hook", "Iron", True), ("Reel", "Iron", True), ("Rod", "Wood", False)]
    keys = spark.createDataFrame([(1,), (3,)], "dex_no bigint")
    counts = {r["stage"]: r["n"] for r in stage_counts_from_frames(listing, keys, NameRules(), listing["_bad"]).collect()}
    assert (counts["listing_rows"], counts["quarantined"], counts["entities"], counts["final"]) == (3, 2, 1, 1)


def test_later_pages_and_rows_win_ties(spark, tmp_path):
    """Made-up pages fetched at one time: of equal names the last row of the page with the larger id is kept."""
    line = lambda hp: f"<tr><td>1</td><td>Rod</td><td>Wood</td><td>9</td><td>{hp}</td>" + "<td>1</td>" * 5 + "</tr>"
    header = "".join(f"<th>{h}</th>" for h in ("#", "Name", "Type", "Total", "HP", "Attack", "Defense", "Sp. Atk", "Sp. Def", "Speed"))
    page = lambda *hps: f"<table><tr>{header}</tr>{''.join(map(line, hps))}</table>"
    rows = [(page_id, "full", f"u{page_id}", 200, html) for page_id, html in ((3, page(40, 10)), (9, page(30, 5, 20)), (4, page(50)))]
    rows += [(1, "final", "f", 200, "<table><tr><th>#</th></tr><tr><td>1</td></tr></table>")]
    for turn in (rows, rows[::-1]):
        folder = tmp_path / str(turn[0][0])
        spark.createDataFrame(turn, "page_id bigint, site string, url string, status int, html string").selectExpr(
            "*", "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS fetched_at").write.parquet(str(folder / "dex_pages.parquet"))
        spark.createDataFrame([], "rule_id int, kind string, rank int, pattern string, value string").write.parquet(str(folder / "name_rules.parquet"))
        assert [r["hp"] for r in PG.build_catalogue_from_pages(spark, str(folder)).collect()] == [20]
