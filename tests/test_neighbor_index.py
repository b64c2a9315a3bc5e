"""The neighbour index against brute force, over many small cells and pages."""

from __future__ import annotations

import numpy as np
import pytest

from kindred.operators.neighbor_index import NeighborIndex

FEATURES = ["x", "y", "z"]
SCALE = [1.0, 2.0, 0.5]


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    made = [(int(i), f"n{i % 7}", int(i % 3) if i % 11 else None, *map(float, draw.integers(0, 12, 3))) for i in range(900)]
    made += [(2000 + i, "copy", 1, 5.0, 5.0, 5.0) for i in range(400)]  # a third of all rows are copies of one
    return made + [(5000, "far", 2, 900.0, -900.0, 0.0), (5001, "far", 2, 900.0, -900.0, 0.0)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, segment int, x double, y double, z double")


@pytest.fixture(scope="module")
def indexes(spark, table):
    options = dict(features=FEATURES, scale=SCALE, key=["id"], extra=["name"], most=12, page_rows=16, cell_rows=150)
    return NeighborIndex.build(table, **options), NeighborIndex.build(table, part="segment", **options)


def _nearest(rows, query, k, allowed, skip):
    gap = lambda row: float(np.sqrt(sum(((a - b) / s) ** 2 for a, b, s in zip(query, row[3:], SCALE))))
    return sorted((gap(r), r[0], r[1]) for r in rows if allowed(r[2]) and r[0] != skip)[:k]


def _check(got, rows, expected_of):
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["id"], []).append((r["distance"], r["nb_id"], r["nb_name"]))
    for row in rows:
        expected = expected_of(row)
        assert [x[1:] for x in found.get(row[0], [])] == [x[1:] for x in expected], row
        assert np.allclose([x[0] for x in found.get(row[0], [])], [x[0] for x in expected])


def test_whole_index(spark, table, rows, indexes):
    index = NeighborIndex(spark, indexes[0].path)  # opened again from its folder
    assert index.cells.count() > 3 and index.pages.count() > 30
    got = index.search(table, query_key=["id"], k=6, not_self=[("id", "id")]).collect()
    _check(got, rows, lambda r: _nearest(rows, r[3:], 6, lambda s: True, r[0]))


def test_as_many_as_asked(table, rows, indexes):
    asked = table.selectExpr("*", "CAST(id % 14 - 2 AS INT) AS need")
    got = indexes[0].search(asked, query_key=["id"], need_col="need").collect()
    _check(got, rows, lambda r: _nearest(rows, r[3:], max(0, r[0] % 14 - 2), lambda s: True, None))
    with pytest.raises(ValueError, match="up to 12"):
        indexes[0].search(table, query_key=["id"], k=13)


@pytest.mark.parametrize("relation", ["same", "other"])
def test_parts(table, rows, indexes, relation):
    got = indexes[1].search(table, query_key=["id"], k=5, part="segment", relation=relation, not_self=[("id", "id")]).collect()
    _check(got, rows, lambda r: _nearest(rows, r[3:], 5, lambda s: (s == r[2]) == (relation == "same"), r[0]))


def test_nothing_to_find(table, indexes):
    empty = NeighborIndex.build(table.limit(0), features=FEATURES, scale=SCALE, key=["id"], most=3)
    assert empty.search(table, query_key=["id"], k=3).count() == 0
    assert indexes[0].search(table.limit(0), query_key=["id"], k=3).count() == 0


def test_queries_of_a_page_travel_together(spark):
    draw = np.random.default_rng(5)
    points = spark.createDataFrame([(i, *map(float, draw.normal(size=3))) for i in range(6000)], "id long, x double, y double, z double")
    index = NeighborIndex.build(points, features=FEATURES, scale=SCALE, key=["id"], most=5, page_rows=100)
    packs, reached = [], index._reached
    index._reached = lambda *a, **k: packs.append(reached(*a, **k)) or packs[-1]
    near = index.nearest(points, query_key=["id"], k=5)
    assert near.where("size(near) = 5 AND near[0].member.id = id AND near[0].distance = 0").count() == 6000
    pages = index.pages.count()
    assert packs[1].count() < 8 * pages  # the first visit; a pack for each page and task would be far more


def test_few_rows_choose_the_borders(spark, table, rows, monkeypatch):
    monkeypatch.setattr("kindred.operators.neighbor_index.SAMPLE_ROWS", 40)
    index = NeighborIndex.build(table, features=FEATURES, scale=SCALE, key=["id"], extra=["name"], most=4, page_rows=16, cell_rows=150)
    assert index.cells.count() > 3
    got = index.search(table, query_key=["id"], k=3, not_self=[("id", "id")]).collect()
    _check(got, rows, lambda row: _nearest(rows, row[3:], 3, lambda part: True, row[0]))
