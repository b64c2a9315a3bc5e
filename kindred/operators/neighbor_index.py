"""Exact nearest neighbours from an index of boxes that is kept as tables.

The indexed rows are split by feature values into cells and these into pages of
a few hundred rows, each with the box that bounds it. A search looks at the pages
nearest to a query first. The distance of its k-th best row there bounds how far
its neighbours can be, so afterwards only pages whose box comes that near are read.
Queries are sorted by their nearest page before, so that those which need the same
pages travel together.

Sizes that a task or the driver holds stay bounded: the driver knows the boxes of
the cells, of which there are at most ``MAX_CELLS`` per part; a cell's row lists the
boxes of its pages; and queries travel to cells and pages in packs no larger than an
Arrow batch. A page that many queries need is joined to many packs, which Spark can
spread over tasks.

Rows with equal features are copies. Of these only the first ``most`` in key order
can be answers, so the index keeps no others, and equal queries are searched once.

An index may be divided into parts (a segment, a fold): searches then take only
rows of the query's own part, or only rows of the others.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.sources.workspace import run_dir

PAGE_ROWS = 512
CELL_ROWS = 1 << 17
MAX_CELLS = 4096
#: Rows from which the cells' borders are chosen. They only decide how even the cells are.
SAMPLE_ROWS = 1 << 15
#: Rows that the nearest pages hold together from which a search radius is taken. More of them give a smaller radius.
FIRST_ROWS = 2048
#: Distances held at once when queries are compared with boxes, and with rows.
_BLOCK, _ROW_BLOCK = 1 << 16, 1 << 18
#: Slack on search radii, far above the rounding difference between boxes and distances.
_SLACK = 1e-9
#: Rounding error of squared distances made from products, as a share of the squares they are made from; far above the real one.
_PRODUCT_ERROR = 1e-13
_PACK = "ids array<long>, needs array<int>, radii array<double>, points array<double>"


def _distances(points: np.ndarray, low: np.ndarray, high: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """From each point to each box (or to each row, where ``low`` is ``high``), summed in feature order."""
    total = np.zeros((len(points), len(low)))
    for k, unit in enumerate(scale):
        x = points[:, k : k + 1]
        gap = x - low[:, k] if low is high else np.maximum(np.maximum(low[:, k] - x, x - high[:, k]), 0.0)
        gap /= unit
        gap *= gap
        total += gap
    return np.sqrt(total, out=total)


def _close_pairs(points: np.ndarray, rows: np.ndarray, needs: np.ndarray, radii: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, ...]:
    """(query, row, distance) of pairs within the radius, or without one (NaN) of each query's ``needs`` best; ties included.

    One matrix product gives all squared distances nearly. Pairs that may be close enough are then measured exactly.
    """
    middle = rows.mean(axis=0)
    a, b = (points - middle) / scale, (rows - middle) / scale
    a2, b2 = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    about = np.column_stack([a, a2, np.ones(len(a))]) @ np.vstack([-2.0 * b.T, np.ones(len(b)), b2])
    error = _PRODUCT_ERROR * (a2 + b2.max())
    limit = radii * (1 + _SLACK) + _SLACK
    open_ended = np.isnan(radii[0])
    if open_ended:
        most = min(int(needs.max()), len(rows))
        best = np.sort(np.partition(about, most - 1, axis=1)[:, :most], axis=1)
        limit = np.sqrt(np.maximum(best[np.arange(len(best)), np.minimum(needs, most) - 1], 0.0) + error) * (1 + _SLACK) + _SLACK
    q, row = np.divmod(np.flatnonzero(about <= (limit * limit * (1 + _SLACK) + error)[:, None]), len(rows))
    gap = (points[q] - rows[row]) / scale
    gap *= gap
    apart = gap[:, 0].copy()
    for k in range(1, gap.shape[1]):  # in feature order, as everywhere
        apart += gap[:, k]
    np.sqrt(apart, out=apart)
    near = apart <= limit[q]
    return q[near], row[near], apart[near]


def _pages(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers of pages of at most ``most`` rows, split at medians of the widest feature."""
    done, left = [], [np.arange(len(points))]
    while left:
        rows = left.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        widest = np.argmax(np.ptp(points[rows], axis=0))
        cut = most * max(1, -(-len(rows) // most) // 2)
        order = rows[np.argpartition(points[rows, widest], cut)]
        left += [order[:cut], order[cut:]]
    return done


def _borders(sample: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Feature and value at which each inner node of a complete binary tree of ``depth`` splits, level by level."""
    borders, level = [], [np.arange(len(sample))]
    for _ in range(depth):
        below = []
        for rows in level:
            widest = int(np.argmax(np.ptp(sample[rows], axis=0))) if len(rows) else 0
            value = float(np.median(sample[rows, widest])) if len(rows) else 0.0
            right = sample[rows, widest] > value
            borders.append((widest, value))
            below += [rows[~right], rows[right]]
        level = below
    return borders


def _packs(target: np.ndarray, rows: np.ndarray, ids, needs, radii, points) -> pa.RecordBatch:
    """The queries numbered ``rows``, one pack for each ``target``."""
    order = np.argsort(target, kind="stable")
    target, rows = target[order], rows[order]
    at = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])) if len(target) else np.zeros(0, int)
    bounds = np.append(at, len(target))
    lists = [pa.ListArray.from_arrays(pa.array(bounds * width, pa.int32()), pa.array(values[rows].ravel()))
             for values, width in ((ids, 1), (needs, 1), (radii, 1), (points, points.shape[1]))]
    return pa.RecordBatch.from_arrays([pa.array(target[at]), *lists], ["target", "ids", "needs", "radii", "points"])


def _unpack(batch: pa.RecordBatch, k: int, d: int) -> tuple[np.ndarray, ...]:
    ids, needs, radii, points = (batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in ("ids", "needs", "radii", "points"))
    return ids, needs, radii, points.reshape(-1, d)


def _reach(near: np.ndarray, counts: np.ndarray, needs: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, box) pairs to look at: boxes within the radius, or without one (NaN) the nearest that hold enough rows."""
    found = near <= (radii * (1 + _SLACK) + _SLACK)[:, None]
    first = np.flatnonzero(np.isnan(radii))
    if len(first):
        order = np.argsort(near[first], axis=1, kind="stable")
        held = np.where(np.isfinite(np.take_along_axis(near[first], order, axis=1)), counts[order], 0)
        ahead = np.cumsum(held, axis=1) - held
        found[first[:, None], order] = ahead < needs[first, None]
    return np.nonzero(found & np.isfinite(near))


class NeighborIndex:
    """An index that ``build`` wrote; it is opened again from its folder alone."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        about = json.loads(spark.read.text(os.path.join(path, "about")).first()[0])
        self.features, self.key, self.extra, self.most = about["features"], about["key"], about["extra"], about["most"]
        self.scale = np.asarray(about["scale"])
        self.pages = spark.read.parquet(os.path.join(path, "pages"))
        self.cells = spark.read.parquet(os.path.join(path, "cells"))
        top = self.cells.select("cell", "part", "n", "low", "high").collect()
        box = lambda side: np.asarray([r[side] for r in top], float).reshape(-1, len(self.features))
        self._top = (np.asarray([r["cell"] for r in top], np.int64), np.asarray([r["part"] for r in top], np.int64),
                     np.asarray([r["n"] for r in top], np.int64), box("low"), box("high"))

    @classmethod
    def build(cls, rows: DataFrame, path: str | None = None, *, features: Sequence[str], scale: Sequence[float], key: Sequence[str],
              most: int, extra: Sequence[str] = (), part: str | None = None, page_rows: int = PAGE_ROWS, cell_rows: int = CELL_ROWS) -> NeighborIndex:
        """Index ``rows`` for searches of up to ``most`` neighbours, in ``path`` or a folder of its own.

        ``key`` names a row and breaks ties; ``extra`` columns are returned with it. ``part`` is an
        integer column of few values; rows without one form a part of their own. Features aren't null.
        """
        spark, d = rows.sparkSession, len(features)
        path = path or run_dir(spark, "neighbor-index")
        members = list(dict.fromkeys([*key, *extra]))
        values = [F.col(f).cast("double").alias(f"_f{k}") for k, f in enumerate(features)]
        one = rows.select(*members, *values, F.coalesce(F.col(part).cast("long"), F.lit(-1)).alias("_part") if part else F.lit(0).cast("long").alias("_part"))
        copies = Window.partitionBy("_part", *(f"_f{k}" for k in range(d))).orderBy(*key)
        kept = one.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= most).drop("_copy").checkpoint(eager=True)

        size = kept.count()
        wanted = min(MAX_CELLS, -(-size // cell_rows))
        depth = max(0, wanted - 1).bit_length()
        node = F.lit(0)
        if depth:
            # every task sends its least hashes to the driver, so rows that can't be among the least of all go first
            chance = F.xxhash64(*key, *(f"_f{k}" for k in range(d)))
            few = kept.where(chance <= min((2 * SAMPLE_ROWS << 64) // size - 2**63, 2**63 - 1))
            sample = few.orderBy(chance).limit(SAMPLE_ROWS).select(*(f"_f{k}" for k in range(d))).collect()
            borders = _borders(np.asarray(sample, float) / np.asarray(scale, float), depth)
            split, at = F.lit([b[0] for b in borders]), F.lit([b[1] for b in borders])
            scaled = F.array(*(F.col(f"_f{k}") / F.lit(float(scale[k])) for k in range(d)))
            for _ in range(depth):
                kept = kept.withColumn("_node", node)
                node = 2 * F.col("_node") + 1 + (F.get(scaled, F.get(split, F.col("_node"))) > F.get(at, F.col("_node"))).cast("int")
        kept = kept.withColumn("_node", node)

        member_type = T.StructType([kept.schema[c] for c in members])
        numbers, list_of = T.ArrayType(T.DoubleType()), pa.list_(pa.float64())
        schema = T.StructType([T.StructField("page", T.LongType()), T.StructField("node", T.LongType()), T.StructField("part", T.LongType()), T.StructField("n", T.LongType()),
                               T.StructField("low", numbers), T.StructField("high", numbers), T.StructField("rows", numbers), T.StructField("members", T.ArrayType(member_type))])
        units = np.asarray(scale, float)

        def divide(table: pa.Table) -> pa.Table:
            points = np.column_stack([table.column(f"_f{k}").to_numpy() for k in range(d)])
            pages = _pages(points / units, page_rows)
            order = np.concatenate(pages)
            bounds = np.cumsum([0, *map(len, pages)])
            taken = table.select(members).take(pa.array(order)).combine_chunks().to_batches()[0]
            fields = [pa.field(c, taken.column(c).type) for c in members]
            node, part = table.column("_node")[0].as_py(), table.column("_part")[0].as_py()
            box = lambda pick: pa.array([pick(points[p], axis=0) for p in pages], list_of)
            return pa.table([
                pa.array(range(len(pages)), pa.int64()), pa.array([node] * len(pages), pa.int64()), pa.array([part] * len(pages), pa.int64()), pa.array(np.diff(bounds)),
                box(np.min), box(np.max), pa.ListArray.from_arrays(pa.array(bounds * d, pa.int32()), pa.array(points[order].ravel())),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([taken.column(c) for c in members], fields=fields)),
            ], names=[f.name for f in schema])

        cell = F.xxhash64("node", "part")
        divided = kept.groupBy("_node", "_part").applyInArrow(divide, schema).withColumn("cell", cell).withColumn("page", F.xxhash64("cell", "page"))
        divided.write.parquet(os.path.join(path, "pages"))
        bound = lambda pick, side: F.array(*(pick(F.col(side)[k]) for k in range(d))).alias(side)
        spark.read.parquet(os.path.join(path, "pages")).groupBy("cell", "part").agg(
            F.collect_list(F.struct("page", "n", "low", "high")).alias("boxes"), F.sum("n").alias("n"), bound(F.min, "low"), bound(F.max, "high"),
        ).write.parquet(os.path.join(path, "cells"))
        about = {"features": list(features), "scale": [float(s) for s in scale], "key": list(key), "extra": [c for c in members if c not in key], "most": most}
        spark.createDataFrame([(json.dumps(about),)], "about string").coalesce(1).write.text(os.path.join(path, "about"))
        return cls(spark, path)

    def _reached(self, queries: DataFrame, relation: str | None, look_at: int = 1) -> DataFrame:
        """Packs of queries for each page to look at: those within the radius, or without one the nearest that hold enough rows."""
        d, scale, (cells, parts, counts, low, high) = len(self.features), self.scale, self._top

        def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, part, needs, radii = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "part", "need", "radius"))
                points = np.column_stack([batch.column(f"_f{k}").to_numpy() for k in range(d)])
                step = max(1, _BLOCK // max(1, len(cells)))
                found = []
                for at in range(0, len(ids), step):
                    some = slice(at, at + step)
                    near = _distances(points[some], low, high, scale)
                    if relation:
                        near[(parts == part[some, None]) != (relation == "same")] = np.inf
                    q, c = _reach(near, counts, np.maximum(needs[some], look_at), radii[some])
                    found.append((q + at, c))
                if found:
                    q, c = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield _packs(cells[c], q, ids, needs, radii, points)

        def to_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    query, boxes = _unpack(batch, k, d), batch.column("boxes")[k].values
                    page, n = boxes.field("page").to_numpy(), boxes.field("n").to_numpy()
                    low, high = (boxes.field(c).flatten().to_numpy().reshape(-1, d) for c in ("low", "high"))
                    step, found = max(1, _BLOCK // len(page)), []
                    for at in range(0, len(query[0]), step):
                        some = [x[at : at + step] for x in query]
                        q, p = _reach(_distances(some[3], low, high, scale), n, np.maximum(some[1], look_at), some[2])
                        found.append((q + at, p))
                    q, p = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield _packs(page[p], q, *query)  # few and large packs, as each takes its page along

        packs = queries.mapInArrow(to_cells, f"target long, {_PACK}")
        return packs.join(self.cells.select("cell", "boxes"), F.col("target") == F.col("cell")).drop("target").mapInArrow(to_pages, f"target long, {_PACK}")

    def _visit(self, queries: DataFrame, relation: str | None, look_at: int = 1, members: bool = True) -> DataFrame:
        """(id, distance, member) of rows in the pages to look at; ``member`` only if asked for.

        With a radius these are all rows within it, without one each page's ``need`` best, ties included.
        """
        d, scale = len(self.features), self.scale

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    ids, needs, radii, points = _unpack(batch, k, d)
                    rows = batch.column("rows")[k].values.to_numpy().reshape(-1, d)
                    step = max(1, _ROW_BLOCK // len(rows))
                    for at in range(0, len(ids), step):
                        some = slice(at, at + step)
                        q, slot, apart = _close_pairs(points[some], rows, needs[some], radii[some], scale)
                        columns = {"id": pa.array(ids[some][q]), "distance": pa.array(apart)}
                        if members:
                            columns["member"] = batch.column("members")[k].values.take(pa.array(slot))
                        yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

        schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("distance", T.DoubleType())])
        if members:
            schema.add("member", self.pages.schema["members"].dataType.elementType)
        pages = self.pages.select("page", "rows", *["members"][:members])
        return self._reached(queries, relation, look_at).join(pages, F.col("target") == F.col("page")).drop("target").mapInArrow(compare, schema)

    def search(self, queries: DataFrame, *, query_key: Sequence[str], k: int | None = None, need_col: str | None = None,
               not_self: Sequence[tuple[str, str]] = (), part: str | None = None, relation: str | None = None,
               look_at: int | None = None, prefix: str = "nb_") -> DataFrame:
        """The nearest indexed rows of every query: query_key, rank, prefixed key and extra columns, distance.

        ``k`` rows each, or as many as the column ``need_col`` says (null or below 1: none).
        ``not_self`` names (query column, key column) pairs; a row equal in all of them is the query itself
        and no answer. With ``part``, only rows of the ``relation`` "same" or "other" part count.
        With ``look_at`` the answer is approximate: only the nearest pages that hold as many rows are read.
        Ties go to the smaller key.
        """
        near = self.nearest(queries, query_key=query_key, k=k, need_col=need_col, not_self=not_self, part=part, relation=relation, look_at=look_at)
        return self.listed(near, query_key, prefix)

    def listed(self, near: DataFrame, query_key: Sequence[str], prefix: str = "nb_") -> DataFrame:
        """A row for each item of ``near``, with its rank."""
        return near.select(*query_key, F.posexplode("near").alias("_place", "_row")).select(
            *query_key, (F.col("_place") + 1).alias("rank"), *(F.col("_row.member")[c].alias(prefix + c) for c in [*self.key, *self.extra]), F.col("_row.distance").alias("distance"))

    def nearest(self, queries: DataFrame, *, query_key: Sequence[str], k: int | None = None, need_col: str | None = None,
                not_self: Sequence[tuple[str, str]] = (), part: str | None = None, relation: str | None = None, look_at: int | None = None) -> DataFrame:
        """What ``search`` finds, in one row for each query: query_key and ``near``, an array of distance and member, nearest first.

        A member has the key and extra columns. Filters and votes over a query's neighbours need no shuffle in this form.
        """
        if (k is None) == (need_col is None):
            raise ValueError("give exactly one of k and need_col")
        if (part is None) != (relation is None):
            raise ValueError("part and relation go together")
        vector = [f"_f{n}" for n in range(len(self.features))]
        names = list(dict.fromkeys([*query_key, *(a for a, _ in not_self)]))
        asked = queries.select(
            *names, *(F.col(f).cast("double").alias(v) for f, v in zip(self.features, vector, strict=True)),
            (F.coalesce(F.col(part).cast("long"), F.lit(-1)) if part else F.lit(0).cast("long")).alias("_part"),
            F.coalesce((F.col(need_col) if need_col else F.lit(k)).cast("int"), F.lit(0)).alias("_need")).where("_need > 0")
        same = asked.groupBy(*vector, "_part").agg((F.max("_need") + int(bool(not_self))).alias("need"))
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))  # named, as queries are few bytes but much work
        points = same.repartition(tasks).select(
            F.monotonically_increasing_id().alias("id"), F.col("_part").alias("part"), "need", F.lit(float("nan")).alias("radius"), *vector).checkpoint(eager=True)
        most = points.agg(F.max("need")).first()[0] or 0
        if most > self.most:
            raise ValueError(f"the index answers up to {self.most} neighbours, {most} are asked for")

        homes = self._reached(points.withColumn("need", F.lit(1)), relation).select(F.explode("ids").alias("id"), F.col("target").alias("home"))
        placed = points.join(homes, "id").checkpoint(eager=True)
        together = lambda rows: rows.repartitionByRange(tasks, "home", "id").sortWithinPartitions("home").drop("home")
        if look_at:
            found = self._visit(together(placed), relation, look_at)
        else:
            first = self._visit(together(placed), relation, FIRST_ROWS, members=False).groupBy("id").agg(F.sort_array(F.collect_list("distance")).alias("near"))
            radius = F.coalesce(F.get("near", F.col("need") - 1), F.lit(float("inf")))
            found = self._visit(together(placed.join(first, "id").withColumn("radius", radius).drop("near").checkpoint(eager=True)), relation)
        # ordered by distance, then by key, whose columns come first in a member
        near = found.groupBy(F.col("id").alias("_id")).agg(F.sort_array(F.collect_list(F.struct("distance", "member"))).alias("_near"))
        answers = points.select(F.col("id").alias("_id"), F.col("part").alias("_part"), "need", *vector).join(near, "_id").select(
            *vector, "_part", F.slice("_near", F.lit(1), F.col("need")).alias("_near"))
        others = F.col("_near")
        if not_self:
            others = F.filter(others, lambda row: ~reduce(lambda a, b: a & b, (F.col(a) == row["member"][b] for a, b in not_self)))
        return asked.join(answers, [*vector, "_part"]).select(*query_key, F.slice(others, F.lit(1), F.col("_need")).alias("near"))
