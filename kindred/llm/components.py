"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.tables import Workspace


def _nearest_least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``least``, the smallest id among a and its neighbours."""
    least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return edges.join(least, F.col("a") == F.col("of")).select("a", "b", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """(member, component) for every id in ``links`` (a, b), component being the least id reachable.

    Each round hangs every id's larger neighbours, then its smaller ones, on the
    least id near it, until every component is a star. Rounds grow with the
    logarithm of the component's size; each is written to the shared folder, and
    two numbers per round reach the driver.
    """
    edges = workspace.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    state, turn = None, 0
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("member"), F.col("b").alias("component")).distinct())
        state, turn = found, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = _nearest_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        inner = _nearest_least(outer)
        edges = workspace.keep(
            inner.select("a", F.col("least").alias("b")).unionByName(inner.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(),
            f"{name}-{turn}")
