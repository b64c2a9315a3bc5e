"""Principal-component projection of the z-scored catalogue, and the explorer's overlay.

MLlib's PCA supplies the unit components and the explained-variance ratios
(eigenvalues over the sum of all of them). Two conventions are applied on
top: each component is signed so that its largest-magnitude weight is
positive (ties: the earlier stat), and scores are dot products with the
*centred* z-vector, which MLlib's transform does not centre.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import STATS
from kindred.operators import features as fe
from kindred.plans.catalogue import ENTITY_KEY
from kindred.plans.explorer import SimilarEntities, resolve_searches
from kindred.plans.segments import Prepared, prepare, segmented
from kindred.sources.tables import read_table

Z_COLS = tuple(f"z_{f}" for f in STATS)


@dataclass(frozen=True)
class Projection:
    components: np.ndarray  # d x k, unit columns, sign-fixed
    ratios: np.ndarray  # k explained-variance ratios
    centre: np.ndarray  # d, mean z-vector

    def scores(self, df: DataFrame, z_cols=Z_COLS, prefix: str = "pc") -> DataFrame:
        cols = {}
        for j in range(self.components.shape[1]):
            expr = None
            for i, c in enumerate(z_cols):
                term = (F.col(c) - F.lit(float(self.centre[i]))) * F.lit(float(self.components[i, j]))
                expr = term if expr is None else expr + term
            cols[f"{prefix}{j + 1}"] = expr
        return df.withColumns(cols)


def sign_fixed(components: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry (first on ties) is positive."""
    out = components.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def fit_projection(z: DataFrame, z_cols=Z_COLS, k: int = 2) -> Projection:
    vec = VectorAssembler(inputCols=list(z_cols), outputCol="_v").transform(z.select(*z_cols))
    model = PCA(k=k, inputCol="_v", outputCol="_pca").fit(vec)
    centre = z.agg(*[F.avg(c) for c in z_cols]).first()
    return Projection(
        components=sign_fixed(model.pc.toArray()),
        ratios=np.asarray(model.explainedVariance.toArray()),
        centre=np.asarray([float(x) for x in centre]),
    )


def _projected(p: Prepared) -> tuple[DataFrame, Projection]:
    z = fe.standardize(p.catalogue, p.scaler)
    proj = fit_projection(z)
    return proj.scores(z), proj


def pca_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """First two principal-component scores of every entity's centred z-vector."""
    p = prepare(spark, source_dir, with_profiles=False)
    scored, _ = _projected(p)
    return scored.select(*ENTITY_KEY, "pc1", "pc2")


def pca_loadings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight of each stat in the first two components and each component's share of variance."""
    p = prepare(spark, source_dir, with_profiles=False)
    _, proj = _projected(p)
    rows = [
        (j + 1, f, float(proj.components[i, j]), float(proj.ratios[j] * 100.0))
        for j in range(proj.components.shape[1])
        for i, f in enumerate(STATS)
    ]
    return spark.createDataFrame(rows, "component int, feature string, weight double, variance_pct double")


def projection_overlay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole catalogue's projection, with the first matched search and its neighbours marked."""
    p = prepare(spark, source_dir)
    seg = segmented(p).checkpoint(eager=True)
    searches = read_table(spark, source_dir, "search_log")
    first = resolve_searches(searches.select("query_id", "name"), p.catalogue).agg(F.min("query_id")).first()[0]
    scored, _ = _projected(p)
    scored = scored.select(*ENTITY_KEY, "pc1", "pc2")
    if first is None:
        return scored.withColumn("role", F.lit("other"))
    chosen = searches.where(F.col("query_id") == F.lit(first))
    shown = SimilarEntities(p, seg).answer(chosen).select(*ENTITY_KEY, F.lit("neighbor").alias("_nb"))
    selected = resolve_searches(chosen.select("query_id", "name"), p.catalogue).select(
        *ENTITY_KEY, F.lit("selected").alias("_sel")
    )
    return (
        scored.join(selected, list(ENTITY_KEY), "left")
        .join(shown, list(ENTITY_KEY), "left")
        .select(*ENTITY_KEY, "pc1", "pc2",
                F.coalesce(F.col("_sel"), F.col("_nb"), F.lit("other")).alias("role"))
    )
