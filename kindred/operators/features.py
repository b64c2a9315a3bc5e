"""Feature scaling, nearest-profile assignment and principal components.

Fitted objects hold only O(d) or O(k*d) parameters; they are computed by one
Spark aggregate and applied back as column arithmetic with literals, so
scoring never leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import STATS


@dataclass(frozen=True)
class Scaler:
    """Population mean and standard deviation per feature; scale is sd, or 1 when sd is 0."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    sd: tuple[float, ...]

    @property
    def scale(self) -> tuple[float, ...]:
        return tuple(1.0 if (s is None or s == 0.0) else s for s in self.sd)

    def z(self, feature: str, col: Column | None = None) -> Column:
        i = self.features.index(feature)
        c = F.col(feature) if col is None else col
        return (c.cast("double") - F.lit(self.mean[i])) / F.lit(self.scale[i])

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (f, i + 1, self.mean[i], self.sd[i], self.scale[i])
            for i, f in enumerate(self.features)
        ]
        return spark.createDataFrame(
            rows, "feature string, position int, mean double, sd double, scale double"
        )

    @staticmethod
    def from_frame(df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return Scaler(
            tuple(r["feature"] for r in rows),
            tuple(float(r["mean"]) for r in rows),
            tuple(float(r["sd"]) for r in rows),
        )


def fit_scaler(df: DataFrame, features: Sequence[str] = STATS) -> Scaler:
    """One aggregate pass: population mean and deviation of each feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")), F.stddev_pop(F.col(f).cast("double"))]
    row = df.agg(*aggs).first()
    means = tuple(float(row[2 * i]) if row[2 * i] is not None else math.nan for i in range(len(features)))
    sds = tuple(float(row[2 * i + 1]) if row[2 * i + 1] is not None else 0.0 for i in range(len(features)))
    return Scaler(tuple(features), means, sds)


def standardize(df: DataFrame, scaler: Scaler, prefix: str = "z_") -> DataFrame:
    """Add ``prefix + feature`` z-score columns."""
    return df.withColumns({prefix + f: scaler.z(f) for f in scaler.features})


def squared_distance_to(scaler: Scaler, center_raw: Sequence[float]) -> Column:
    """Squared Euclidean distance in z-space from a row to a point given in raw units.

    Computed as ((x - p) / scale)^2 summed in feature order, which equals
    (z_x - z_p)^2 but keeps exact ties exact.
    """
    total = None
    for f, p, s in zip(scaler.features, center_raw, scaler.scale):
        d = (F.col(f).cast("double") - F.lit(float(p))) / F.lit(s)
        total = d * d if total is None else total + d * d
    return total


def squared_distance_to_z(z_cols: Sequence[str], center_z: Sequence[float]) -> Column:
    """Squared Euclidean distance from z columns to a point given in z units."""
    total = None
    for c, p in zip(z_cols, center_z):
        d = F.col(c) - F.lit(float(p))
        total = d * d if total is None else total + d * d
    return total


def nearest_center(distances: Sequence[Column], labels: Sequence[int]) -> Column:
    """Struct(d, cluster) of the smallest distance; equal distances go to the lower label."""
    return F.array_min(
        F.array(*[F.struct(d.alias("d"), F.lit(int(c)).alias("cluster")) for d, c in zip(distances, labels)])
    )


def assign_to_profiles(df: DataFrame, scaler: Scaler, profiles) -> DataFrame:
    """Add ``cluster``, ``archetype`` and ``sq_distance``: the nearest standardised profile."""
    best = nearest_center(
        [squared_distance_to(scaler, c) for c in profiles.centers], profiles.clusters
    )
    return (
        df.withColumn("_best", best)
        .withColumn("cluster", F.col("_best.cluster"))
        .withColumn("sq_distance", F.col("_best.d"))
        .withColumn("archetype", profiles.name_of(F.col("cluster")))
        .drop("_best")
    )


def assign_to_centers_z(df: DataFrame, z_cols: Sequence[str], centers_z, labels=None) -> DataFrame:
    """Add ``cluster`` and ``sq_distance`` for centroids given in z units."""
    labels = list(range(len(centers_z))) if labels is None else labels
    best = nearest_center([squared_distance_to_z(z_cols, c) for c in centers_z], labels)
    return (
        df.withColumn("_best", best)
        .withColumn("cluster", F.col("_best.cluster"))
        .withColumn("sq_distance", F.col("_best.d"))
        .drop("_best")
    )


def percent_of_scale(col: Column, scale: float) -> Column:
    """min(value / scale * 100, 100) with no lower bound; null stays null."""
    pct = col.cast("double") / F.lit(float(scale)) * F.lit(100.0)
    return F.when(col.isNotNull(), F.least(pct, F.lit(100.0)))
