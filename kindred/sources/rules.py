"""Small configuration tables: name rules and segment profiles.

These are rule tables maintained by people, not data that grows with the
catalogue. They are read to the driver once and turned into expressions that
work with hundreds of thousands of rules. A table of over a million rows is no
such table, so reading one here by mistake fails instead of flooding the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred import STATS
from kindred.sources.tables import read_table

MAX_RULE_ROWS = 1_000_000


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"{what} has more than {MAX_RULE_ROWS} rows; it is not a rule table")
    return rows


@dataclass(frozen=True)
class NameRules:
    """Name rules by kind, each list in rank order.

    overrides: exact name -> slug
    prefixes:  first word of a variant -> tag appended to the slug
    suffixes:  variant endings (with their leading space) removed before slugging
    excludes:  literal substrings that drop a listing row
    """

    overrides: tuple[tuple[str, str], ...] = ()
    prefixes: tuple[tuple[str, str], ...] = ()
    suffixes: tuple[str, ...] = ()
    excludes: tuple[str, ...] = field(default=())


def rules_from_frame(df: DataFrame) -> NameRules:
    """Build NameRules from a (rule_id, kind, rank, pattern, value) DataFrame."""
    rows = _bounded_collect(df.select("rule_id", "kind", "rank", "pattern", "value"), "name_rules")
    by_kind: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["kind"], r["rank"], r["rule_id"])):
        by_kind.setdefault(r["kind"], []).append(r)
    return NameRules(
        overrides=tuple((r["pattern"], r["value"]) for r in by_kind.get("override", [])),
        prefixes=tuple((r["pattern"], r["value"]) for r in by_kind.get("prefix", [])),
        suffixes=tuple(r["pattern"] for r in by_kind.get("suffix", [])),
        excludes=tuple(r["pattern"] for r in by_kind.get("exclude", [])),
    )


def load_name_rules(spark: SparkSession, source_dir: str) -> NameRules:
    return rules_from_frame(read_table(spark, source_dir, "name_rules"))


@dataclass(frozen=True)
class Profiles:
    """Named segment profiles in raw feature units, in cluster order."""

    clusters: tuple[int, ...]
    names: tuple[str, ...]
    centers: tuple[tuple[float, ...], ...]

    def name_of(self, cluster_col) -> "F.Column":
        """Column expression mapping a cluster number to its name (null if unknown)."""
        pairs = []
        for c, n in zip(self.clusters, self.names):
            pairs += [F.lit(c), F.lit(n)]
        return F.try_element_at(F.create_map(*pairs), cluster_col)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            list(zip(self.clusters, self.names)), "cluster int, archetype string"
        )


def profiles_from_frame(df: DataFrame, features=STATS) -> Profiles:
    rows = _bounded_collect(df.select("cluster", "archetype", *features), "archetypes")
    rows = sorted(rows, key=lambda r: r["cluster"])
    return Profiles(
        clusters=tuple(int(r["cluster"]) for r in rows),
        names=tuple(r["archetype"] for r in rows),
        centers=tuple(tuple(float(r[f]) for f in features) for r in rows),
    )


def load_profiles(spark: SparkSession, source_dir: str) -> Profiles:
    return profiles_from_frame(read_table(spark, source_dir, "archetypes"))
