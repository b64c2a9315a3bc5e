"""Consecutive positions 1..n over a whole table without a single-partition window.

A window without PARTITION BY moves every row to one task. Instead the table
is range-partitioned and sorted, materialised once (so both passes below see
the same partitions), each partition's row count is collected (one small row
per partition), and a row's position is its partition's offset plus its index
inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.sources.workspace import shared_dir


def dense_positions(df: DataFrame, order: Sequence[str | Column], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = 1, 2, ... in ``order`` (which should be a total order)."""
    spark = df.sparkSession
    shared_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, *cols)
        .sortWithinPartitions(*cols)
        .checkpoint(eager=True)
    )
    counts = dict(
        ordered.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    )
    n = ordered.rdd.getNumPartitions()
    sizes = [counts.get(i, 0) for i in range(n)]
    offsets = [0, *accumulate(sizes)][:-1]
    offset_map = F.create_map(*[x for i, o in enumerate(offsets) for x in (F.lit(i), F.lit(o))])
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return ordered.withColumn(out, (F.element_at(offset_map, pid) + local + F.lit(1)).cast("int"))
