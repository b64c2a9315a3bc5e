"""The tree of all beginnings that conversations share.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it. The tree shows what training or serving can compute once for
many conversations, and how often replies branch.

Turns are ordered and laid out in blocks of ``WIDTH`` columns, one row for each
block of a conversation. SQL's ROLLUP over these columns aggregates every
beginning in a single pass, with partial sums before the shuffle, and
``grouping_id`` tells how many turns a group stands for. A longer conversation
continues in further rows, grouped under the node that its earlier blocks led to.

Turns are told apart by an MD5 of role and text, nodes by two 64-bit hashes of
their turns and places. A null role or text counts as empty; turns with equal
numbers are ordered by role, then text; turns without a number come first.
Repeated rows are repeated turns. Rows without a conv_id belong to no
conversation and are left out. No conversations make no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.llm.tables import Workspace

#: Turns that one row of a conversation holds.
WIDTH = 8
#: Ids of conversations that end at one node are hashed in runs of this many consecutive ids.
RUN = 10_000
_PATH = ("path_a", "path_b")


def _step(path: str, k: int, width: int) -> str:
    """SQL: what turn ``k`` of a row adds to a path; nothing where there is none."""
    return f"CASE WHEN turn_{k} IS NULL THEN 0L ELSE xxhash64('{path}', block * {width} + {k}, turn_{k}) END"


def _steps(path: str, width: int) -> str:
    return " ^ ".join(_step(path, k, width) for k in range(width))


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """One row per conversation and block: turn ids and lengths in columns, and the path that led there.

    Every conversation has an end behind its last turn, so one that fills its blocks, or has no
    turns at all, gets a row without turns. ``rest`` counts the characters from the block on.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    own = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", text("role").alias("role"), text("text").alias("text"))
    known = own.select("conv_id") if conversations is None else own.select("conv_id").union(
        conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    ends = known.distinct().select("conv_id", F.lit(True).alias("over"))
    ordered = own.withColumn("over", F.lit(False)).unionByName(ends, allowMissingColumns=True).select(
        "conv_id", "over", F.length("text").alias("chars"),
        F.when(~F.col("over"), F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))).alias("id"),
        (F.row_number().over(Window.partitionBy("conv_id").orderBy("over", F.asc_nulls_first("turn"), "role", "text")) - 1).alias("place"))
    column = lambda value, k: F.max(F.when(F.col("place") % width == k, F.col(value)))
    blocks = ordered.groupBy("conv_id", F.floor(F.col("place") / width).alias("block")).agg(
        F.max("over").alias("over"), F.coalesce(F.sum("chars"), F.lit(0)).alias("chars"),
        *(column("id", k).alias(f"turn_{k}") for k in range(width)), *(column("chars", k).alias(f"chars_{k}") for k in range(width)))
    of = Window.partitionBy("conv_id").orderBy("block")
    led = [F.coalesce(F.bit_xor(F.expr(_steps(p, width))).over(of.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(p) for p in _PATH]
    return blocks.select("*", *led, F.sum("chars").over(of.rowsBetween(0, Window.unboundedFollowing)).alias("rest"))


def _beginnings(blocks: DataFrame, measures: list[str], width: int) -> DataFrame:
    """Per node: its path, parent's path, depth, members, smallest member, last text's length, and sums of ``measures``.

    ``before`` counts the characters of the block's turns above the node's last.
    """
    turns = ", ".join(f"turn_{k}" for k in range(width))
    groups = blocks.sparkSession.sql(
        f"SELECT block, path_a, path_b, {turns}, {width} - bit_count(grouping_id()) AS level, count(*) AS n_convs, min(conv_id) AS conv_id, "
        + ", ".join([f"max(chars_{k}) AS chars_{k}" for k in range(width)] + [f"sum({m}) AS {m}" for m in measures])
        + f" FROM {{blocks}} GROUP BY block, path_a, path_b, ROLLUP ({turns})", blocks=blocks)
    last = lambda kind: "CASE level " + " ".join(f"WHEN {k + 1} THEN {kind(k)}" for k in range(width)) + " END"
    above = last(lambda k: " + ".join(["0L", *(f"chars_{i}" for i in range(k))]))
    root = "level = 0 AND block = 0"
    return groups.where(f"{root} OR {last(lambda k: f'turn_{k} IS NOT NULL')}").select(
        (F.col("block") * width + F.col("level")).alias("depth"), "n_convs", "conv_id", *measures,
        F.coalesce(F.expr(last(lambda k: f"chars_{k}")), F.lit(0)).cast("long").alias("chars"), F.coalesce(F.expr(above), F.lit(0)).alias("before"),
        *(F.expr(f"{p} ^ {_steps(p, width)}").alias(p) for p in _PATH),
        *(F.expr(f"{p} ^ {_steps(p, width)} ^ {last(lambda k, p=p: _step(p, k, width))}").alias(f"parent_{p}") for p in _PATH))


def _ends(blocks: DataFrame, width: int) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order, comma-joined.

    Ids come in sorted runs, so the task that hashes a node's ids reads them as a stream.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done: list[tuple] = []
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), (pa.int64(), pa.int64(), pa.string()), strict=True)], ["end_a", "end_b", "ends_sha256"])
        for batch in batches:
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("end_a", "end_b", "ids")), strict=True):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield flush()
                done.clear()
        if node:
            done.append((*node, state.hexdigest()))
            yield flush()

    ended = blocks.where("over").select("conv_id", F.expr(f"path_a ^ {_steps('path_a', width)}").alias("end_a"), F.expr(f"path_b ^ {_steps('path_b', width)}").alias("end_b"))
    runs = ended.groupBy("end_a", "end_b", F.floor(F.col("conv_id") / RUN).alias("run")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))
    return runs.repartition("end_a", "end_b").sortWithinPartitions("end_a", "end_b", "run").select("end_a", "end_b", "ids").mapInArrow(
        digest, "end_a long, end_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, workspace: Workspace, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """One row per node of the tree over ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name further members, without turns, of the root. A node is
    named by its smallest member and its depth. ``saved_tokens`` sums over a node's subtree the
    characters of each node's last text that all members but one could reuse.

    A conversation owns the nodes whose smallest member it is: a stretch of its path down to its end.
    So sums over the distinct nodes of a subtree are sums over its members of what each owns; only the
    smallest member may own nodes above, and these are taken off.
    """
    blocks = workspace.keep(turn_blocks(turns, conversations, width), "blocks")
    nodes = workspace.keep(_beginnings(blocks, ["rest"], width), "nodes")
    children = nodes.where("depth > 0").groupBy(*(F.col(f"parent_{p}").alias(f"of_{p}") for p in _PATH)).agg(F.count("*").alias("n_children"))
    at = lambda side, path="path": (F.col(f"{side}_a") == F.col(f"{path}_a")) & (F.col(f"{side}_b") == F.col(f"{path}_b"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = workspace.keep(
        nodes.join(children, at("of_path"), "left").drop("of_path_a", "of_path_b")
        .withColumns({"n_children": F.coalesce("n_children", F.lit(0)), "owned_above": F.coalesce(F.sum("chars").over(above), F.lit(0))}),
        "nodes-with-children")

    owners = nodes.groupBy(F.col("conv_id").alias("owner")).agg(F.sum("chars").alias("owned"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    shares = blocks.join(owners, F.col("conv_id") == F.col("owner"), "left").fillna(0, ["owned", "leaves"])
    below = _beginnings(shares, ["owned", "leaves"], width).select(
        F.col("path_a").alias("below_a"), F.col("path_b").alias("below_b"), "owned", F.col("leaves").alias("n_leaves"))
    parents = nodes.where("n_children > 0").select(F.col("path_a").alias("up_a"), F.col("path_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    ends = _ends(blocks, width)
    reused = F.col("rest") - F.col("n_convs") * F.col("before")
    return (
        nodes.join(below, at("below")).join(ends, at("end"), "left")
        .join(parents, at("up", "parent_path") & (F.col("depth") > 0), "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                (reused - F.col("owned") + F.col("owned_above")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
    )
