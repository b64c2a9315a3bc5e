"""Find and remove passages that occur more than once in a corpus, byte by byte.

Every suffix of every text is ordered by its first ``length`` bytes only, in passes
from the most significant digit on. Suffixes that a pass leaves alone in their group
go; groups that are still equal after the last pass are exactly the repeated windows.
Only equality counts, so the digits are read in an order that keeps passes small:

1. The first digit is the rarest-hashing gram within the window (its anchor). Neighbouring
   suffixes have the same one, so a run of them is one row, about one for 70 bytes.
2. The second digit of such a row is everything that its windows cover. Rows that agree
   hold repeated windows only; those that differ from others of their group go on.
3. They are split into blocks of ``BLOCK`` windows: first what these have in common, then
   the few bytes on either side.
4. What still differs is split into single windows, told apart by those last bytes.

Repeats count within one text too, and may overlap. Matches never cross texts. A null
text counts as empty; repeated rows repeat each other's windows. An empty table gives
an empty result. Grams and blocks are named by 64-bit hashes of their bytes. Long texts
are worked through in segments, and repeats within a segment are merged before the
shuffle, so a byte that fills a text costs no more than prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.llm.spans import Hasher, Texts, mix, pieces
from kindred.llm.tables import Workspace, read_corpus

#: Bytes that must occur again.
LENGTH = 200
#: Windows that are compared by what they have in common; the other bytes fit into one number.
BLOCK = 8
#: Bytes of text worked on at once.
SEGMENT = 1 << 20
_PLACE_BITS = 21
_ROW = "doc_id long, print int, core long, hull long, first int, last int, anchor int"
_NO_ID = -(1 << 63)


def _least_of_each(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values, from running minima of aligned blocks."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: len(values) - size + 1], forward[size - 1 : len(values)])


def _runs(texts: Texts, length: int, hasher: Hasher) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: text, gram, hash of all bytes, first and last start, anchor, whether repeated here.

    Of runs that repeat within a segment one is a row like others. The rest are known to be
    repeated; neighbours among them become one row, without an anchor and under a gram of its own.
    """
    gram = length // 4
    for begin in range(0, len(texts.data) - length + 1, SEGMENT):
        data = texts.data[begin : begin + SEGMENT + length - 1]
        places = np.arange(len(data) - gram + 1)
        grams = hasher(data, places, places + gram)
        low = np.uint64((1 << _PLACE_BITS) - 1)
        anchors = (_least_of_each(grams & ~low | places.astype(np.uint64), length - gram + 1) & low).astype(np.int64)
        starts = places[: len(anchors)]
        owner = np.searchsorted(texts.bounds[1:], starts + begin, side="right")
        inside = starts + begin + length <= texts.bounds[owner + 1]
        starts, anchors, owner = starts[inside], anchors[inside], owner[inside]
        if not len(starts):
            continue
        at = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])]))
        first, last = starts[at], starts[np.append(at[1:], len(starts)) - 1]
        anchor, owner = anchors[at], owner[at]
        core, hull = grams[anchor], hasher(data, first, last + length)

        _, where, which, count = np.unique(mix(core) ^ hull, return_index=True, return_inverse=True, return_counts=True)
        known, again = count[which] > 1, np.ones(len(at), bool)
        again[where] = False
        joined = np.concatenate([[False], again[1:] & again[:-1] & (owner[1:] == owner[:-1])])
        rows = np.flatnonzero(~joined)
        last = last[np.append(rows[1:], len(at)) - 1]
        core = np.where(again, mix(hull ^ mix(first.astype(np.uint64))), core)
        shift = begin - texts.bounds[owner]
        yield (owner[rows], core[rows], hull[rows], (first + shift)[rows], last + shift[rows],
               np.where(again, -1, anchor + shift)[rows], known[rows])


def _deal(rows: DataFrame, *, last: bool = False) -> DataFrame:
    """One pass: rows whose hull others have (``whole``), and rows whose core stands with other hulls too (``mixed``).

    Rows alone in their group are left out. Of many equal rows two at most are mixed. After the
    ``last`` pass no row is split further, so rows of a frequent core are dealt out by their hulls.
    """
    order = Window.partitionBy("core", *["hull"] * last).orderBy("hull")
    same = [change("hull").over(order) == F.col("hull") for change in (F.lag, F.lead)]  # null without a neighbour
    either = lambda found: F.coalesce(found[0], F.lit(False)) | F.coalesce(found[1], F.lit(False))
    return rows.withColumns({
        "whole": F.col("known") | either(same), "mixed": either([~x for x in same]) & (F.col("anchor") >= 0)}).where("whole OR mixed").drop("known")


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Splits each text's ``runs`` into blocks of windows, placed by their distance from the anchor.

    ``core`` names the bytes that a block's windows have in common, ``before`` and ``after`` hold
    the others, the nearest byte lowest. ``first`` and ``last`` bound the windows of the run.
    """
    common = length - BLOCK + 1
    powers = np.multiply.accumulate(np.full(common, 0x9E3779B97F4A7C15, np.uint64))
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    edge = np.arange(BLOCK - 1)
    for batch in pieces(batches):
        texts, runs = Texts(batch.column("text")), batch.column("runs")
        flat, owner = runs.flatten(), runs.value_parent_indices().to_numpy()
        first, last, anchor = (flat.field(c).to_numpy().astype(np.int64) for c in ("first", "last", "anchor"))
        low, high = (anchor - last) // BLOCK, (anchor - first) // BLOCK
        of = np.repeat(np.arange(len(first)), high - low + 1)
        k = np.arange(len(of)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[of]
        for some in np.array_split(np.arange(len(of)), len(of) // 4096 + 1):
            run, latest = of[some], anchor[of[some]] - k[some] * BLOCK
            start, end = np.maximum(first[run], latest - BLOCK + 1), np.minimum(last[run], latest)
            base = texts.bounds[owner[run]] + latest
            core = mix((values[texts.data[base[:, None] + np.arange(common)]] * powers).sum(axis=1, dtype=np.uint64))
            edges = []
            for places, covered in ((base[:, None] - 1 - edge, latest - start), (base[:, None] + common + edge, end - latest + BLOCK - 1)):
                taken = texts.data[np.clip(places, 0, len(texts.data) - 1)].astype(np.int64) * (edge < covered[:, None])
                edges.append((taken << (8 * edge)).sum(axis=1))
            clip = ((latest - start) * BLOCK + latest - end).astype(np.uint64)
            hull = mix(mix(mix(edges[0].view(np.uint64)) + edges[1].view(np.uint64)) + clip)
            column = lambda name: batch.column(name).take(pa.array(owner[run]))
            yield pa.RecordBatch.from_arrays(
                [column("doc_id"), column("print"), pa.array(core.view(np.int64)), pa.array(hull.view(np.int64)), pa.array(start, pa.int32()),
                 pa.array(end, pa.int32()), pa.array(latest, pa.int32()), *map(pa.array, edges)],
                ["doc_id", "print", "core", "hull", "first", "last", "anchor", "before", "after"])


def _windows(blocks: DataFrame) -> DataFrame:
    """Every window of ``blocks`` as a row; ``hull`` is its bytes outside the common ones, and how many stand before."""
    single = blocks.select("doc_id", "print", "core", "before", "after", "anchor", F.explode(F.sequence("first", "last")).alias("start"))
    bytes_of = lambda side, count: f"({side} & (shiftleft(1L, 8 * ({count})) - 1))"
    return single.withColumn("ahead", F.col("anchor") - F.col("start")).selectExpr(
        "doc_id", "print", "core",
        f"shiftleft(CAST(ahead AS BIGINT), 56) | {bytes_of('before', 'ahead')} | shiftleft({bytes_of('after', f'{BLOCK - 1} - ahead')}, 8 * ahead) AS hull",
        "start AS first", "start AS last", "anchor", "false AS known")


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows under a name that only rows with equal texts have in common."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.hash("text").alias("print"), F.col("text").cast("string"))


def _with_lists(texts: DataFrame, rows: DataFrame, fields: list[str], name: str, how: str) -> DataFrame:
    """``texts`` with the sorted list of their ``rows``."""
    lists = rows.groupBy(F.col("doc_id").alias("of_doc"), F.col("print").alias("of_print")).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))
    return texts.join(lists, (F.col("doc_id") == F.col("of_doc")) & (F.col("print") == F.col("of_print")), how).drop("of_doc", "of_print")


def repeated_windows(texts: DataFrame, workspace: Workspace, length: int = LENGTH) -> DataFrame:
    """Stretches (doc_id, print, first, last) of starts in ``texts`` whose next ``length`` bytes also start elsewhere."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for owner, core, hull, first, last, anchor, known in _runs(Texts(batch.column("text")), length, hasher):
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("print").take(rows), pa.array(core.view(np.int64)), pa.array(hull.view(np.int64)),
                     *(pa.array(x, pa.int32()) for x in (first, last, anchor)), pa.array(known)],
                    ["doc_id", "print", "core", "hull", "first", "last", "anchor", "known"])

    place = ["doc_id", "print", "first", "last"]
    runs = workspace.keep(_deal(texts.mapInArrow(measure, f"{_ROW}, known boolean")).select(*place, "anchor", "whole", "mixed"), "runs")
    open_runs = _with_lists(texts, runs.where("mixed"), ["first", "last", "anchor"], "runs", "inner")
    blocks = open_runs.mapInArrow(lambda batches: _blocks(batches, length), f"{_ROW}, before long, after long").withColumn("known", F.lit(False))
    blocks = workspace.keep(_deal(blocks), "blocks")
    windows = _deal(_windows(blocks.where("mixed")), last=True)
    return runs.where("whole").select(place).union(blocks.where("whole").select(place)).union(windows.where("whole").select(place))


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts, lists = Texts(batch.column("text")), batch.column("windows")
        flat, owner = lists.flatten(), lists.value_parent_indices().to_numpy()
        start = texts.bounds[owner] + flat.field("first").to_numpy()
        end = np.maximum.accumulate(texts.bounds[owner] + flat.field("last").to_numpy() + length)
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] > end[:-1]) | (owner[1:] != owner[:-1])
        start, end, owner = start[new], end[np.append(np.flatnonzero(new)[1:], len(new)) - 1] if len(new) else end, owner[new]
        edges = np.column_stack([start, end]).ravel()
        kept = np.repeat(np.arange(len(edges) + 1) % 2 == 0, np.diff(np.concatenate([[0], edges, [len(texts.data)]])))
        removed = np.bincount(owner, end - start, texts.n).astype(np.int64)
        bounds = texts.bounds - np.concatenate([[0], np.cumsum(removed)])
        spans = pa.StructArray.from_arrays([pa.array(x - texts.bounds[owner], pa.int32()) for x in (start, end)], ["start", "end"])
        at = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts.n))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(texts.bounds)), pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans),
             pa.Array.from_buffers(pa.binary(), texts.n, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(texts.data[kept])])],
            ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, workspace: Workspace, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, the removed spans (start, end) and the bytes kept.

    All occurrences of a repeated string of ``length`` bytes go, the first included.
    """
    texts = _keyed(docs)
    marked = _with_lists(texts, repeated_windows(texts, workspace, length), ["first", "last"], "windows", "left")
    return marked.mapInArrow(
        lambda batches: _cut(batches, length), "doc_id long, n_bytes long, removed array<struct<start int, end int>>, kept binary",
    ).withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with how much of it repeats, and the checksum of the rest."""
    made = remove_repeats(read_corpus(spark, source_dir, "documents"), Workspace(spark, "repeats"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return made.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
