"""Join documents whose sets of word n-grams have a high Jaccard similarity.

The sets form a sparse matrix of documents by n-grams. Few n-grams part two similar
sets, so documents are compared only where whole groups of n-grams agree:

1. Documents with equal sets are one row (``fingerprints``).
2. A hash deals each set's n-grams out over more parts than n-grams may part it from
   a similar set, so similar sets have parts in common. Each set is filed under its
   fullest parts, as many as it takes for one of them to be common (``Parts``).
3. Rows filed under the same part are candidates, unless their sizes or bitmaps rule
   a link out (``_can_link``). The others are counted over their whole sets.

A part that many near copies hold would give all their pairs. So every row is first
compared with one other row only, of those that come first in its parts; then with
others that a hash picks (``PIVOTS``). The links found join most near copies. A last
pass takes just the pairs that no links connect yet. Every link between different
components is still found, so components are exact.

Words are runs of non-blank characters, A-Z lower-cased. A document of fewer
than ``n`` words has one n-gram, all of them; one without words, or with a null
text, has none and is linked with nothing. Repeated rows are equal documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.llm.components import connected_components
from kindred.llm.spans import Hasher, Texts, mix, ngrams, pack, pieces, unpack, word_bytes
from kindred.llm.tables import Workspace, read_corpus

N = 3
#: Linked are sets whose intersection is at least this percentage of their union.
PERCENT = 90
#: 64-bit numbers in a set's bitmap.
BITMAP = 8
#: Rows per part, besides the first, with which others are compared before all pairs are.
PIVOTS = 2


def _sets(texts: Texts, hasher: Hasher, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts, text by text in ascending order, and where each text's begin."""
    starts, ends, owner = texts.runs(word_bytes()[texts.data])
    words = hasher(texts.data, starts, ends)
    grams, first = ngrams(words, owner, n)
    of = owner[first]
    counts = np.bincount(owner, minlength=texts.n)
    for size in range(1, n):  # short texts are one n-gram
        short, at = ngrams(words, owner, size)
        whole = counts[owner[at]] == size
        grams, of = np.concatenate([grams, short[whole]]), np.concatenate([of, owner[at][whole]])
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], np.searchsorted(of[new], np.arange(texts.n + 1))


class Parts:
    """Names parts of n-gram sets such that any two similar, unequal sets have a name in common.

    Sets are dealt out by size classes: over the same parts as the sets of their own
    class, and of the next one where a similar set may belong to it. Where two sets
    differ by d n-grams, all but d parts are equal. Of these, the one that comes last
    in an order by content has all the others before it, in both sets. So a set may
    leave out its first parts, which hold the fewest n-grams and say the least.
    """

    def __init__(self, percent: int):
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
        self.percent, self.edges = percent, np.array(edges)
        # a tenth more parts than needed, so that those with next to nothing in them can be left out
        self.number = self._apart(self.edges[1:] - 1, self.edges[1:] - 1) * 11 // 10 + 3

    def _apart(self, size: np.ndarray, other: np.ndarray) -> np.ndarray:
        """By how many n-grams two similar sets of these sizes differ at most."""
        return (size + other) * (100 - self.percent) // (100 + self.percent)

    def __call__(self, grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The names of all sets' parts, set by set, and how many each set has."""
        sizes = np.diff(bounds)
        own = np.searchsorted(self.edges, sizes, side="right") - 1
        of, spread = np.repeat(np.arange(len(sizes)), sizes), mix(grams ^ np.uint64(3))
        content, names, owners = mix(grams ^ np.uint64(4)), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        step = 0
        while True:
            size_class = own + step
            member = (sizes > 0) & (100 * sizes >= self.percent * self.edges[size_class])
            if not member.any():
                break
            apart = self._apart(sizes, np.minimum(100 * sizes // self.percent, self.edges[size_class + 1] - 1))
            member &= apart > 0  # sets that can't differ are equal
            number = np.where(member, self.number[size_class], 0)
            begin = np.cumsum(number) - number
            here = member[of]
            slot = begin[of[here]] + (spread[here] % number[of[here]].astype(np.uint64)).astype(np.int64)
            total = int(number.sum())
            owner = np.repeat(np.arange(len(sizes)), number)
            held = np.bincount(slot, minlength=total)
            halves = [np.bincount(slot, weights=half.astype(np.float64), minlength=total).astype(np.uint64)
                      for half in (content[here] & np.uint64(0xFFFFFFFF), content[here] >> np.uint64(32))]
            place = np.arange(total) - begin[owner]
            name = mix(mix(halves[0] + (halves[1] << np.uint64(32))) + (size_class[owner].astype(np.uint64) << np.uint64(40)) + place.astype(np.uint64))
            order = np.lexsort((name, held, owner))
            kept = order[place >= (number - apart - 1)[owner]]
            names.append(name[kept])
            owners.append(owner[kept])
            step += 1
        owner = np.concatenate(owners)
        return np.concatenate(names)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def fingerprints(texts: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """Per document its set's size, fingerprint, bitmap and the parts under which it is filed."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts = Hasher(lower=True), Parts(percent)
        for batch in pieces(batches):
            grams, bounds = _sets(Texts(batch.column("text")), hasher, n)
            sizes = np.diff(bounds)
            of = np.repeat(np.arange(len(sizes)), sizes)
            bit = mix(grams ^ np.uint64(5)) % np.uint64(64 * BITMAP)
            odd = np.bincount(of * 64 * BITMAP + bit.astype(np.int64), minlength=len(sizes) * 64 * BITMAP) & 1
            bitmap = np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(salt)))]) for salt in (1, 2)]
            prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
            names, counts = parts(grams, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(p) for p in prints),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(names.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BITMAP, pa.int32()), pa.array(bitmap))],
                ["doc_id", "size", "print_a", "print_b", "parts", "bitmap"])

    return texts.mapInArrow(measure, "doc_id long, size long, print_a long, print_b long, parts array<long>, bitmap array<long>")


def _can_link(percent: int) -> Column:
    """False where the sizes or bitmaps of ``a`` and ``b`` show that the sets differ too much.

    A bit is the parity of the n-grams that fall on it, so every bit in which two
    bitmaps differ stands for at least one n-gram that only one of the sets has.
    """
    apart = sum((F.bit_count(F.col("a_bitmap")[k].bitwiseXOR(F.col("b_bitmap")[k])) for k in range(BITMAP)), F.lit(0))
    sizes = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
    return sizes & (apart * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent))


def _one_each(pairs: DataFrame) -> DataFrame:
    """For each ``a`` the ``b`` with which it has most parts in common, from a row per common part."""
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n")).groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))


def _links(pairs: DataFrame, texts: DataFrame, workspace: Workspace, name: str, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar, counted over their whole sets.

    Sets are kept with 48 bits of each n-gram's hash, a third less to store and
    shuffle; two n-grams of a pair of sets share them with a chance of 2^-48.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True)
        for batch in pieces(batches):
            grams, bounds = _sets(Texts(batch.column("text")), hasher, n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([pack(grams[a:b] >> np.uint64(16)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())], ["doc_id", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for mine, other in zip(batch.column("a_grams"), batch.column("b_grams"), strict=True):
                x, y = unpack(mine.as_py()), unpack(other.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    pairs = workspace.keep(pairs.select("a", "b"), f"{name}-pairs")
    wanted = workspace.keep(pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct(), f"{name}-wanted")
    sets = workspace.keep(
        texts.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi").mapInArrow(gather, "doc_id long, grams binary").dropDuplicates(["doc_id"]),
        f"{name}-sets")
    side = lambda c: sets.select(F.col("doc_id").alias(f"{c}_id"), F.col("grams").alias(f"{c}_grams"))
    return pairs.join(side("a"), F.col("a") == F.col("a_id")).join(side("b"), F.col("b") == F.col("b_id")).select(
        "a", "b", "a_grams", "b_grams").mapInArrow(compare, "a long, b long")


def _open_entries(shared: DataFrame, rows: DataFrame, components: DataFrame) -> DataFrame:
    """The entries of parts whose rows aren't in one component yet, with component and bitmap."""
    labelled = shared.join(components, F.col("row") == F.col("member"), "left").select(
        "part", "row", "size", F.coalesce("component", "row").alias("component"))
    mixed = labelled.groupBy(F.col("part").alias("mixed")).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    bitmaps = rows.select(F.col("row").alias("of_row"), "bitmap")
    return labelled.join(mixed, F.col("part") == F.col("mixed"), "left_semi").join(bitmaps, F.col("row") == F.col("of_row")).drop("of_row")


def _side(entries: DataFrame, side: str) -> DataFrame:
    """``entries`` with columns named for one side of a pair."""
    return entries.select("part", *(F.col(x).alias(f"{side}_{x}" if x != "row" else side) for x in ("row", "size", "component", "bitmap")))


def join_similar(docs: DataFrame, workspace: Workspace, n: int = N, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the least doc_id that links reach."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    measured = workspace.keep(fingerprints(texts, n, percent), "fingerprints")

    key = ["size", "print_a", "print_b"]
    rows = workspace.keep(measured.where("size > 0").groupBy(*key).agg(F.min("doc_id").alias("row"), F.first("parts").alias("parts"), F.first("bitmap").alias("bitmap")), "rows")
    in_part = Window.partitionBy("part").orderBy("size", "row")
    shared = workspace.keep(
        rows.select("row", "size", F.explode("parts").alias("part"))
        .withColumn("first", F.first("row").over(in_part)).withColumn("next", F.lead("row").over(in_part))
        .where("first <> row OR next IS NOT NULL").drop("next"),
        "shared")

    measures = lambda c: rows.select(F.col("row").alias(f"{c}_row"), F.col("size").alias(f"{c}_size"), F.col("bitmap").alias(f"{c}_bitmap"))
    with_first = _one_each(shared.where("first <> row").select(F.col("row").alias("a"), F.col("first").alias("b")))
    likely = with_first.join(measures("a"), F.col("a") == F.col("a_row")).join(measures("b"), F.col("b") == F.col("b_row")).where(_can_link(percent))
    links = workspace.keep(_links(likely, texts, workspace, "first", n, percent), "first-links")
    found = connected_components(links, workspace, "first-components")

    for turn in range(PIVOTS):
        entries = workspace.keep(_open_entries(shared, rows, found), f"open-{turn}")
        chosen = F.min(F.struct(F.xxhash64("row", F.lit(turn)), "row", "size", "component", "bitmap"))
        pivots = entries.groupBy("part").agg(chosen.alias("pivot")).select("part", "pivot.*")
        tried = _side(entries, "a").join(_side(pivots, "b"), "part").where("a_component <> b_component").where(_can_link(percent))
        more = workspace.keep(_links(_one_each(tried), texts, workspace, f"pivot-{turn}", n, percent), f"pivot-{turn}-links")
        if more.isEmpty():
            break
        links = links.unionByName(more)
        found = connected_components(links, workspace, f"pivot-{turn}-components")

    entries = workspace.keep(_open_entries(shared, rows, found), "open")
    across = _side(entries, "a").join(_side(entries, "b"), "part").where(
        "a_component <> b_component AND (a_size < b_size OR (a_size = b_size AND a < b))").where(_can_link(percent))
    more = workspace.keep(_links(across.select("a", "b").distinct(), texts, workspace, "last", n, percent), "last-links")
    every = connected_components(links.unionByName(more), workspace, "components")

    classes = rows.join(every, F.col("row") == F.col("member"), "left").select(
        *(F.col(k).alias(f"row_{k}") for k in key), F.coalesce("component", "row").alias("component_id"))
    same = (F.col("size") == F.col("row_size")) & (F.col("print_a") == F.col("row_print_a")) & (F.col("print_b") == F.col("row_print_b"))
    return measured.join(classes, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def group_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return join_similar(read_corpus(spark, source_dir, "documents"), Workspace(spark, "near-copies"))
