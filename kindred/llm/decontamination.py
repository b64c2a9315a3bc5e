"""Find benchmark passages in a corpus with a distributed positional inverted index.

The corpus is cut into shards of about a mebibyte of text. ``build_index`` stores
one row per shard: its documents and, for every term, the ascending positions at
which the term stands (its postings). A phrase is found in a shard by taking the
postings of its rarest term there, moved back by the term's place in the phrase,
and intersecting them with those of the next rarest terms. Terms may also have to
stand only near each other (``proximity_matches``).

Benchmark phrases are handed to the tasks in blocks of ``BLOCK`` phrases, so what
is broadcast at a time is bounded whatever the benchmark's size; each block is held
against every shard, and its hits are stored before the next block is sent. The index
is read once per block and no text is shuffled.

Words are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-
cased. Null or empty texts have no words: such documents are never hit and such
items never occur. Repeated items count as one item_id each; repeated documents
are judged row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.spans import Hasher, Texts, pieces, word_bytes
from kindred.llm.tables import Workspace, read_corpus

#: Words of a window that counts as leaked.
WINDOW = 10
#: Bytes of text in a shard of the index, about; a longer document is a shard of its own.
SHARD_BYTES = 1 << 20
#: Phrases that one pass over the index looks for.
BLOCK = 200_000
_INDEX = "shard long, doc_ids array<long>, bounds array<long>, terms binary, ends binary, positions binary"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    in_word, hasher = word_bytes(only_alphanumeric=True), Hasher(lower=True)
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(pieces(batches, most=SHARD_BYTES)):
        texts = Texts(batch.column("text"))
        starts, ends, owner = texts.runs(in_word[texts.data])
        words = hasher(texts.data, starts, ends)
        order = np.argsort(words, kind="stable")
        terms, first = np.unique(words[order], return_index=True)
        # one position is left free after each document, so that no phrase spans two
        place = np.arange(len(words)) + owner
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts.n) + 1)])
        yield pa.RecordBatch.from_arrays(
            [pa.array([task << 32 | number]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([bounds], pa.list_(pa.int64())),
             pa.array([terms.tobytes()]), pa.array([np.append(first[1:], len(words)).astype("<i4").tobytes()]),
             pa.array([place[order].astype("<i4").tobytes()])],
            ["shard", "doc_ids", "bounds", "terms", "ends", "positions"])


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (doc_id, text), a row per shard."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_index, _INDEX)


class Shard:
    """The postings of one row of the index."""

    def __init__(self, row: dict):
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.frombuffer(row["ends"], "<i4")
        self.positions = np.frombuffer(row["positions"], "<i4")
        self.bounds = np.asarray(row["bounds"])

    def ranks(self, terms: np.ndarray) -> np.ndarray:
        """Place of each term in the shard's dictionary, -1 where it has none."""
        if not len(self.terms):
            return np.full(terms.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def postings(self, rank: int) -> np.ndarray:
        return self.positions[self.ends[rank - 1] if rank else 0 : self.ends[rank]]

    def counts(self, ranks: np.ndarray) -> np.ndarray:
        return self.ends[ranks] - np.where(ranks > 0, self.ends[ranks - 1], 0)

    def phrase(self, ranks: np.ndarray) -> np.ndarray:
        """Positions at which the terms stand one after another."""
        order = np.argsort(self.counts(ranks), kind="stable")
        found = self.postings(ranks[order[0]]) - order[0]
        for k in order[1:]:
            if not len(found):
                break
            places = self.postings(ranks[k])
            at = np.minimum(np.searchsorted(places, found + k), len(places) - 1)
            found = found[places[at] == found + k]
        return found

    def near(self, ranks: np.ndarray, within: int) -> np.ndarray:
        """Positions of the rarest term that have every other term at most ``within`` words away in the same text."""
        order = np.argsort(self.counts(ranks), kind="stable")
        found = self.postings(ranks[order[0]])
        for k in order[1:]:
            places = self.postings(ranks[k])
            text = np.searchsorted(self.bounds, found, side="right")
            low = np.maximum(found - within, self.bounds[text - 1])
            high = np.minimum(found + within, self.bounds[text] - 1)
            found = found[np.searchsorted(places, high, side="right") > np.searchsorted(places, low)]
        return found


def item_phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every ``window`` consecutive words of each item (item_id, text), shorter items whole: item_ids, n, terms.

    Phrases that several items hold come once, with all their items.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_word, hasher = word_bytes(only_alphanumeric=True), Hasher(lower=True)
        for batch in pieces(batches):
            texts = Texts(batch.column("text"))
            starts, ends, owner = texts.runs(in_word[texts.data])
            words = hasher(texts.data, starts, ends)
            bounds = np.searchsorted(owner, np.arange(texts.n + 1))
            rows = [(item, words[k : min(k + window, high)].tobytes())
                    for item, low, high in zip(batch.column("item_id").to_pylist(), bounds[:-1], bounds[1:], strict=True)
                    if high > low for k in range(low, max(low, high - window) + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["item_id", "terms"])

    return (
        items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
        .mapInArrow(cut, "item_id string, terms binary")
        .groupBy("terms").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )


def _blocks(phrases: DataFrame, size: int) -> Iterator[list]:
    """The phrases in lists of at most ``size``, one list at a time on the driver."""
    block: list = []
    for row in phrases.toLocalIterator():
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def _search(index: DataFrame, phrases: list, within: int | None) -> DataFrame:
    """One pass over the index for one block of phrases."""
    terms = np.frombuffer(b"".join(p["terms"] for p in phrases), np.uint64)
    bounds = np.cumsum([0, *(len(p["terms"]) // 8 for p in phrases)])
    block = index.sparkSession.sparkContext.broadcast((terms, bounds, [p["item_ids"] for p in phrases]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, bounds, items = block.value
        for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            shard = Shard(row)
            n = len(shard.bounds) - 1
            hits: list[set] = [set() for _ in range(n)]
            names: list[set] = [set() for _ in range(n)]
            ranks = shard.ranks(terms)
            known = np.concatenate([[0], np.cumsum(ranks >= 0)])
            for p in np.flatnonzero(np.diff(known[bounds]) == np.diff(bounds)):
                of_phrase = ranks[bounds[p] : bounds[p + 1]]
                found, length = (shard.phrase(of_phrase), len(of_phrase)) if within is None else (shard.near(of_phrase, within), 1)
                owner = np.searchsorted(shard.bounds, found, side="right") - 1
                for text, first in zip(owner.tolist(), (found - shard.bounds[owner]).tolist(), strict=True):
                    hits[text].update(range(first, first + length))
                    names[text].update(items[p])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["shard"]] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(np.diff(shard.bounds) - 1, pa.int64()), pa.array([sorted(h) for h in hits], pa.list_(pa.int32())),
                 pa.array([sorted(x) for x in names], pa.list_(pa.string()))],
                ["shard", "place", "doc_id", "n_words", "hits", "item_ids"])

    return index.mapInArrow(search, "shard long, place long, doc_id long, n_words long, hits array<int>, item_ids array<string>")


def find_phrases(index: DataFrame, phrases: DataFrame, within: int | None = None, block: int = BLOCK) -> DataFrame:
    """Every indexed document with its hits: doc_id, n_words, hits (word numbers from 0), item_ids.

    A phrase matches where its words follow each other; with ``within``, where
    each of its words stands at most that many words from its rarest one, which
    is then the word that counts as hit.
    """
    passes = [_search(index, some, within).checkpoint(eager=True) for some in _blocks(phrases, block)] or [_search(index, [], within)]
    if len(passes) == 1:
        return passes[0].drop("shard", "place")
    every = passes[0]
    for more in passes[1:]:
        every = every.unionByName(more)
    union = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return every.groupBy("shard", "place", "doc_id", "n_words").agg(union("hits"), union("item_ids")).drop("shard", "place")


def search_benchmark(docs: DataFrame, items: DataFrame, workspace: Workspace) -> DataFrame:
    """The windows of ``items`` in ``docs``, by an index stored in ``workspace``."""
    return find_phrases(workspace.keep(build_index(docs), "index"), item_phrases(items))


def find_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the number of its words inside benchmark passages and the items they come from."""
    found = search_benchmark(
        read_corpus(spark, source_dir, "documents"), read_corpus(spark, source_dir, "benchmark"), Workspace(spark, "leaks"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
