"""Judge texts with a small convolutional network over hashed words.

Words are named by a hash of their lower-cased letters. Words that ``MIN_DOCS``
or more of the training texts hold have an embedding, all others share a zero
one. Filters of several widths slide over the whole text, the highest answer of
each filter counts, and a logistic unit weighs these. NumPy trains the network on
at most ``MAX_TRAINING`` labelled texts, picked by a hash of doc_id.

The level from which a text counts as toxic is set per language on a part of
the sample that training leaves out. The language is guessed from common
function words in the text; a language with few toxic examples takes the level
of all. Scores are shifted so that this level is 0.5.

The score depends on the text alone. A null or empty text is scored as one
without known words. Repeated rows are scored alike. Without labels of both
kinds there is nothing to learn and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.spans import Hasher, Texts, pieces, word_bytes
from kindred.llm.tables import read_corpus

MAX_TRAINING = 20_000
MIN_DOCS = 5
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
#: Texts shown to the network in training, each as often as that takes.
STEPS = 25_000
#: Toxic examples that a language needs for a level of its own.
MIN_TOXIC = 20

#: Common function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the and of to that is was for with this are be",
    "de": "der die und das ist nicht ein eine mit von auf für",
    "fr": "le les et des est une dans que pour pas sur au",
    "es": "el los y del las una por con se su para al",
}


def _names(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """32-bit names of all words, and where each text's begin."""
    starts, ends, owner = texts.runs(word_bytes(only_alphanumeric=True)[texts.data])
    words = (Hasher(lower=True)(texts.data, starts, ends) >> np.uint64(32)).astype(np.uint32)
    return words, np.searchsorted(owner, np.arange(texts.n + 1))


def _look_up(names: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each name in ``known`` (ascending) plus one; 0 where it isn't there."""
    at = np.minimum(np.searchsorted(known, names), len(known) - 1)
    return np.where(known[at] == names, at + 1, 0).astype(np.int32)


@dataclass
class Network:
    """Embeddings, filters and output weights; ``known`` names the words with an embedding."""

    known: np.ndarray
    embedding: np.ndarray = field(init=False)
    filters: list[np.ndarray] = field(init=False)
    bias: np.ndarray = field(init=False)
    out: np.ndarray = field(init=False)
    levels: np.ndarray = field(init=False)

    def __post_init__(self):
        draw = np.random.default_rng(7)
        self.embedding = draw.normal(0, 0.1, (len(self.known) + 1, DIMENSIONS)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = [draw.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.out = np.append(draw.normal(0, 0.5, len(WIDTHS) * FILTERS), 0).astype(np.float32)
        self.levels = np.zeros(len(FUNCTION_WORDS) + 1)

    def train(self, texts: list[np.ndarray], toxic: np.ndarray, rate: float = 0.2) -> None:
        """Stochastic gradient descent with per-weight steps (Adagrad) on the logistic loss."""
        pad = np.zeros(max(WIDTHS) - 1, np.int32)
        texts = [np.concatenate([t if len(t) else [0], pad]) for t in texts]
        weights = [self.embedding, *self.filters, self.bias, self.out]
        squares = [np.full_like(w, 1e-3) for w in weights]

        def step(k: int, gradient: np.ndarray) -> None:
            squares[k] += gradient * gradient
            weights[k] -= rate * gradient / np.sqrt(squares[k])

        order = np.random.default_rng(11)
        columns = np.arange(FILTERS)
        starts = np.cumsum([0, *WIDTHS])
        for _ in range(-(-STEPS // len(texts))):
            for t in order.permutation(len(texts)):
                words = texts[t]
                n = max(len(words) - len(pad), 1)
                # every word times every row of every filter, then the sums along each filter
                products = self.embedding[words] @ np.concatenate(self.filters).transpose(1, 0, 2).reshape(DIMENSIONS, -1)
                best, top = [], []
                for w, width in enumerate(WIDTHS):
                    answer = sum(products[k : k + n, (starts[w] + k) * FILTERS : (starts[w] + k + 1) * FILTERS] for k in range(width))
                    best.append(answer.argmax(0))
                    top.append(answer[best[w], columns])
                pooled = np.maximum(np.stack(top) + self.bias, 0)
                error = 1 / (1 + np.exp(-float(pooled.ravel() @ self.out[:-1] + self.out[-1]))) - toxic[t]
                back = error * self.out[:-1].reshape(pooled.shape) * (pooled > 0)
                for w, width in enumerate(WIDTHS):
                    if not back[w].any():
                        continue
                    at = words[best[w][:, None] + np.arange(width)]  # filters x width
                    to_words = back[w][:, None, None] * self.filters[w].transpose(2, 0, 1)
                    step(1 + w, (back[w][:, None, None] * self.embedding[at]).transpose(1, 2, 0))
                    known = at > 0
                    np.add.at(squares[0], at[known], to_words[known] ** 2)
                    np.add.at(self.embedding, at[known], -rate * to_words[known] / np.sqrt(squares[0][at[known]]))
                step(len(weights) - 2, back)
                step(len(weights) - 1, error * np.append(pooled, np.float32(1)))

    def logits(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The output for each text, before its language's level is taken off."""
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        total = np.full(len(sizes), self.out[-1], np.float64)
        owner_end = np.repeat(bounds[1:], sizes)
        for w, weight in enumerate(self.filters):
            answer = np.zeros((len(words), FILTERS), np.float32)
            for k in range(len(weight)):
                table = self.embedding @ weight[k]
                at = np.arange(k, len(words) + k)
                answer += table[np.where(at < owner_end, words[np.minimum(at, len(words) - 1)], 0)] if k else table[words]
            top = np.zeros((len(sizes), FILTERS), np.float32)
            if len(full):
                top[full] = np.maximum.reduceat(answer, bounds[full], axis=0)
            total += np.maximum(top + self.bias[w], 0) @ self.out[w * FILTERS : (w + 1) * FILTERS]
        return total

    def calibrate(self, logits: np.ndarray, languages: np.ndarray, toxic: np.ndarray) -> None:
        """Set each language's level to the one with the best F1 score, midway between the texts it parts."""
        def level(of: np.ndarray) -> float:
            order = np.argsort(-logits[of], kind="stable")
            value, hit = logits[of][order], np.cumsum(toxic[of][order])
            f1 = 2 * hit / (np.arange(1, len(hit) + 1) + hit[-1])
            last = np.append(value[1:] < value[:-1], True)
            best = int(np.argmax(np.where(last, f1, -1)))
            return float(value[best] + value[min(best + 1, len(value) - 1)]) / 2

        self.levels[:] = level(np.ones(len(logits), bool))
        for language in range(len(self.levels)):
            of = languages == language
            if toxic[of].sum() >= MIN_TOXIC:
                self.levels[language] = level(of)


def _function_words() -> tuple[np.ndarray, np.ndarray]:
    """Names of the function words, ascending, and the language (from 1) of each."""
    words = [(w, k) for k, some in enumerate(FUNCTION_WORDS.values(), 1) for w in some.split()]
    names, _ = _names(Texts(pa.array([w for w, _ in words])))
    order = np.argsort(names)
    return names[order], np.array([0, *(words[k][1] for k in order)])


def _languages(names: np.ndarray, bounds: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The language with most function words in each text; 0 where there are none."""
    language = table[1][_look_up(names, table[0])]
    n, kinds = len(bounds) - 1, len(FUNCTION_WORDS) + 1
    counts = np.bincount(np.repeat(np.arange(n), np.diff(bounds)) * kinds + language, minlength=n * kinds).reshape(n, kinds)
    counts[:, 0] = 0
    return counts.argmax(1)


def in_held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_network(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING) -> Network | None:
    """A network trained and calibrated on at most ``most`` rows of ``labels`` (doc_id, toxic) outside the held-out fifth."""
    picked = (
        labels.select(F.col("doc_id").cast("long").alias("labelled"), (F.col("toxic") > 0).alias("toxic"))
        .where(F.col("toxic").isNotNull() & ~in_held_out("labelled"))
        .dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(most)
    )

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            names, bounds = _names(Texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"),
                 pa.array([names[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)])], ["doc_id", "toxic", "names"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = (
        texts.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))  # at most ``most`` ids
        .select("doc_id", "toxic", "text").mapInArrow(name, "doc_id long, toxic boolean, names binary").collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["names"])))
    names = [np.frombuffer(r["names"], np.uint32) for r in rows]
    toxic = np.array([r["toxic"] for r in rows], float)
    apart = np.arange(len(rows)) % 4 == 3  # for the levels
    if len(set(toxic[~apart])) < 2 or len(set(toxic[apart])) < 2:
        return None
    del rows
    known, held_by = np.unique(np.concatenate([np.unique(x) for x in names]), return_counts=True)
    network = Network(known[held_by >= MIN_DOCS] if (held_by >= MIN_DOCS).any() else known)
    words = [_look_up(x, network.known) for x in names]
    network.train([w for w, a in zip(words, apart, strict=True) if not a], toxic[~apart])

    for_levels, logits, languages, table = np.flatnonzero(apart), [], [], _function_words()
    for k in range(0, len(for_levels), 100):  # a hundred texts at a time, to bound memory
        some = for_levels[k : k + 100]
        bounds = np.cumsum([0, *(len(names[i]) for i in some)])
        languages.append(_languages(np.concatenate([names[i] for i in some]), bounds, table))
        logits.append(network.logits(np.concatenate([words[i] for i in some]), bounds))
    network.calibrate(np.concatenate(logits), np.concatenate(languages), toxic[apart])
    return network


def _scorer(spark: SparkSession, network: Network):
    """For tasks: a function from a column of texts to their scores."""
    shipped = spark.sparkContext.broadcast((vars(network), _function_words()))

    def load():
        state, table = shipped.value
        network = Network(state["known"])
        vars(network).update(state)

        def score(column: pa.Array) -> np.ndarray:
            names, bounds = _names(Texts(column))
            level = network.levels[_languages(names, bounds, table)]
            return 1 / (1 + np.exp(np.clip(level - network.logits(_look_up(names, network.known), bounds), -500, 500)))

        return score

    return load


def score_texts(docs: DataFrame, network: Network | None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score from 0 to 1 and predicted (1 from a score of 0.5)."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if network is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    load = _scorer(docs.sparkSession, network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = load()
        for batch in pieces(batches):
            scores = scorer(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return texts.mapInArrow(score, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, network: Network | None) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below 0.5."""
    if network is None:
        return docs
    load = _scorer(docs.sparkSession, network)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = load()
        for batch in pieces(batches):
            yield batch.filter(pa.array(scorer(batch.column("text")) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def judge_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score, by a network that learns from the labelled ones."""
    docs = read_corpus(spark, source_dir, "documents")
    scores = score_texts(docs, train_network(docs, read_corpus(spark, source_dir, "labels")))
    return scores.select("doc_id", in_held_out().alias("held_out"), "score", "predicted")
