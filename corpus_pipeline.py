"""From raw documents to token files, in stages that each read what the last one wrote.

Every stage takes (spark, docs, source_dir) and returns a DataFrame; all but the
last return the columns of ``docs``. ``run`` writes each stage's result to the
shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.decontamination import search_benchmark
from kindred.llm.mixing import mix_sources, mixed_documents
from kindred.llm.ngram_join import join_similar
from kindred.llm.tables import Workspace, read_corpus
from kindred.llm.token_records import default_tokenizer, read_records, write_records
from kindred.llm.toxicity import train_network, without_toxic

#: Texts that one batch carries between Spark and Python.
BATCH_ROWS = 1000


def _bound_batches(spark: SparkSession) -> None:
    """Limits the session's Arrow batches to ``BATCH_ROWS``, unless it asks for smaller ones.

    Spark's default of 10,000 rows is made for numbers. Of texts it takes tens of MB, several times in every task.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_corpus_row``, which only rows of equal doc_id and text share; so a missing or repeated doc_id does no harm."""
    return docs.withColumn("_corpus_row", F.xxhash64("doc_id", "text"))


def _as_ids(named: DataFrame) -> DataFrame:
    """The rows as operators read them, under their ``_corpus_row``."""
    return named.withColumn("doc_id", F.col("_corpus_row")).drop("_corpus_row")


def _without(named: DataFrame, ids: DataFrame, workspace: Workspace) -> DataFrame:
    """The rows of ``named`` that are not among ``ids`` (doc_id).

    The ids are written first, so Spark knows their size when it plans the join, and moves texts only if they are many.
    """
    gone = workspace.keep(ids.select(F.col("doc_id").alias("_gone")).distinct(), "gone")
    return named.join(gone, F.col("_corpus_row") == F.col("_gone"), "left_anti")


def _once(named: DataFrame, workspace: Workspace) -> DataFrame:
    """One of each set of equal rows. Texts are moved for rows that do repeat, for others only if there are very many such."""
    again = workspace.keep(named.groupBy(F.col("_corpus_row").alias("_again")).count().where("count > 1").select("_again"), "again")
    repeats = F.col("_corpus_row") == F.col("_again")
    return named.join(again, repeats, "left_anti").unionByName(named.join(again, repeats, "left_semi").dropDuplicates(["_corpus_row"]))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity network doesn't reject.

    Each row is judged by its text alone, repeated rows alike. Null and empty texts get a score like any other.
    """
    _bound_batches(spark)
    return without_toxic(docs, train_network(docs, read_corpus(spark, source_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies the document with the least doc_id.

    Near copies have 5-word n-grams of which 80% are common to both, as when one word in 45 differs.
    Of equal rows one stays too. A row without a doc_id stays only if the whole group has none. Texts
    without words are no copies of each other.
    """
    _bound_batches(spark)
    named, workspace, scratch = _named(docs), Workspace(spark, "unlike"), Workspace(spark, "near-copies")
    groups = join_similar(_as_ids(named), scratch, n=5, percent=80)
    members = groups.withColumnRenamed("doc_id", "member").join(named.select("_corpus_row", "doc_id"), F.col("member") == F.col("_corpus_row"))
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "member"))
    stays = members.groupBy("component_id").agg(least["member"].alias("stays"), F.count("*").alias("n")).where("n > 1")
    gone = members.join(stays, "component_id").where("member <> stays").select(F.col("member").alias("doc_id"))
    left = _without(named, gone, workspace)
    scratch.discard()
    return _once(left, workspace).drop("_corpus_row")


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    Repeated rows are judged alike; null and empty texts hold none, and items without words are in no document.
    """
    _bound_batches(spark)
    named, scratch = _named(docs), Workspace(spark, "leaks")
    found = search_benchmark(_as_ids(named), read_corpus(spark, source_dir, "benchmark"), scratch)
    left = _without(named, found.where(F.size("hits") > 0), Workspace(spark, "unleaked"))
    scratch.discard()
    return left.drop("_corpus_row")


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, the last of each source cut short.

    Equal rows count as one document. A null source is a source of its own. Texts without words add
    nothing to a source and are left out.
    """
    named = _once(_named(docs), Workspace(spark, "mix"))
    return mixed_documents(named, mix_sources(_as_ids(named)), key="_corpus_row").drop("_corpus_row")


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files.

    Rows are written in order of doc_id, those without one first; repeated rows get a record each, and a
    null or empty text one with the end id alone.
    """
    _bound_batches(spark)
    return read_records(write_records(docs, default_tokenizer(), Workspace(spark, "tokens")))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents under ``source_dir``."""
    workspace, docs = Workspace(spark, "corpus"), read_corpus(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = workspace.keep(stage(spark, docs, source_dir), f"stage-{number}")
    return docs
