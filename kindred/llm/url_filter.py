"""Allow or block URLs: by rules for hosts and paths, else by a learned model.

A rule is a host and the start of a path, as in ``example.org/es/``. It fits the
host and all its subdomains; of several that fit, the longest decides. URLs that
no rule fits are judged by a logistic regression on hashed character n-grams of
host and path, trained on a small table of labelled URLs.

The host is what follows the first ``://``, A-Z lower-cased; a URL that is null or
has no ``://`` has an empty host and path, is fitted by no rule and judged by the
model's bias. Repeated rows are judged one by one. An empty table of labels, or
one with a single label, blocks nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules in order of no importance: the longest that fits decides.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
SIZES = (3, 4, 5)
FEATURES = 1 << 15
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null where none does."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(slash + of_path)
        found, verdict = F.when(fits, F.lit(rule)).otherwise(found), F.when(fits, F.lit(decision)).otherwise(verdict)
    return found, verdict


def _with_ngrams(urls: DataFrame) -> DataFrame:
    """``urls`` with the character n-grams of host and path as ``ngrams``."""
    text = F.concat(F.lit("^"), F.col("host"), F.col("path"), F.lit("$"))
    grams = [
        F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda at, n=n: F.substring(text, at, n)))
        .otherwise(F.array().cast("array<string>")) for n in SIZES
    ]
    return urls.withColumn("ngrams", F.concat(*grams))


def train_model(labelled: DataFrame) -> PipelineModel | None:
    """A model of ``labelled`` (url, blocked), a table small enough to pass over many times; None without both labels."""
    host, path = split_url(F.col("url"))
    rows = _with_ngrams(labelled.where("blocked IS NOT NULL").select(
        host.alias("host"), path.alias("path"), F.col("blocked").cast("int").cast("double").alias("label"))).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return Pipeline(stages=[
            HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(regParam=0.01, maxIter=50, standardization=False),
        ]).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict and the model's score."""
    host, path = split_url(F.col("url"))
    urls = pages.select(F.col("page_id"), host.alias("host"), path.alias("path"))
    model = train_model(labelled)
    if model is None:
        scored = urls.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(_with_ngrams(urls)).withColumn("score", vector_to_array("probability")[1])
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_model).alias("verdict"), "score")
