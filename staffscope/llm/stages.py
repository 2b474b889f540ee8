"""The operators as stages of a corpus pipeline: documents in, the documents to keep out.

A stage takes (spark, docs, data_dir). All of its decisions hold for whole rows: columns that
it does not know pass through unchanged, and nulls in them do not matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm import digest_index, jobs, languages, ngram_join, private_data
from staffscope.session import tune
from staffscope.sources.tables import materialize


def keep_clear_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is not clear."""
    tune(spark)
    return languages.identify(docs, jobs.LANGUAGES).where("clear").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts (but for the case of A-Z), keep the one with the largest doc_id.

    Rows without a doc_id all stay, and so do rows that share the largest one.
    """
    tune(spark)
    return _kept(docs, jobs.deduplicated)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, keep the one with the smallest doc_id."""
    tune(spark)
    return _kept(docs, ngram_join.near_duplicates)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with a placeholder for each piece of personal data; n_chars follows the new text."""
    tune(spark)
    found = private_data.with_spans(docs)
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*(new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    tune(spark)
    return jobs.packed(docs)


def _kept(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that `find` marks as kept.

    Where different texts share a doc_id, it cannot tell which of them is a copy. Every text then goes by a number of its
    own, in the order of the doc_ids.
    """
    version = F.xxhash64(digest_index.normalised()).alias("version")
    texts = docs.where("doc_id is not null").select("doc_id", version).distinct()
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _without(docs, find(docs).where("not kept"))
    numbers = materialize(texts.sort("doc_id", "version").withColumn("number", F.monotonically_increasing_id()), "stages")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", version).join(numbers, ["doc_id", "version"], "left")
    rows = materialize(rows.select("doc", F.col("number").alias("doc_id"), F.col("doc.text").alias("text")), "stages")
    return _without(rows, find(rows).where("not kept")).select("doc.*")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among `dropped`, which is stored first so that Spark knows its size."""
    return docs.join(materialize(dropped.select("doc_id").distinct(), "stages"), "doc_id", "left_anti").select(docs.columns)
