"""Exact deduplication against a lasting index of text digests.

The index is a Parquet table, bucketed and sorted by digest: one row per distinct
text, with the row that represents it. A batch is first reduced to one row per digest
(partial sums on every task, so a text that fills a third of the batch costs no more than
another), then anti-joined with the index by sort-merge, and what is new is appended.
Both this and the look-up of a batch's texts read the index bucket by bucket: only the
batch's digests move between tasks, never the index.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
COLUMNS = "digest binary, keep_id {kind}, copies bigint"


def normalised(text: str = "text") -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


class DigestIndex:
    """The index in the folder `path`, which a first use creates with `buckets` buckets; later uses must give the same number."""

    def __init__(self, spark: SparkSession, path: str, buckets: int, kind: str = "bigint"):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} ({COLUMNS.format(kind=kind)}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def _stored(self) -> DataFrame:
        return self.spark.table(self.table).hint("merge")

    def append_new(self, groups: DataFrame) -> None:
        """Add the texts of `groups` (digest, keep_id, copies; a row for each text) that the index lacks."""
        new = groups.repartition(self.buckets, "digest").join(self._stored(), "digest", "left_anti")
        new.select("digest", "keep_id", "copies").repartition(self.buckets, "digest").write.insertInto(self.table)

    def find(self, groups: DataFrame) -> DataFrame:
        """The index rows of the texts of `groups`."""
        return self._stored().join(groups.select("digest").repartition(self.buckets, "digest"), "digest")


def deduplicate(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index the texts of `docs` and return `key`, keep_id, group_size, kept and text_sha256, a row for each row of `docs`.

    keep_id is the row that represents the text: the largest key among equal texts of the batch that brought it. So a
    text of an earlier batch is dropped now. group_size counts the rows of that batch with the text. Null texts equal
    empty ones. Among rows with equal keys and texts all are kept; rows with a null key are kept only where a text has
    no other. Other columns of `docs` are not read.
    """
    digests = docs.select(F.col(key).alias("id"), F.unhex(F.sha2(normalised(text), 256)).alias("digest"))
    groups = materialize(digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("copies")), "digest_groups")
    index.append_new(groups)
    found = digests.join(materialize(index.find(groups), "digest_groups"), "digest")
    return found.select(
        F.col("id").alias(key), "keep_id", F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
