"""From raw documents to training sequences: the stages in order, each on what the one before kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffscope.llm import stages
from staffscope.session import run_folder
from staffscope.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Every stage but the last returns documents with the columns that it was given.
STAGES: list[tuple[str, Stage]] = [
    ("identify languages", stages.keep_clear_languages),
    ("drop exact copies", stages.drop_copies),
    ("drop near copies", stages.drop_near_copies),
    ("remove personal data", stages.remove_personal_data),
    ("pack sequences", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of `data_dir`, storing each result before the next stage reads it."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
