"""Streaming ingestion of survey submissions into the follow-up wave.

Submissions land as Parquet files in a folder, in any order.  Every batch is
reduced to one row per ``response_id`` and appended to the stored satisfaction
history, in the layout that all its waves share.  No submission is ever too
late: nothing is dropped by a watermark.

A batch that is interrupted runs again and adds only what the history lacks,
so a restarted query neither loses nor repeats a submission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffscope.operators.survey_history import SurveyHistory
from staffscope.operators.waves import FOLLOW_UP, follow_up_wave
from staffscope.sources.tables import SCORES

SURVEY_SCHEMA = (
    "response_id bigint, employee_number bigint, environment_satisfaction int, job_involvement int, "
    "job_satisfaction int, relationship_satisfaction int, work_life_balance int, datasurvey date, "
    "submitted_at timestamp_ntz, received_at timestamp_ntz"
)
OUTPUT_COLUMNS = ["response_id", "employee_number", *SCORES, "survey_date", "survey_type", "submitted_at", "received_at"]


def append_batch(responses: DataFrame, history: str) -> None:
    """Store the submissions of a batch that the history lacks."""
    SurveyHistory(responses.sparkSession, history).append(follow_up_wave(responses))


def start_ingest(spark: SparkSession, landing: str, history: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start the ingestion; it processes what has landed and stops (``availableNow``)."""
    stream = spark.readStream.schema(SURVEY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (
        stream.writeStream.foreachBatch(lambda rows, _: append_batch(rows, history))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_follow_up(spark: SparkSession, history: str) -> DataFrame:
    """The stored submissions of the follow-up wave."""
    return SurveyHistory(spark, history).rows().where(F.col("survey_type") == FOLLOW_UP).select(*OUTPUT_COLUMNS)


def ingest(spark: SparkSession, landing: str, history: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Run the ingestion until the landed files are processed and return the follow-up wave."""
    query = start_ingest(spark, landing, history, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_follow_up(spark, history)
