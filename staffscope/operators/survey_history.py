"""The stored satisfaction history: every wave in one layout, added to by whole waves, by appends and by the stream.

The table is partitioned by `survey_type`. Besides the history's own columns each row keeps the submission that it comes
from (NULL in a baseline, which has none), so the table itself says what it already holds: an append that is repeated,
or was cut off half-way, adds only what is missing. Ids go on from the greatest stored one, and `<path>_ids` lists the
range that every append has given out.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.operators.keys import assign_keys, next_key
from staffscope.operators.waves import HISTORY_COLUMNS, label_wave
from staffscope.sources.tables import SCORES, write_partitions

ID = "satisfaction_history_id"
#: The submission that a row comes from.
SUBMISSION = {"response_id": "bigint", "submitted_at": "timestamp_ntz", "received_at": "timestamp_ntz"}
STORED_COLUMNS = [*HISTORY_COLUMNS, *SUBMISSION]


def _kind(name: str) -> str:
    if name == "survey_date":
        return "date"
    return "string" if name.endswith(("_label", "_type")) else "decimal(5,2)" if name.endswith("_pct") else "bigint" if name.endswith(("_id", "_number")) else "int"


#: Given when reading, so that files without a submission still have its columns.
SCHEMA = ", ".join(f"{c} {SUBMISSION.get(c) or _kind(c)}" for c in STORED_COLUMNS)


def numbered_rows(waves: DataFrame, start: int = 1) -> DataFrame:
    """Rows as stored: labelled, with ids from `start` on, wave after wave."""
    missing = {c: F.lit(None).cast(t) for c, t in SUBMISSION.items() if c not in waves.columns}
    rows = label_wave(waves.withColumns(missing))
    return assign_keys(rows, ["survey_type", "employee_number", "survey_date", *SCORES], ID, start).select(*STORED_COLUMNS)


class SurveyHistory:
    """The history table at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def rows(self) -> DataFrame | None:
        """All stored rows, or None before the first wave."""
        try:
            return self.spark.read.schema(SCHEMA).parquet(self.path).select(*STORED_COLUMNS)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def replace(self, waves: DataFrame) -> DataFrame:
        """Store `waves` with ids from 1 on, each in place of what its partition held; other waves stay as they are."""
        write_partitions(numbered_rows(waves), self.path, ["survey_type"])
        return self.rows()

    def append(self, responses: DataFrame) -> int:
        """Add the submissions (`follow_up_wave`) that are not stored yet, and return how many these are.

        Copies of a submission are identical, so only stored rows that were received in the same span of time are
        compared. Stored files are left as they are.
        """
        stored, start = self.rows(), 1
        if stored is not None:
            first, last = responses.agg(F.min("received_at"), F.max("received_at")).first()
            if first is None:
                return 0
            near = stored.where(F.col("received_at").between(*(F.lit(t).cast("timestamp_ntz") for t in (first, last))))
            responses, start = responses.join(near.select("response_id"), "response_id", "left_anti"), next_key(stored, ID)
        numbered_rows(responses, start).write.mode("append").partitionBy("survey_type").parquet(self.path)
        after = self.rows()
        end = start if after is None else next_key(after, ID)
        if end > start:
            ids = self.spark.createDataFrame([(start, end - 1)], "first_id bigint, last_id bigint")
            ids.withColumn("appended_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.path}_ids")
        return end - start
