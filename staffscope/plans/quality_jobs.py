"""Quality checks, loads and migrations over the raw inputs.

Covers the CSV line loader and its quarantine, structural profiling of the
extract, the timestamp-to-date migration with its loss audit, the
satisfaction-percentage backfill, and the validation of raw inputs against
the model's keys and references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffscope.functions import bands as B
from staffscope.functions.text import fold
from staffscope.functions.times import clock_micros
from staffscope.operators import model as M
from staffscope.operators import profile as Q
from staffscope.operators.roster import conflict_counts, conflicts_from, roster_candidates, roster_from, stored_roster
from staffscope.operators.waves import follow_up_wave
from staffscope.session import run_folder
from staffscope.sources import extract_csv as X
from staffscope.sources.tables import EXTRACT_NAMES, materialize, read_extract, read_extract_lines, read_survey, write_table

# Column length limits of the model's text columns.
TEXT_LIMITS = {
    "attrition": 10,
    "over_time": 10,
    "gender": 20,
    "business_travel": 50,
    "marital_status": 50,
    "department": 100,
    "job_role": 100,
    "education_field": 100,
    "over18": 5,
}


def stage_extract(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse delivered CSV lines into the typed table ``staging`` of ``folder``, and the rest into ``quarantine``.

    Fails when a file's first line is not a header.  Returns both stored tables.
    """
    split = X.split_lines(lines).persist()
    try:
        headless = X.missing_headers(split).limit(5).collect()
        if headless:
            raise ValueError(f"extract files without a header line: {[r['file_name'] for r in headless]}")
        # Parsing is a pure function of the lines, so a lost cached block is simply recomputed.
        parsed = X.parse_fields(split).persist()
        quarantine = write_table(X.rejected_lines(parsed), f"{folder}/quarantine")
        staging = write_table(X.accepted_rows(parsed), f"{folder}/staging")
        parsed.unpersist()
    finally:
        split.unpersist()
    return staging, quarantine


def load_extract_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV lines as typed staging rows, read back as stored; lines that cannot be loaded are quarantined."""
    return stage_extract(read_extract_lines(spark, data_dir), run_folder(spark, "staging"))[0]


def extract_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that cannot be loaded, with ``field_count`` or ``bad_integer`` as the reason."""
    return X.load_typed(read_extract_lines(spark, data_dir))[1]


def load_extract_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.load_inferred(read_extract_lines(spark, data_dir))


def time_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.time_component_audit(read_extract(spark, data_dir), "employee_number", "extracted_at")


def narrow_timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate ``extracted_at`` to a date, after auditing the time of day it drops.

    The audit's row count is recorded beside the migrated table; the new
    table is written to a new location and its column type verified.
    Running it on its own output changes nothing.
    """
    extract = read_extract(spark, data_dir)
    folder = run_folder(spark, "narrow_extracted_at")
    write_table(Q.time_component_audit(extract, "employee_number", "extracted_at"), f"{folder}/audit")
    migrated = write_table(narrow_to_date(extract, "extracted_at"), f"{folder}/hr_extract")
    if dict(migrated.dtypes)["extracted_at"] != "date":
        raise TypeError("extracted_at was not migrated to a date")
    return migrated


def narrow_to_date(df: DataFrame, col: str) -> DataFrame:
    """``df`` with ``col`` replaced by its calendar date, in place and idempotent."""
    return df.withColumn(col, F.to_date(F.col(col)))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.date_range(read_extract(spark, data_dir), "extracted_at")


def extract_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct employees and distinct leavers per extract file."""
    e = read_extract(spark, data_dir)
    per_employee = e.groupBy("source_file", "employee_number").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(fold("attrition") == "yes", 1).otherwise(0)).alias("_leaver"),
        F.min("extracted_at").alias("_first"),
        F.max("extracted_at").alias("_last"),
    )
    return per_employee.groupBy("source_file").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count("employee_number").alias("employees"),
        F.sum("_leaver").cast("long").alias("leavers"),
        F.min("_first").alias("first_extracted_at"),
        F.max("_last").alias("last_extracted_at"),
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.table_profile(read_extract(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_values(read_extract(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_rows(read_extract(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.constant_columns(read_extract(spark, data_dir))


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.drop_constant_columns(read_extract(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each source column of the extract (from its schema, independent of the values)."""
    columns = [c for c in read_extract(spark, data_dir).columns if c in EXTRACT_NAMES]
    return spark.createDataFrame([(c, Q.column_role(c)) for c in columns], "column_name string, role string")


def constraint_violations(spark: SparkSession, data_dir: str, candidates: DataFrame | None = None) -> DataFrame:
    """Count violations of the model's rules in the raw inputs; one row per rule, always all seven.

    ``candidates``, when given, are the stored ``roster_candidates`` of the extract.
    """
    if candidates is None:
        checked = list(dict.fromkeys(["employee_number", "age", "job_role", "job_level", *TEXT_LIMITS]))
        candidates = materialize(roster_candidates(read_extract(spark, data_dir), checked), "roster_candidates")
    r = roster_from(candidates)
    responses = follow_up_wave(read_survey(spark, data_dir))
    too_long = reduce(lambda a, b: a | b, [F.length(c) > n for c, n in TEXT_LIMITS.items()])

    def count(df: DataFrame, rule: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(rule).alias("rule"), "n")

    parts = [
        count(conflicts_from(candidates), "tied_extract_rows"),
        count(r.where(F.col("age").isNull()), "age_null"),
        count(r.where(F.coalesce(too_long, F.lit(False))), "text_too_long"),
        count(r.where(F.col("job_role").isNotNull() & F.col("job_level").isNull()), "role_level_null"),
        count(responses.join(r.select("employee_number"), "employee_number", "left_anti"), "survey_unknown_employee"),
        count(
            responses.groupBy("employee_number").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1),
            "survey_repeat_employee",
        ),
        count(read_survey(spark, data_dir).dropDuplicates(["response_id"]).where(F.col("datasurvey").isNull()), "survey_date_null"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def satisfaction_v1(roster: DataFrame) -> DataFrame:
    """The satisfaction fact as first deployed, before the environment percentage existed."""
    return M.fact_satisfaction(roster).drop("environment_satisfaction_pct")


def add_column_backfill(df: DataFrame, name: str, value, where) -> DataFrame:
    """``df`` with ``name`` set to ``value`` where ``where`` holds, else NULL; replaces an existing column."""
    return df.withColumn(name, F.when(where, value))


def backfill_environment_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``environment_satisfaction_pct`` to the deployed satisfaction table.

    Writes the first-deployed table, rewrites it to a new location with the
    backfilled column, checks the column is a nullable decimal(5,2), and
    writes the distribution and summary reports beside it.
    """
    folder = run_folder(spark, "backfill_environment_pct")
    deployed = write_table(satisfaction_v1(stored_roster(read_extract(spark, data_dir), M.SATISFACTION_SOURCES)), f"{folder}/f_satisfaction_v1")
    score = F.col("environment_satisfaction")
    migrated = add_column_backfill(deployed, "environment_satisfaction_pct", B.scale_to_percent(score), score.isNotNull())
    stored = write_table(migrated, f"{folder}/f_satisfaction_v2")
    field = stored.schema["environment_satisfaction_pct"]
    if field.dataType.simpleString() != "decimal(5,2)" or not field.nullable:
        raise TypeError(f"unexpected type for environment_satisfaction_pct: {field}")
    write_table(scale_distribution_of(stored), f"{folder}/scale_distribution")
    write_table(percent_metric_summary_of(stored), f"{folder}/percent_metric_summary")
    return stored.select("employee_number", "environment_satisfaction", "environment_satisfaction_pct")


def scale_distribution_of(sat: DataFrame) -> DataFrame:
    return sat.groupBy("environment_satisfaction", "environment_satisfaction_pct", "environment_satisfaction_label").agg(
        F.count(F.lit(1)).alias("total")
    )


def percent_metric_summary_of(sat: DataFrame) -> DataFrame:
    cols = ["job_satisfaction_pct", "environment_satisfaction_pct"]
    aggs = []
    for c in cols:
        aggs += [
            F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double")).alias(f"{c}_avg"),
            F.min(c).alias(f"{c}_min"),
            F.max(c).alias(f"{c}_max"),
        ]
    one = sat.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("metric"),
                F.col(f"{c}_avg").alias("avg_pct"),
                F.col(f"{c}_min").alias("min_pct"),
                F.col(f"{c}_max").alias("max_pct"),
            )
            for c in cols
        ]
    )
    return one.select(F.inline(rows))


def scale_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return scale_distribution_of(M.fact_satisfaction(stored_roster(read_extract(spark, data_dir), M.SATISFACTION_SOURCES)))


def percent_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return percent_metric_summary_of(M.fact_satisfaction(stored_roster(read_extract(spark, data_dir), M.SATISFACTION_SOURCES)))


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees left out of the roster because distinct rows tie at their latest extract time."""
    return conflict_counts(read_extract(spark, data_dir))


def survey_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions per whole day between submission and arrival, and the share that has arrived by then."""
    rows = read_survey(spark, data_dir).dropDuplicates(["response_id"])
    delay = F.floor((clock_micros(F.col("received_at")) - clock_micros(F.col("submitted_at"))) / 86_400_000_000).cast("int")
    days = rows.groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("submissions"))
    so_far = F.sum("submissions").over(Window.orderBy("delay_days"))  # over one row per day of delay
    return days.withColumn("share_within", so_far / F.sum("submissions").over(Window.partitionBy()))
