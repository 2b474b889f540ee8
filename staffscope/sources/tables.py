"""Reading the input tables and writing model tables.

Inputs are Parquet tables named after their content (``hr_extract``,
``extract_lines``, ``survey_responses``) inside one folder.  Outputs are
Parquet folders; a written table is read back so that later steps start from
the stored copy, which also cuts the lineage of long jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.session import run_folder, tune

EXTRACT = "hr_extract"
EXTRACT_LINES = "extract_lines"
SURVEY = "survey_responses"

# The 35 columns of the employee extract, in file order, with their types.
EXTRACT_COLUMNS = [
    ("age", "int"),
    ("attrition", "string"),
    ("business_travel", "string"),
    ("daily_rate", "int"),
    ("department", "string"),
    ("distance_from_home", "int"),
    ("education", "int"),
    ("education_field", "string"),
    ("employee_count", "int"),
    ("employee_number", "bigint"),
    ("environment_satisfaction", "int"),
    ("gender", "string"),
    ("hourly_rate", "int"),
    ("job_involvement", "int"),
    ("job_level", "int"),
    ("job_role", "string"),
    ("job_satisfaction", "int"),
    ("marital_status", "string"),
    ("monthly_income", "int"),
    ("monthly_rate", "int"),
    ("num_companies_worked", "int"),
    ("over18", "string"),
    ("over_time", "string"),
    ("percent_salary_hike", "int"),
    ("performance_rating", "int"),
    ("relationship_satisfaction", "int"),
    ("standard_hours", "int"),
    ("stock_option_level", "int"),
    ("total_working_years", "int"),
    ("training_times_last_year", "int"),
    ("work_life_balance", "int"),
    ("years_at_company", "int"),
    ("years_in_current_role", "int"),
    ("years_since_last_promotion", "int"),
    ("years_with_curr_manager", "int"),
]
EXTRACT_NAMES = [name for name, _ in EXTRACT_COLUMNS]
INTEGER_COLUMNS = [name for name, t in EXTRACT_COLUMNS if t in ("int", "bigint")]
TEXT_COLUMNS = [name for name, t in EXTRACT_COLUMNS if t == "string"]
# Load columns added to each extract row.
LOAD_COLUMNS = [("extracted_at", "timestamp"), ("source_file", "string")]

SCORES = [
    "environment_satisfaction",
    "job_involvement",
    "job_satisfaction",
    "relationship_satisfaction",
    "work_life_balance",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` of ``data_dir``; also applies the session's runtime settings."""
    tune(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee extract snapshots, one row per employee per extract run."""
    return read_table(spark, data_dir, EXTRACT)


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXTRACT_LINES)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the stored copy."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new run folder under the shared root and return the stored rows.

    Used where a job reads an intermediate result several times, or where
    values computed from the task layout must be frozen before reuse.
    """
    path = f"{run_folder(df.sparkSession, label)}/data"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``record_count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("record_count")).select(F.lit(name).alias("table_name"), "record_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
