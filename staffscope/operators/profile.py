"""Profiling and data-quality checks.

Each check is one aggregate over the table (or one anti join for reference
rules), whatever the number of columns: per-column statistics are computed
side by side in a single ``agg`` and then turned into rows with ``inline``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType

from staffscope.functions.times import micros_of_day
from staffscope.sources.tables import EXTRACT_NAMES, materialize


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, row and non-NULL counts, distinct count, min and max as text.

    Counts, minima and maxima come from one aggregate over the typed
    columns.  Distinct counts come from ``(column, value as text)`` pairs
    grouped once and counted per column, which avoids one distinct
    aggregation per column; the text form is exact for every type here.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"_nn{i}"), F.min(c).cast("string").alias(f"_mn{i}"), F.max(c).cast("string").alias(f"_mx{i}")]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("row_count"),
                F.col(f"_nn{i}").alias("non_null_count"),
                F.col(f"_mn{i}").alias("min_value"),
                F.col(f"_mx{i}").alias("max_value"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    summary = one.select(F.inline(rows))
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("string").alias("v")) for f in df.schema.fields])
    distinct = (
        df.select(F.inline(pairs)).where(F.col("v").isNotNull()).select("column_name", "v").distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    out = summary.join(distinct, "column_name", "left")
    return out.select(
        "position", "column_name", "data_type", "row_count", "non_null_count",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"), "min_value", "max_value",
    )


def missing_values(df: DataFrame) -> DataFrame:
    """NULL count of each column that has any, plus a ``*`` row with the total over all cells."""
    names = df.columns
    one = df.agg(*[F.count_if(_is_missing(df, n)).alias(n) for n in names])
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("n_missing")) for n in names])
    per_column = one.select(F.inline(rows))
    total = one.select(F.lit("*").alias("column_name"), reduce(lambda a, b: a + b, [F.col(f"`{n}`") for n in names]).alias("n_missing"))
    return per_column.where(F.col("n_missing") > 0).unionByName(total)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row exactly: rows minus distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with exactly one distinct value, NULL counting as a value.

    A column is constant when it is all NULL, or has no NULL and its least
    and greatest values are equal; one aggregate, no distinct counting.
    """
    aggs = []
    for i, n in enumerate(df.columns):
        c = F.col(f"`{n}`")
        aggs += [F.count(c).alias(f"_nn{i}"), (F.min(c) == F.max(c)).alias(f"_eq{i}")]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    flags = []
    for i, n in enumerate(df.columns):
        all_null = F.col(f"_nn{i}") == 0
        single = (F.col(f"_nn{i}") == F.col("_rows")) & F.coalesce(F.col(f"_eq{i}"), F.lit(False))
        flags.append(F.struct(F.lit(n).alias("column_name"), ((F.col("_rows") > 0) & (all_null | single)).alias("_const")))
    return one.select(F.inline(F.array(*flags))).where("_const").select("column_name")


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """``df`` without its constant columns (runs one aggregate to find them)."""
    constant = [r["column_name"] for r in constant_columns(df).collect()]
    return df.drop(*constant)


# Roles of the extract columns for the exploratory statistics.
CATEGORICAL = [
    "attrition",
    "gender",
    "department",
    "marital_status",
    "job_role",
    "job_level",
    "job_satisfaction",
    "work_life_balance",
    "performance_rating",
]
OTHER = ["business_travel", "education_field", "over18", "over_time"]
NUMERIC = [c for c in EXTRACT_NAMES if c not in CATEGORICAL and c not in OTHER]


def column_role(name: str) -> str:
    if name in CATEGORICAL:
        return "categorical"
    if name in OTHER:
        return "other"
    return "numeric"


def mark_roles(df: DataFrame) -> DataFrame:
    """``df`` with each extract column's role (numeric, categorical, other) kept in its field metadata."""
    out = df
    for name in df.columns:
        if name in EXTRACT_NAMES:
            out = out.withMetadata(name, {**df.schema[name].metadata, "role": column_role(name)})
    return out


def select_by_role(df: DataFrame, role: str, exclude: list[str] | None = None) -> DataFrame:
    """The columns of ``df`` whose role is ``role`` (from field metadata, else from the extract's roles)."""
    keep = []
    for f in df.schema.fields:
        r = f.metadata.get("role") or (column_role(f.name) if f.name in EXTRACT_NAMES else None)
        if r == role and f.name not in (exclude or []):
            keep.append(f.name)
    return df.select(*keep)


def time_component_audit(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows whose timestamp carries a time of day, with the microseconds a date would lose."""
    t = F.col(ts)
    day = F.to_date(t)
    lost = micros_of_day(t)
    out = df.select(key, t.alias(ts), day.alias(f"{ts.replace('_at', '')}_date"), lost.alias("time_lost"))
    return out.where(t.isNotNull() & (F.col("time_lost") != 0))


def date_range(df: DataFrame, col: str) -> DataFrame:
    d = F.to_date(F.col(col))
    return df.agg(F.count(d).alias("n"), F.min(d).alias("first"), F.max(d).alias("last"))


def model_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, uniqueness and reference rules of the stored model; one row per rule."""
    checks: list[DataFrame] = []

    def dup(name: str, table: str, cols: list[str]) -> None:
        t = tables[table]
        g = t.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
        checks.append(g.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("rule"), "n"))

    def orphan(name: str, table: str, col: str, parent: str, parent_col: str) -> None:
        child = tables[table].where(F.col(col).isNotNull()).select(F.col(col).alias("_k"))
        keys = tables[parent].select(F.col(parent_col).alias("_k"))
        missing = child.join(keys, "_k", "left_anti")
        checks.append(missing.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("rule"), "n"))

    dup("d_department_pk", "d_department", ["department_id"])
    dup("d_department_name_unique", "d_department", ["department_name"])
    dup("d_job_role_pk", "d_job_role", ["job_role_id"])
    dup("d_employee_pk", "d_employee", ["employee_number"])
    dup("d_education_pk", "d_education", ["education_id"])
    dup("f_employee_movement_pk", "f_employee_movement", ["employee_movement_id"])
    dup("f_satisfaction_pk", "f_satisfaction", ["satisfaction_id"])
    orphan("movement_role_fk", "f_employee_movement", "job_role_id", "d_job_role", "job_role_id")
    orphan("movement_department_fk", "f_employee_movement", "department_id", "d_department", "department_id")
    orphan("movement_employee_fk", "f_employee_movement", "employee_number", "d_employee", "employee_number")
    orphan("education_employee_fk", "d_education", "employee_number", "d_employee", "employee_number")
    orphan("satisfaction_employee_fk", "f_satisfaction", "employee_number", "d_employee", "employee_number")
    return _union(checks)


def level_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: the rows with each value, the missing ones, and for texts the least and greatest length.

    All columns are counted in one pass, and everything else follows from the stored counts. A column
    without any value has a row of 0 missing and lengths that are NULL.
    """
    text = [c for c in columns if dict(df.dtypes)[c] == "string"]
    cells = F.array(*(F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("level")) for c in columns))
    counts = df.select(F.inline(cells)).groupBy("variable", "level").agg(F.count(F.lit(1)).alias("value"))
    counts = materialize(counts, "level_counts")
    levels = counts.where("level is not null").select("variable", F.lit("count").alias("statistic"), "level", "value")
    length = F.when(F.col("variable").isin(text), F.length("level")).cast("bigint")
    rest = counts.groupBy("variable").agg(F.sum(F.when(F.col("level").isNull(), F.col("value"))).alias("missing"), F.min(length).alias("low"), F.max(length).alias("high"))
    names = df.sparkSession.createDataFrame([(c, c in text) for c in columns], "variable string, is_text boolean")
    found = [F.struct(F.lit(s).alias("statistic"), v.alias("value")) for s, v in (
        ("missing", F.coalesce("missing", F.lit(0))), ("min_length", F.col("low")), ("max_length", F.col("high")))]
    rest = names.join(rest, "variable", "left").select("variable", F.inline(F.when(F.col("is_text"), F.array(*found)).otherwise(F.array(found[0]))))
    return levels.unionByName(rest, allowMissingColumns=True)


def column_catalog(tables: dict[str, DataFrame], pattern: str = "%") -> DataFrame:
    """Columns of stored tables whose name matches `pattern`, in which `%` stands for any text and case doesn't matter.

    Type, precision and scale come from the schema; the longest text and whether there are NULLs from one pass over the
    matching columns of each table.
    """
    wanted = re.compile(".*".join(map(re.escape, pattern.split("%"))), re.IGNORECASE | re.DOTALL)
    digits = {"int": (10, 0), "bigint": (19, 0)}
    parts = []
    for name, table in tables.items():
        fields = [f for f in table.schema if wanted.fullmatch(f.name)]
        if not fields:
            continue
        longest = [F.max(F.length(f.name)) if isinstance(f.dataType, StringType) else F.lit(None).cast("int") for f in fields]
        nulls = [F.count_if(F.col(f.name).isNull()) > 0 for f in fields]
        facts = table.agg(*(c.alias(f"{kind}{k}") for kind, some in (("longest", longest), ("nulls", nulls)) for k, c in enumerate(some)))
        rows = []
        for k, f in enumerate(fields):
            kind = f.dataType
            precision, scale = (kind.precision, kind.scale) if isinstance(kind, DecimalType) else digits.get(kind.simpleString(), (None, None))
            rows.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(kind.simpleString()).alias("data_type"), F.col(f"longest{k}").alias("max_length"),
                F.lit(precision).cast("int").alias("numeric_precision"), F.lit(scale).cast("int").alias("numeric_scale"), F.col(f"nulls{k}").alias("has_nulls"),
            ))
        parts.append(facts.select(F.inline(F.array(*rows))))
    if not parts:
        raise ValueError(f"no column matches {pattern}")
    return _union(parts)
