"""Values of the profiling and cross-count reports against pandas, on tables small enough to hold."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from staffscope.operators import profile as Q
from staffscope.plans import quality_jobs, report_jobs
from staffscope.plans.model_jobs import roster
from staffscope.sources.tables import read_extract


@pytest.fixture(scope="module")
def people(spark, small_dir):
    return roster(spark, small_dir).toPandas()


def as_text(value):
    return f"{value:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".") if hasattr(value, "strftime") else str(value)


def test_table_profile(spark, small_dir):
    extract = read_extract(spark, small_dir)
    found = {r["column_name"]: r for r in quality_jobs.table_profile(spark, small_dir).collect()}
    rows = extract.collect()
    assert [found[c]["position"] for c in extract.columns] == list(range(1, len(extract.columns) + 1))
    for name, kind in extract.dtypes:
        values = [r[name] for r in rows if r[name] is not None]
        r = found[name]
        assert (r["data_type"], r["row_count"], r["non_null_count"], r["distinct_count"]) == (kind, len(rows), len(values), len(set(values))), name
        assert (r["min_value"], r["max_value"]) == (as_text(min(values)), as_text(max(values))), name


def test_satisfaction_vs_performance(spark, small_dir, people):
    both = people[["job_satisfaction", "performance_rating"]].dropna()
    counts = {tuple(map(int, k)): n for k, n in both.value_counts().items()}
    found = report_jobs.satisfaction_vs_performance(spark, small_dir).collect()
    assert {(r[0], r[1]): r["n"] for r in found} == counts
    assert all(math.isclose(r["r"], both.corr().iloc[0, 1], rel_tol=1e-9) for r in found)


def test_percent_metric_summary(spark, small_dir, people):
    found = {r["metric"]: r for r in quality_jobs.percent_metric_summary(spark, small_dir).collect()}
    for metric in ("job_satisfaction", "environment_satisfaction"):
        scores = people[metric].dropna()
        percent = [math.floor((s - 1) * 10000 / 3 + 0.5) / 100 if s >= 1 else -math.floor((1 - s) * 10000 / 3 + 0.5) / 100 for s in scores]
        percent = [p for p in percent if abs(p) < 1000]  # others do not fit the column
        r = found[f"{metric}_pct"]
        assert math.isclose(r["avg_pct"], sum(percent) / len(percent), rel_tol=1e-9)
        assert (float(r["min_pct"]), float(r["max_pct"])) == (min(percent), max(percent))


def test_constant_columns_are_dropped(spark):
    rows = spark.range(5).select("id", F.lit("x").alias("same"), F.lit(None).cast("int").alias("empty"), F.when(F.col("id") > 2, 1).alias("one_or_null"), (F.col("id") % 2).alias("two"))
    constant = {r[0] for r in Q.constant_columns(rows).collect()}
    kept = Q.drop_constant_columns(rows)
    assert "same" in constant and not {"id", "two"} & constant
    assert kept.columns == [c for c in rows.columns if c not in constant] and kept.count() == 5
