"""Jobs without reference SQL, checked for their stated properties on the small inputs."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from staffscope.functions import bands as B
from staffscope.operators import drivers
from staffscope.plans import eda_jobs as E
from staffscope.plans import model_jobs as M
from staffscope.plans import quality_jobs as QJ
from staffscope.plans import report_jobs as R
from staffscope.plans import wave_jobs as WJ
from staffscope.session import checkpoint_root
from staffscope.sources.tables import EXTRACT_COLUMNS, EXTRACT_NAMES


def test_correlation_matrix_is_symmetric(spark, small_dir):
    rows = E.correlation_matrix(spark, small_dir).collect()
    cell = {(r["population"], r["var1"], r["var2"]): r["r"] for r in rows}
    for (pop, a, b), r in cell.items():
        other = cell[(pop, b, a)]
        assert (r is None and other is None) or math.isclose(r, other, abs_tol=1e-12)
        if a == b:
            assert r in (None, 1.0)
    assert {p for p, _, _ in cell} == {"all", "leavers", "stayers"}


def test_top_pairs_and_correlation_views(spark, small_dir):
    top = E.top_correlated_pairs(spark, small_dir).collect()
    by_pop = defaultdict(list)
    for r in top:
        by_pop[r["population"]].append(r)
    for rows in by_pop.values():
        rows.sort(key=lambda r: r["rank"])
        assert len(rows) <= 10
        assert all(a["abs_r"] >= b["abs_r"] for a, b in zip(rows, rows[1:]))
        assert all(r["var1"] < r["var2"] for r in rows)
    income = E.income_correlations(spark, small_dir).orderBy("rank").collect()
    assert income[0]["variable"] == "monthly_income" and income[0]["r"] == 1.0
    attrition = E.attrition_correlations(spark, small_dir).collect()
    assert all(r["positive"] == (r["r"] > 0) for r in attrition if r["r"] is not None)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_histogram_bins_cover_every_value(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    bins = E.histogram_bins(spark, small_dir).collect()
    roster = M.roster(spark, small_dir)
    for var in E.DISTRIBUTION_COLUMNS:
        n = roster.where(F.col(var).isNotNull()).count()
        assert sum(r["n"] for r in bins if r["variable"] == var) == n
        assert 8 <= len([r for r in bins if r["variable"] == var]) <= 40


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stacked_shares_sum_to_one(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    sums = defaultdict(float)
    for r in E.stacked_proportions(spark, small_dir).collect():
        sums[(r["category"], r["value"])] += r["share"]
    assert all(math.isclose(s, 1.0) for s in sums.values())


def test_describe_numeric_counts(spark, small_dir):
    rows = {(r["population"], r["variable"]): r for r in E.describe_numeric(spark, small_dir).collect()}
    roster = M.roster(spark, small_dir)
    assert rows[("all", "age")]["n"] == roster.where(F.col("age").isNotNull()).count()
    assert rows[("all", "employee_count")]["sd"] == 0.0


def test_trend_band_grid(spark, small_dir):
    band = E.trend_band(spark, small_dir).collect()
    per_pair = defaultdict(list)
    for r in band:
        per_pair[(r["x_var"], r["y_var"])].append(r)
    assert len(per_pair) == 4 and all(len(v) == 80 for v in per_pair.values())
    for rows in per_pair.values():
        for r in rows:
            if r["fit"] is not None:
                assert r["lo"] <= r["fit"] <= r["hi"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_quartiles_within_one_percent(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    roster = M.roster(spark, small_dir).select("job_level", "monthly_income").collect()
    groups = defaultdict(list)
    for r in roster:
        if r["monthly_income"] is not None:
            groups[r["job_level"]].append(r["monthly_income"])
    for r in E.approx_income_quartiles(spark, small_dir).collect():
        values = sorted(groups[r["job_level"]])
        n = len(values)
        assert r["n"] == n
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_inferred_load_names_and_types(spark, small_dir):
    df = QJ.load_extract_csv_inferred(spark, small_dir)
    assert df.columns[:3] == ["age", "attrition", "business_travel"]
    types = dict(df.dtypes)
    assert types["employee_number"] == "bigint" and types["attrition"] == "string"


def test_migrations_are_idempotent(spark, small_dir):
    once = QJ.narrow_timestamp_to_date(spark, small_dir)
    assert dict(once.dtypes)["extracted_at"] == "date"
    twice = QJ.narrow_to_date(once, "extracted_at")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    filled = QJ.backfill_environment_pct(spark, small_dir)
    again = QJ.add_column_backfill(
        filled, "environment_satisfaction_pct",
        QJ.B.scale_to_percent("environment_satisfaction"), F.col("environment_satisfaction").isNotNull(),
    )
    assert filled.exceptAll(again).count() == 0


def test_attrition_model_scores_every_active_employee(spark, small_dir):
    roster = M.roster(spark, small_dir)
    scores = drivers.attrition_drivers(roster).toPandas()
    assert len(scores) == roster.where(B.attrition_flag("attrition") == 0).count()
    assert scores["held_out_auc"].iloc[0] > 0.6
    assert set(scores["main_driver"]) <= {*drivers.CATEGORICAL_FEATURES, *drivers.NUMERIC_FEATURES}


def test_attrition_model_is_the_best_fit_and_keeps_nothing_in_memory(spark, small_dir):
    rows = drivers.features(M.roster(spark, small_dir)).where("label is not null")
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    model = drivers.fit(rows, reg=0.01)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
    data = rows.toPandas()
    x, left, w = model.inputs(data), data["label"].to_numpy(), model.coefficients
    missed = 1 / (1 + np.exp(-(x @ w[1:] + w[0]))) - left
    assert abs(missed.mean()) < 1e-4  # the mean score is the share of leavers
    assert np.abs(x.T @ missed / len(x) + 0.01 * w[1:]).max() < 1e-4  # no coefficient can be improved


def test_model_inputs_come_straight_from_arrow_batches():
    rows = pd.DataFrame({c: [0, 1] for c in drivers.CATEGORICAL_FEATURES} | {c: [3.0, None] for c in drivers.NUMERIC_FEATURES})
    size = len(drivers.ATTRIBUTES)
    model = drivers.Model(dict.fromkeys(drivers.NUMERIC_FEATURES, 7.0), np.zeros(size), np.ones(size), np.zeros(size + 1))
    found = model.inputs(pa.RecordBatch.from_pandas(rows))
    assert np.array_equal(found, model.inputs(rows)) and found[:, -1].tolist() == [3.0, 7.0]


def test_loading_a_wave_again_replaces_it_alone(spark, small_dir, tmp_path):
    table = str(tmp_path / "history")
    other = WJ.satisfaction_history(spark, small_dir).limit(3).withColumn("survey_type", F.lit("EARLIER"))
    other.write.partitionBy("survey_type").parquet(table)
    kept = sorted((tmp_path / "history" / "survey_type=EARLIER").glob("*.parquet"))
    once = WJ.satisfaction_history(spark, small_dir, table).count()
    assert WJ.satisfaction_history(spark, small_dir, table).count() == once
    assert sorted((tmp_path / "history" / "survey_type=EARLIER").glob("*.parquet")) == kept


def test_names_are_looked_up_without_shuffling_the_roster(spark, small_dir):
    plan = M.wide(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


def test_report_sections_share_the_matrix_and_the_quartiles(spark, small_dir, monkeypatch):
    r = M.roster(spark, small_dir)
    matrix, boxes = E.correlation_matrix(spark, small_dir, r), E.boxplot_stats(spark, small_dir, r).cache()
    sections = [(E.top_correlated_pairs, matrix), (E.income_correlations, matrix), (E.attrition_correlations, matrix), (E.boxplot_outliers, boxes)]
    alone = [sorted(map(repr, fn(spark, small_dir, r).collect())) for fn, _ in sections]
    monkeypatch.setattr(E.S, "correlation_matrix", None)
    monkeypatch.setattr(E.S, "quartiles", None)
    assert [sorted(map(repr, fn(spark, small_dir, r, shared).collect())) for fn, shared in sections] == alone


def test_report_jobs_store_every_table(spark, small_dir):
    explored = {r["table_name"]: r["record_count"] for r in R.exploratory_report(spark, small_dir).collect()}
    assert set(explored) == set(R.EXPLORATORY_SECTIONS)
    refreshed = {r["table_name"]: r["record_count"] for r in R.dashboard_refresh(spark, small_dir).collect()}
    assert refreshed["wave_counts"] == 2 and refreshed["metric_change_counts"] == 5


def _linear_quantile(values, p):
    pos = 1 + p * (len(values) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo - 1] + (values[hi - 1] - values[lo - 1]) * (pos - lo)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_column_summary_quantiles_match_brute_force(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    roster = M.roster(spark, small_dir).select("age", "employee_number", "monthly_income").collect()
    got = {(r["variable"], r["statistic"]): r["value"] for r in E.column_summary(spark, small_dir).collect()}
    for var in ["age", "employee_number", "monthly_income"]:
        values = sorted(r[var] for r in roster if r[var] is not None)
        for stat, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert math.isclose(got[(var, stat)], _linear_quantile(values, p))
        assert got[(var, "missing")] == sum(1 for r in roster if r[var] is None)


def _python_parse(lines):
    """Independent reading of the delivered lines with Python's csv module."""
    import csv

    kinds = dict(EXTRACT_COLUMNS)
    limits = {"int": 2**31, "bigint": 2**63}
    accepted, rejected = {}, {}
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["file_name"]].append((r["line_number"], r["line"]))
    for name, rows in by_file.items():
        rows.sort()
        for i, (number, line) in enumerate(rows):
            text = line[1:] if line.startswith("\ufeff") else line
            text = text[:-1] if text.endswith("\r") else text
            if i == 0 or not text.strip():
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(EXTRACT_COLUMNS):
                rejected[(name, number)] = "field_count"
                continue
            values, ok = {}, True
            for (col, kind), raw in zip(EXTRACT_COLUMNS, fields):
                v = None if raw in ("", "NA") else raw
                if kind != "string" and v is not None:
                    digits = v[1:] if v.startswith("-") else v
                    if not digits.isdigit() or not -limits[kind] <= int(v) < limits[kind]:
                        ok = False
                    else:
                        v = int(v)
                values[col] = v
            if ok:
                accepted[(name, number)] = values
            else:
                rejected[(name, number)] = "bad_integer"
    return accepted, rejected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_csv_loader_matches_python_csv(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{small_dir}/extract_lines.parquet").collect()
    expected_ok, expected_bad = _python_parse(lines)
    staged = {(r["file_name"], r["line_number"]): r.asDict() for r in QJ.load_extract_csv(spark, small_dir).collect()}
    bad = {(r["file_name"], r["line_number"]): r["reason"] for r in QJ.extract_line_rejects(spark, small_dir).collect()}
    assert bad == expected_bad
    assert set(staged) == set(expected_ok)
    for key, values in expected_ok.items():
        assert {c: staged[key][c] for c in EXTRACT_NAMES} == values


LEAN_JOBS = [
    M.fact_satisfaction,
    M.fact_employee_movement,
    QJ.backfill_environment_pct,
    QJ.percent_metric_summary,
    QJ.constraint_violations,
    WJ.satisfaction_history,
    WJ.append_survey_wave,
    WJ.wave_comparison,
    WJ.missing_follow_up,
    R.progression_by_gender,
    WJ.wave_stats_by_generation,
]


@pytest.mark.parametrize("job", LEAN_JOBS, ids=lambda job: job.__name__)
def test_jobs_carry_only_the_roster_columns_they_use(spark, small_dir, job):
    def stored() -> set[Path]:
        return set(Path(checkpoint_root(spark).removeprefix("file:")).glob("roster_*/*/*"))

    before = stored()
    job(spark, small_dir)
    (new,) = stored() - before
    assert "source_file" not in spark.read.parquet(str(new)).schema.simpleString()


def test_missing_follow_up_carries_no_role_or_pay(spark, small_dir):
    def stored() -> set[Path]:
        return set(Path(checkpoint_root(spark).removeprefix("file:")).glob("roster_snapshot/*/*"))

    before = stored()
    WJ.missing_follow_up(spark, small_dir)
    (new,) = stored() - before
    assert set(spark.read.parquet(str(new)).columns) == {"employee_number", "age", "gender", "department", "attrition"}


def test_building_the_model_merges_the_extract_once(spark, small_dir):
    def merged() -> set[Path]:
        return set(Path(checkpoint_root(spark).removeprefix("file:")).glob("roster_candidates/*"))

    before = merged()
    M.build_workforce_model(spark, small_dir)
    assert merged() == before
