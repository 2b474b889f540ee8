"""Pay gap and retention against plain calculations, on the given roster and on small ones made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from staffscope.operators.drivers import risk_by_department
from staffscope.operators.equity import adjusted_pay_gap, retention_curve
from staffscope.plans import report_jobs
from staffscope.plans.model_jobs import roster

SCHEMA = "department string, gender string, job_role string, job_level int, monthly_income int, total_working_years int, years_at_company int, attrition string"


def plain_gap(people: pd.DataFrame) -> tuple:
    """Both gaps by least squares with a column for every role and level; None where the coefficient is not unique."""
    female = (people.sex == "female").to_numpy(float)
    if not 0 < female.sum() < len(people):
        return None, None
    pay = people.monthly_income.to_numpy(float)
    male = pay[female == 0].mean()
    cells = pd.get_dummies(people.role + people.job_level.astype(str)).to_numpy(float)
    others = np.column_stack([people.total_working_years, people.years_at_company, cells]).astype(float)
    both = np.column_stack([female, others])
    unique = np.linalg.matrix_rank(both) > np.linalg.matrix_rank(others)
    slope = np.linalg.lstsq(both, pay, rcond=None)[0][0]
    return (male - pay[female == 1].mean()) * 100 / male, -slope * 100 / male if unique else None


def plain_report(people: pd.DataFrame) -> dict:
    text = lambda c: people[c].str.replace(" ", " ").str.strip().str.lower()
    people = people.assign(sex=text("gender"), role=text("job_role"), key=text("department"))
    people = people[people.sex.isin(["female", "male"])].dropna(subset=["role", "job_level", "monthly_income", "total_working_years", "years_at_company"])
    groups = {("company", None): people} | {("department", k): g for k, g in people.groupby("key")}
    return {k: ((g.sex == "female").sum(), (g.sex == "male").sum(), *plain_gap(g)) for k, g in groups.items()}


def assert_gaps(found, expected):
    found = {(r["scope"], r["department_name"] and r["department_name"].lower()): tuple(r)[2:] for r in found}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert [v is None for v in found[key]] == [v is None for v in values], key
        assert [v or 0 for v in found[key]] == pytest.approx([v or 0 for v in values], rel=1e-6, abs=1e-8), key


def test_pay_gap_equals_least_squares(spark, small_dir):
    assert_gaps(report_jobs.adjusted_pay_gap(spark, small_dir).collect(), plain_report(roster(spark, small_dir).toPandas()))


def test_pay_gap_of_small_departments(spark):
    rows = [
        ("One cell", "Female", "a", 1, 100, 3, 1, None), ("One cell", "male", "A ", 1, 130, 4, 1, None), ("one cell", "Male", "a", 1, 120, 9, 1, None), ("One cell", "Female", "a", 1, 90, 6, 1, None),
        ("Years tell sex", "Female", "a", 1, 100, 1, 5, None), ("Years tell sex", "Male", "a", 1, 130, 2, 5, None), ("Years tell sex", "Male", "a", 1, 140, 2, 5, None),
        ("Role tells sex", "Female", "a", 1, 100, 1, 5, None), ("Role tells sex", "Male", "b", 1, 130, 2, 7, None),
        ("No men", "Female", "a", 1, 100, 1, 5, None), ("No men", None, "a", 1, 100, 1, 5, None), ("Unused", "Male", None, 1, 100, 1, 5, None),
        *(("Years in step", s, "c", 2, p, k, 2 * k + 1, None) for k, (s, p) in enumerate([("Male", 10), ("Female", 13), ("Female", 17), ("Male", 30), ("Male", 31)])),
        (None, "Male", "a", 1, 111, 2, 3, None),
    ]
    people = spark.createDataFrame(rows, SCHEMA)
    expected = plain_report(people.toPandas())
    assert expected["department", "years in step"][3] is not None and expected["department", "years tell sex"][3] is None
    assert_gaps(adjusted_pay_gap(people).collect(), expected)
    assert [tuple(r) for r in adjusted_pay_gap(people.limit(0)).collect()] == [("company", None, 0, 0, None, None)]


def test_retention_by_hand(spark):
    rows = [("Sales", "Yes", 0), ("sales ", "No", 0), ("Sales", "yes", 2), ("Sales", None, 2), ("Legal", "Yes", 5), (None, "No", 1), ("Sales", "Yes", None), ("Sales", "Yes", -1)]
    people = spark.createDataFrame(rows, "department string, attrition string, years_at_company int")
    found = {tuple(r)[:5]: r["retained"] for r in retention_curve(people).collect()}
    expected = {
        ("company", None, 0, 6, 1): 5 / 6, ("company", None, 1, 4, 0): 5 / 6, ("company", None, 2, 3, 1): 5 / 6 * 2 / 3, ("company", None, 5, 1, 1): 0.0,
        ("department", "Sales", 0, 4, 1): 3 / 4, ("department", "Sales", 2, 2, 1): 3 / 8, ("department", "Legal", 5, 1, 1): 0.0,
    }
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v) for k, v in expected.items())
    assert retention_curve(people.limit(0)).collect() == []


def test_risk_bands_of_every_department(spark):
    rows = [("Sales", "Low"), ("Sales", "Low"), ("Sales", "High"), ("Quality", "Medium"), (None, "Low")]
    scores = spark.createDataFrame([(*r, 0.7) for r in rows], "department_name string, risk_band string, held_out_auc double")
    found = {(r["department_name"], r["risk_band"]): (r["active_employees"], r["employees"], r["share"], r["auc"]) for r in risk_by_department(scores).collect()}
    assert len(found) == 9
    assert found["Sales", "Low"] == (3, 2, 2 / 3, 0.7) and found["Sales", "Medium"] == (3, 0, 0.0, 0.7)
    assert found["Quality", "Medium"] == (1, 1, 1.0, 0.7) and found[None, "Low"] == (1, 1, 1.0, 0.7)
