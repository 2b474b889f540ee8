"""Job periods and the workforce trend on small extracts made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from staffscope.operators.drift import extract_drift
from staffscope.sources.tables import EXTRACT_COLUMNS, EXTRACT_NAMES

AUG, SEP, OCT, NOV = (dt.datetime(2025, m, 1, 2, 30) for m in (8, 9, 10, 11))
COLUMNS = ["employee_number", "extracted_at", "department", "job_role", "job_level", "monthly_income", "attrition"]


def extract_of(spark, rows):
    schema = ", ".join(f"{n} {t}" for n, t in EXTRACT_COLUMNS) + ", extracted_at timestamp_ntz, source_file string"
    given = [dict(zip(COLUMNS, r)) for r in rows]
    return spark.createDataFrame([tuple(g.get(n) for n in EXTRACT_NAMES) + (g["extracted_at"], f"{g['extracted_at']:%Y%m}.csv") for g in given], schema)


@pytest.fixture()
def extract(spark):
    return extract_of(spark, [
        (1, AUG, "Sales", "Manager", 2, 5000, "No"),
        (1, SEP, " sales", "MANAGER", 2, 5000, None),  # another spelling of the same state
        (1, OCT, "Sales", "Manager", 3, 6000, "No"),
        (1, NOV, "Sales", "Manager", 2, 5000, "No"),  # an earlier state again
        (2, AUG, "Sales", "Manager", 2, 5000, "No"),
        (2, SEP, "Sales", "Manager", 2, 5100, "No"),
        (2, SEP, "Sales", "Manager", 2, 5200, "No"),  # two different rows: nothing certain
        (2, OCT, "Legal", None, None, None, "yes "),
        (2, OCT, "Legal", None, None, None, "yes "),  # a copy
        (3, AUG, "Sales", "Manager", 1, 3000, "No"),
        (3, OCT, None, "Manager", 1, 3000, "No"),
        (3, OCT, None, "Manager", 1, 3100, "No"),  # uncertain to the end: not in the history
        (4, NOV, None, None, None, None, None),
    ])


EXPECTED = {
    (1, AUG, OCT, "Sales", "Manager", 2, 5000, 0), (1, OCT, NOV, "Sales", "Manager", 3, 6000, 0), (1, NOV, None, "Sales", "Manager", 2, 5000, 0),
    (2, AUG, OCT, "Sales", "Manager", 2, 5000, 0), (2, OCT, None, "Legal", None, None, None, 1), (4, NOV, None, None, None, None, None, 0),
}


def rows_of(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_drift_by_hand(spark):
    rows = extract_of(spark, [
        (1, AUG, "Sales", None, 1, -70000, None), (2, AUG, "Sales", None, 1, 70000, None),
        (1, SEP, "Sales", None, 1, -70000, None), (2, SEP, "sales", None, None, 70001, None), (2, SEP, "sales", None, None, 70001, None),
        (1, OCT, "Legal", "Manager", 4, -70000, None), (2, OCT, "Legal", None, 4, 70001, None),
    ])
    found = {(r["run_date"].month, r["column_name"]): (r["null_share"], r["shift"]) for r in extract_drift(rows).collect()}
    assert len(found) == 3 * 34
    assert [found[m, "department"] for m in (8, 9, 10)] == [(0.0, None), (0.0, 0.5), (0.0, 1.0)]
    assert [found[m, "monthly_income"] for m in (8, 9, 10)] == [(0.0, None), (0.0, 0.5), (0.0, 0.0)]
    assert [found[m, "job_level"] for m in (8, 9, 10)] == [(0.0, None), (0.5, 0.0), (0.0, 1.0)]
    assert [found[m, "job_role"] for m in (8, 9, 10)] == [(1.0, None), (1.0, None), (0.5, None)]
    assert extract_drift(rows.limit(0)).count() == 0
