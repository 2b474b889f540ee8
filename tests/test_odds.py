"""Odds ratios of leaving against a plain calculation, on employees made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from staffscope.operators.odds import COLUMNS, COMPARED, TERMS, attrition_odds_ratios

SCHEMA = "attrition string, over_time string, marital_status string, job_role string, job_satisfaction int, age int, years_at_company int, monthly_income int"


def employees(count: int) -> list[tuple]:
    rng = np.random.default_rng(6)
    rows = []
    for _ in range(count):
        texts = [str(rng.choice(values)) for values, _ in COMPARED.values()]
        numbers = [int(rng.integers(1, 5)), int(rng.integers(18, 60)), int(rng.integers(0, 30)), int(rng.integers(1000, 20000))]
        odds = -0.5 + 1.2 * (texts[0] == "Yes") - 0.3 * numbers[0] + 0.4 * (texts[1] == "Single") - 0.05 * numbers[3] / 1000
        rows.append(("Yes" if rng.random() < 1 / (1 + np.exp(-odds)) else "No", *texts, *numbers))
    return rows


def test_equals_a_plain_calculation(spark):
    rows = employees(3000)
    odd = [("maybe", *rows[0][1:]), (None, *rows[0][1:]), (*rows[0][:3], "Astronaut", *rows[0][4:]), (*rows[0][:-1], None)]
    respelled = [(" yes " if r[0] == "Yes" else "NO", *r[1:]) for r in rows[:50]]
    found = attrition_odds_ratios(spark.createDataFrame(respelled + rows[50:] + odd, SCHEMA)).collect()
    assert [(r["attribute"], r["value"]) for r in found] == TERMS and len(TERMS) == 15

    places = {name: k for k, name in enumerate(COLUMNS)}
    x = np.array([[1.0] + [float(r[places[n]] == v) if v else r[places[n]] / (1000 if n == "monthly_income" else 1) for n, v in TERMS] for r in rows])
    left, at = np.array([r[0] == "Yes" for r in rows], float), np.zeros(16)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-x @ at))
        inverse = np.linalg.inv((x.T * (chance * (1 - chance))) @ x)
        at = at + inverse @ (x.T @ (left - chance))
    error = np.sqrt(np.diag(inverse))
    expected = np.exp(np.array([at, at - 1.96 * error, at + 1.96 * error]).T[1:])
    np.testing.assert_allclose([[r["odds_ratio"], r["ci_low"], r["ci_high"]] for r in found], expected, rtol=1e-6)


def test_without_a_maximum_all_figures_are_null(spark):
    whole = spark.createDataFrame(employees(600), SCHEMA)
    nobody_left = whole.where("job_role != 'Manager' or attrition = 'No'")
    dependent = whole.withColumn("years_at_company", F.col("age") - 10)
    for rows in (nobody_left, dependent, whole.where("job_role != 'Manager'"), whole.limit(0)):
        assert {r["odds_ratio"] for r in attrition_odds_ratios(rows).collect()} == {None}
