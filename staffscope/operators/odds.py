"""Odds ratios of leaving: how much each attribute raises or lowers the odds, the others held equal.

A logistic regression fitted by Newton's method. Every step needs only sums over the employees (16 x 16 and a few more),
which each task adds up for its own rows; the employees themselves stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.text import JOB_ROLES, MARITAL_STATUSES, YES_NO, fold, matches
from staffscope.sources.tables import materialize

#: Compared values of the text attributes, and the one that each is compared with.
COMPARED = {"over_time": (YES_NO, "No"), "marital_status": (MARITAL_STATUSES, "Married"), "job_role": (JOB_ROLES, "Sales Executive")}
#: Number attributes, and the amount that counts as one unit.
PER_UNIT = {"job_satisfaction": 1, "age": 1, "years_at_company": 1, "monthly_income": 1000}
TERMS = [(name, value) for name, (values, base) in COMPARED.items() for value in values if value != base] + [(name, None) for name in PER_UNIT]
COLUMNS = ["attrition", *COMPARED, *PER_UNIT]

#: Steps after which the search for a maximum ends; it takes under ten where there is one. Where there is none, each step
#: leads on by about as much as the one before.
STEPS = 30
#: A maximum is reached when no coefficient moves by more, and attributes are dependent when an eigenvalue is smaller.
SETTLED, DEPENDENT = 1e-9, 1e-10


def _known(name: str, values: list[str]) -> Column:
    return fold(name).isin([v.lower() for v in values])


def _observed(roster: DataFrame) -> DataFrame:
    """`left` and `x`, the constant and the terms, of the employees whose attributes are all known."""
    complete = _known("attrition", YES_NO)
    for name, (values, _) in COMPARED.items():
        complete &= _known(name, values)
    for name in PER_UNIT:
        complete &= F.col(name).isNotNull()
    terms = [matches(name, value).cast("double") if value else F.col(name) / F.lit(float(PER_UNIT[name])) for name, value in TERMS]
    return roster.where(complete).select(matches("attrition", "Yes").cast("double").alias("left"), F.array(F.lit(1.0), *terms).alias("x"))


def _sums(rows: DataFrame, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Information matrix, slope and logarithm of the likelihood for the coefficients `at`."""
    size = len(at)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        information, slope, fit = np.zeros((size, size)), np.zeros(size), 0.0
        for batch in batches:
            if len(batch):
                x, left = np.stack(batch["x"].tolist()), batch["left"].to_numpy()
                odds = x @ at
                chance = np.exp(-np.logaddexp(0, -odds))
                information += (x * (chance * np.exp(-np.logaddexp(0, odds)))[:, None]).T @ x
                slope += x.T @ (left - chance)
                fit += float(np.sum(left * odds - np.logaddexp(0, odds)))
        values = np.concatenate([information.ravel(), slope, [fit]])
        yield pd.DataFrame({"place": np.arange(len(values)), "value": values})

    total = np.zeros(size * size + size + 1)
    for place, value in rows.mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    return total[: size * size].reshape(size, size), total[size * size : -1], float(total[-1])


def fit_logistic(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors for `rows` (left, x with `size` entries), or None without a unique finite maximum."""
    at, step, best = np.zeros(size), np.zeros(size), -np.inf
    for _ in range(STEPS):
        information, slope, fit = _sums(rows, at + step)
        if fit < best - 1e-9 * abs(best):
            step = step / 2  # too far
            continue
        at, best, widths = at + step, fit, np.sqrt(np.diag(information))
        if not widths.all() or np.linalg.eigvalsh(information / np.outer(widths, widths))[0] < DEPENDENT:
            return None
        step = np.linalg.solve(information, slope)
        if np.abs(step).max() < SETTLED:
            return at, np.sqrt(np.diag(np.linalg.inv(information)))
    return None


def attrition_odds_ratios(roster: DataFrame) -> DataFrame:
    """attribute, value, odds_ratio, ci_low and ci_high (95%), a row for each term.

    Employees with a NULL or an unlisted text in any of `COLUMNS` are left out. All figures are NULL if the data have no
    unique finite maximum, for instance because nobody of a role has left.
    """
    rows = materialize(_observed(roster), "odds_rows")
    found = fit_logistic(rows, len(TERMS) + 1)
    figures = [(None, None, None)] * len(TERMS)
    if found:
        figures = [tuple(float(np.exp(c + z * error)) for z in (0, -1.96, 1.96)) for c, error in zip(found[0][1:], found[1][1:])]
    return roster.sparkSession.createDataFrame([(*term, *f) for term, f in zip(TERMS, figures)], "attribute string, value string, odds_ratio double, ci_low double, ci_high double")
