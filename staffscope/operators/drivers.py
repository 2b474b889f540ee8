"""Attrition drivers: a logistic regression of leaving on employee attributes.

Trained on the roster's leavers and stayers (label from the extract's
attrition value), then used to score every active employee and to name
the attribute that raises each one's risk most.  Known texts count as one
attribute each, missing numbers as the training median, and all are
standardised before the regression.

The regression is fitted by Newton's method, which takes about ten passes
over the stored attributes.  Every task adds up what a step needs from its own
rows, batch by batch, so nothing is kept in memory from one pass to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions import text as T
from staffscope.operators.rates import LEAVER, STAYER, by_text, cohort
from staffscope.operators.stats import exact_quantiles, long_values, value_counts
from staffscope.sources.tables import materialize

#: The texts that the model tells apart; all others of an attribute count as one, so the features stay few.
CATEGORIES = {
    "department": T.DEPARTMENTS,
    "job_role": T.JOB_ROLES,
    "marital_status": T.MARITAL_STATUSES,
    "over_time": T.YES_NO,
    "business_travel": T.BUSINESS_TRAVEL,
    "gender": T.GENDERS,
    "education_field": T.EDUCATION_FIELDS,
}
CATEGORICAL_FEATURES = list(CATEGORIES)
#: Bands of risk: below 0.2, below 0.5, and above.
BANDS = ["Low", "Medium", "High"]
NUMERIC_FEATURES = [
    "age",
    "daily_rate",
    "distance_from_home",
    "education",
    "environment_satisfaction",
    "hourly_rate",
    "job_involvement",
    "job_level",
    "job_satisfaction",
    "monthly_income",
    "monthly_rate",
    "num_companies_worked",
    "percent_salary_hike",
    "performance_rating",
    "relationship_satisfaction",
    "stock_option_level",
    "total_working_years",
    "training_times_last_year",
    "work_life_balance",
    "years_at_company",
    "years_in_current_role",
    "years_since_last_promotion",
    "years_with_curr_manager",
]


#: Roster columns that the model reads.
COLUMNS = ["employee_number", "attrition", *CATEGORIES, *NUMERIC_FEATURES]
#: The attribute behind each input of the regression.
ATTRIBUTES = [c for c, known in CATEGORIES.items() for _ in known] + NUMERIC_FEATURES
#: The search for the best coefficients ends with a step that moves none by more than SETTLED, or after STEPS passes. What is
#: still missing then is about the square of that step.
STEPS, SETTLED = 30, 1e-3


def _values(rows: pa.RecordBatch | pd.DataFrame, name: str) -> np.ndarray:
    """A column of numbers, NaN for NULL."""
    return np.asarray(rows[name])


@dataclass
class Model:
    """What the inputs are made comparable with, and the coefficients (first the constant)."""

    medians: dict[str, float]
    mean: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray

    def inputs(self, rows: pa.RecordBatch | pd.DataFrame) -> np.ndarray:
        """Standardised inputs: 0 or 1 for each known text, and the numbers. One that never varies is 0."""
        texts = [_values(rows, c)[:, None] == np.arange(len(known)) for c, known in CATEGORIES.items()]
        numbers = np.column_stack([_values(rows, c) for c in NUMERIC_FEATURES]).astype("float64")
        numbers = np.where(np.isnan(numbers), [self.medians[c] for c in NUMERIC_FEATURES], numbers)
        return (np.hstack([*texts, numbers]) - self.mean) / self.spread


def features(roster: DataFrame) -> DataFrame:
    """Model inputs: the place of each known text in its list, numbers, label 1 for leavers; and the department as it is."""
    c = cohort("attrition")

    def place(name: str, known: list[str]) -> Column:
        places = F.create_map(*(F.lit(x) for k, text in enumerate(known) for x in (text.lower(), k)))
        return F.coalesce(F.try_element_at(places, T.fold(name)), F.lit(len(known)))

    return roster.select(
        "employee_number",
        c.alias("cohort"),
        T.canonical("department").alias("department_name"),
        F.when(c == LEAVER, 1.0).when(c == STAYER, 0.0).alias("label"),
        *[place(x, known).alias(x) for x, known in CATEGORIES.items()],
        *NUMERIC_FEATURES,
    )


def _total(rows: DataFrame, terms: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum of ``terms`` over all batches of ``rows``, added up by each task first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (terms(batch) for batch in batches if batch.num_rows)
        if (first := next(parts, None)) is not None:
            total = sum(parts, first)
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    found = rows.mapInArrow(add_up, "place int, value double").groupBy("place").agg(F.sum("value")).orderBy("place").collect()
    return np.array([value for _, value in found])


def fit(train: DataFrame, reg: float = 0.01) -> Model:
    """Fit the labelled rows of ``train``; ``reg`` weighs the squares of the coefficients against the mean loss."""
    rows, size = train.where(F.col("label").isNotNull()).select("label", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES), len(ATTRIBUTES)
    middle = exact_quantiles(value_counts(long_values(rows, NUMERIC_FEATURES), ["variable"]), ["variable"], {"median": 0.5})
    medians = dict.fromkeys(NUMERIC_FEATURES, 0.0) | {r["variable"]: r["median"] for r in middle.collect()}
    raw = Model(medians, np.zeros(size), np.ones(size), np.zeros(size + 1))

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = raw.inputs(batch)
        return np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])

    sums = _total(rows, moments)
    if not len(sums):
        raise ValueError("no employee is known to have left or stayed")
    n, mean = sums[0], sums[1 : size + 1] / sums[0]
    spread = np.sqrt(np.maximum(sums[size + 1 :] / n - mean**2, 0))
    model = Model(medians, mean, np.where(spread > 1e-9 * (1 + np.abs(mean)), spread, np.inf), np.zeros(size + 1))
    weight, step, best = np.r_[0.0, np.full(size, reg)], np.zeros(size + 1), np.inf
    for _ in range(STEPS):
        at = model.coefficients + step

        def slopes(batch: pa.RecordBatch, at: np.ndarray = at) -> np.ndarray:
            x, left = np.column_stack([np.ones(batch.num_rows), model.inputs(batch)]), _values(batch, "label")
            odds = x @ at
            chance = np.exp(-np.logaddexp(0, -odds))
            curve = (x * (chance * (1 - chance))[:, None]).T @ x
            return np.concatenate([curve.ravel(), x.T @ (chance - left), [np.sum(np.logaddexp(0, odds) - left * odds)]])

        sums = _total(rows, slopes) / n
        loss = sums[-1] + weight @ at**2 / 2
        if loss > best + 1e-12:
            step = step / 2  # too far
            continue
        model.coefficients, best = at, loss
        curve, slope = sums[: (size + 1) ** 2].reshape(size + 1, size + 1) + np.diag(weight), sums[(size + 1) ** 2 : -1] + weight * at
        step = -np.linalg.lstsq(curve, slope)[0]
        if np.abs(step).max() < SETTLED:
            model.coefficients = at + step
            break
    return model


def risk_band(risk: str) -> Column:
    return F.when(F.col(risk) < 0.2, BANDS[0]).when(F.col(risk) < 0.5, BANDS[1]).otherwise(BANDS[2])


def risk_scores(model: Model, rows: DataFrame) -> DataFrame:
    """Each row's probability of leaving, its Low / Medium / High band and the attribute that raises it most above the average."""
    names, known = sorted(set(ATTRIBUTES), reverse=True), ["employee_number", "department_name", "label"]
    belongs = np.array([[float(a == name) for name in names] for a in ATTRIBUTES])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pulls = model.inputs(batch) * model.coefficients[1:]
            risk = np.exp(-np.logaddexp(0, -(pulls.sum(axis=1) + model.coefficients[0])))
            driver = pa.array(names).take(pa.array((pulls @ belongs).argmax(axis=1)))
            yield pa.RecordBatch.from_arrays([*map(batch.column, known), pa.array(risk), driver], [*known, "attrition_risk", "main_driver"])

    scored = rows.select(*known, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES).mapInArrow(score, "employee_number long, department_name string, label double, attrition_risk double, main_driver string")
    return scored.withColumn("risk_band", risk_band("attrition_risk"))


def auc(model: Model, rows: DataFrame) -> float:
    """Area under the ROC curve on labelled rows."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="attrition_risk", metricName="areaUnderROC")
    return evaluator.evaluate(risk_scores(model, rows.where(F.col("label").isNotNull())).select("label", "attrition_risk"))


def attrition_drivers(roster: DataFrame) -> DataFrame:
    """Train on four fifths of the leavers and stayers and score every employee who has not left.

    ``held_out_auc`` says how well the model ranks the other fifth; it is the same on every row.
    """
    data = materialize(features(roster), "attrition_features")
    held_out = F.pmod(F.xxhash64("employee_number"), F.lit(5)) == 0
    model = fit(data.where(~held_out))
    active = data.where(F.col("cohort").isNull() | (F.col("cohort") != LEAVER))
    return risk_scores(model, active).drop("label").withColumn("held_out_auc", F.lit(auc(model, data.where(held_out))))


def risk_by_department(scores: DataFrame) -> DataFrame:
    """Employees in each risk band of every department, with their share of it. Bands without employees have a row too; NULL is a department."""
    counts = [F.count_if(F.col("risk_band") == band).alias(band) for band in BANDS]
    found = by_text(scores, [], "department_name", F.count(F.lit(1)).alias("active_employees"), F.max("held_out_auc").alias("auc"), *counts)
    bands = F.array(*(F.struct(F.lit(band).alias("risk_band"), F.col(band).alias("employees")) for band in BANDS))
    rows = found.select("department_name", "active_employees", "auc", F.inline(bands))
    return rows.select("department_name", "risk_band", "active_employees", "employees", (F.col("employees") / F.col("active_employees")).alias("share"), "auc")
