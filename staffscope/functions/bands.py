"""Derived employee attributes: bands, labels, flags and dates.

Every band and scale gives ``Unknown`` for NULL or for a value outside its
listed ranges.  Ranges include both ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffscope.functions.text import _col, fold

# Reference date of the model: the last extract run before the initiative.
AS_OF = dt.date(2026, 1, 22)
RETIREMENT_AGE = 60
RETIREMENT_HORIZON = 5
UNKNOWN = "Unknown"

# Ordinal scales: code -> label.
JOB_LEVEL_LABELS = {1: "Associate", 2: "Specialist", 3: "Expert", 4: "Lead", 5: "Principal"}
EDUCATION_LABELS = {1: "Below College", 2: "College", 3: "Bachelor", 4: "Master", 5: "Doctor"}
SATISFACTION_LABELS = {1: "Low", 2: "Medium", 3: "High", 4: "Very High"}
INVOLVEMENT_LABELS = SATISFACTION_LABELS
PERFORMANCE_LABELS = {1: "Low", 2: "Good", 3: "Excellent", 4: "Outstanding"}
WORK_LIFE_LABELS = {1: "Bad", 2: "Good", 3: "Better", 4: "Best"}

# Inclusive ranges: (low, high or None for open-ended, label).
AGE_BANDS = [(18, 19, "18-19"), (20, 29, "20-29"), (30, 39, "30-39"), (40, 49, "40-49"), (50, 59, "50-59"), (60, None, "60+")]
GENERATIONS = [
    (1946, 1964, "Baby Boomers"),
    (1965, 1980, "Generation X"),
    (1981, 1996, "Millennials"),
    (1997, 2010, "Generation Z"),
    (2011, 2024, "Generation Alpha"),
    (2025, None, "Generation Beta"),
]
DISTANCE_BANDS = [(0, 5, "Near (0-5)"), (6, 15, "Medium (6-15)"), (16, None, "Far (>15)")]
TENURE_CATEGORIES = [(0, 1, "New Hire (0-1)"), (2, 5, "Early (2-5)"), (6, 10, "Mid (6-10)"), (11, None, "Senior (11+)")]
TENURE_ORDER = [label for _, _, label in TENURE_CATEGORIES] + [UNKNOWN]


def decode_scale(code: Column | str, labels: dict[int, str]) -> Column:
    """Label of an ordinal code; NULL or an unlisted code gives ``Unknown``."""
    c = _col(code)
    expr = None
    for k, label in labels.items():
        expr = F.when(c == k, label) if expr is None else expr.when(c == k, label)
    return expr.otherwise(UNKNOWN)


def band(value: Column | str, ranges: list[tuple[int, int | None, str]]) -> Column:
    """Label of the inclusive range holding ``value``; else ``Unknown``."""
    c = _col(value)
    expr = None
    for lo, hi, label in ranges:
        cond = c >= lo if hi is None else c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN)


def age_band(age: Column | str) -> Column:
    return band(age, AGE_BANDS)


def birth_year(age: Column | str, as_of: dt.date = AS_OF) -> Column:
    return (F.lit(as_of.year) - _col(age)).cast("int")


def generation(age: Column | str, as_of: dt.date = AS_OF) -> Column:
    return band(birth_year(age, as_of), GENERATIONS)


def years_to_retirement(age: Column | str) -> Column:
    return (F.lit(RETIREMENT_AGE) - _col(age)).cast("int")


def retirement_risk(age: Column | str) -> Column:
    return F.when(_col(age) >= RETIREMENT_AGE, 1).otherwise(0)


def retire_within_horizon(age: Column | str) -> Column:
    """1 when retirement is 0 to 5 years away, else 0 (NULL age gives 0)."""
    return F.when(years_to_retirement(age).between(0, RETIREMENT_HORIZON), 1).otherwise(0)


def retire_within_horizon_text(age: Column | str) -> Column:
    return F.when(retire_within_horizon(age) == 1, "Within 5 years").otherwise("No")


def attrition_flag(attrition: Column | str) -> Column:
    """1 when attrition matches ``Yes`` (any case, edge space), else 0."""
    return F.when(fold(attrition) == "yes", 1).otherwise(0)


def is_manager(role: Column | str) -> Column:
    r = _col(role)
    return F.when(r.ilike("%manager%") | r.ilike("%director%"), 1).otherwise(0)


def distance_band(distance: Column | str) -> Column:
    return band(distance, DISTANCE_BANDS)


def tenure_category(years: Column | str) -> Column:
    return band(years, TENURE_CATEGORIES)


def compensation_level(monthly_income: Column | str) -> Column:
    c = _col(monthly_income)
    return F.when(c < 3000, "Low").when(c <= 8000, "Medium").when(c > 8000, "High").otherwise(UNKNOWN)


def annual_income(monthly_income: Column | str) -> Column:
    return (_col(monthly_income).cast("long") * 12).cast("long")


def scale_to_percent(score: Column | str, lo: int = 1, hi: int = 4) -> Column:
    """(score - lo) * 100 / (hi - lo) as decimal(5,2), half up; NULL stays NULL, overflow gives NULL."""
    raw = (_col(score).cast("decimal(12,0)") - lo) * 100 / (hi - lo)
    return F.round(raw, 2).try_cast("decimal(5,2)")


def movement_date(years_since_promotion: Column | str, leaver_flag: Column | str, as_of: dt.date = AS_OF) -> Column:
    """As-of date minus the years since last promotion, for stayers; NULL for leavers."""
    years = _col(years_since_promotion)
    return F.when(_col(leaver_flag) != 1, F.add_months(F.lit(as_of), years * -12))


def years_between(d: Column | str, as_of: dt.date = AS_OF) -> Column:
    """Calendar-year boundaries crossed from ``d`` to ``as_of``."""
    return (F.lit(as_of.year) - F.year(_col(d))).cast("int")
