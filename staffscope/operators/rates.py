"""Counts, shares and attrition rates over employees.

Every operator here is one ``groupBy`` with partial (map-side) aggregation,
so a value held by a third of all employees costs no more than any other:
each task sends one partial row per value.  Totals for shares come from a
window over the already-aggregated groups, never over employee rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions.numbers import pct_decimal, pct_half_up
from staffscope.functions.text import fold

LEAVER = "leavers"
STAYER = "stayers"


def cohort(attrition: Column | str) -> Column:
    """``leavers`` for Yes, ``stayers`` for No (folded matching), NULL otherwise."""
    k = fold(attrition)
    return F.when(k == "yes", LEAVER).when(k == "no", STAYER)


def share_of_total(df: DataFrame, key: str, count_name: str = "employee_count") -> DataFrame:
    """Rows per ``key`` value (NULL a group) and their share of all rows, decimal(5,2) half up."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return g.select(key, count_name, pct_decimal(F.col(count_name), total, 2).alias("percentage"))


def by_text(df: DataFrame, keys: list[str], value: str, *sums: Column) -> DataFrame:
    """Aggregate per ``keys`` and text, texts that match (``fold``) being one group shown in its least spelling."""
    groups = df.groupBy(*keys, fold(value).alias("_folded")).agg(F.min(value).alias(value), *sums)
    return groups.drop("_folded")


def attrition_rate_by(df: DataFrame, key: Column, flag: str = "attrition_flag", places: int = 1) -> DataFrame:
    """``total``, ``leavers`` and ``rate`` (half up, ``places`` decimals) per value of ``key``."""
    return df.groupBy(key.alias("value")).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col(flag)).cast("long").alias("leavers"),
    ).withColumn("rate", pct_half_up(F.col("leavers"), F.col("total"), places))


def rank_within(df: DataFrame, part: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1.. within each ``part`` group (over aggregated rows only)."""
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def long_by_keys(df: DataFrame, keys: dict[str, Column], extra: list[str]) -> DataFrame:
    """One row per (input row, key): columns ``key`` and ``value`` (as text) plus ``extra``.

    Lets one ``groupBy("key", "value")`` compute per-value statistics for
    several columns in a single pass instead of one job per column.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), c.cast("string").alias("value")) for k, c in keys.items()])
    return df.select(F.inline(pairs), *extra)
