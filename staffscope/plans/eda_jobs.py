"""Exploratory analysis of the current roster: quality, descriptives,
distributions, attrition rates and correlations.

Leavers and stayers are roster employees whose attrition matches ``Yes`` or
``No`` (ignoring case, edge white space and no-break spaces); other values
belong to neither.  Categorical values group under the same matching and are
shown in their canonical spelling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.functions.numbers import mean_half_up, pct_half_up
from staffscope.functions.text import canonical
from staffscope.operators import profile as Q
from staffscope.operators import stats as S
from staffscope.operators.rates import LEAVER, STAYER, by_text, cohort, long_by_keys
from staffscope.plans.model_jobs import roster
from staffscope.plans.reference_sql import ROSTER_CTE
from staffscope.sources.tables import INTEGER_COLUMNS, TEXT_COLUMNS

RATE_KEYS = ["department", "job_role", "marital_status", "job_satisfaction", "over_time"]
FREQUENCY_KEYS = ["attrition", "department", "gender", "job_role", "marital_status", "job_satisfaction"]
DISTRIBUTION_COLUMNS = ["age", "monthly_income", "years_at_company"]
TREND_PAIRS = [
    ("total_working_years", "monthly_income"),
    ("years_with_curr_manager", "years_at_company"),
    ("years_at_company", "years_in_current_role"),
    ("years_in_current_role", "years_since_last_promotion"),
]


def _roster(spark: SparkSession, data_dir: str, r: DataFrame | None) -> DataFrame:
    """The given roster, or the current roster of the extract in ``data_dir``."""
    return r if r is not None else roster(spark, data_dir)


def _text_value(name: str, df: DataFrame):
    """Grouping value of a column as text: canonical spelling for text, digits for numbers."""
    if dict(df.dtypes)[name] == "string":
        return canonical(name)
    return F.col(name).cast("string")


def with_cohort(df: DataFrame) -> DataFrame:
    return df.withColumn("cohort", cohort("attrition"))


def roster_with_cohort(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    return with_cohort(_roster(spark, data_dir, r))


def column_summary(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    """Min, quartiles, median, mean, max and missing count for every integer column of the roster."""
    return S.column_summary(_roster(spark, data_dir, r), INTEGER_COLUMNS)


def cohort_split(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    r = roster_with_cohort(spark, data_dir, r)
    return r.where(F.col("cohort").isNotNull()).select("employee_number", "cohort")


def complete_cases(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    """Roster employees with every numeric column present."""
    return _roster(spark, data_dir, r).dropna(subset=Q.NUMERIC).select("employee_number")


def frequency_table(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    """Count, share of non-NULL values (2 places, half up) and rank per value of each main categorical column."""
    r = _roster(spark, data_dir, r)
    long = long_by_keys(r, {k: _text_value(k, r) for k in FREQUENCY_KEYS}, []).withColumnRenamed("key", "variable")
    g = by_text(long.where(F.col("value").isNotNull()), ["variable"], "value", F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("variable"))
    g = g.withColumn("pct", pct_half_up(F.col("n"), total, 2))
    w = Window.partitionBy("variable").orderBy(F.col("n").desc(), F.col("value"))
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def _rate_rows(r: DataFrame, keys: list[str]) -> DataFrame:
    """(key, value, total, leavers) over leavers and stayers for each key column."""
    c = with_cohort(r).where(F.col("cohort").isNotNull())
    c = c.withColumn("_leaver", (F.col("cohort") == LEAVER).cast("int"))
    long = long_by_keys(c, {k: _text_value(k, c) for k in keys}, ["_leaver"])
    sums = [F.count(F.lit(1)).alias("total"), F.sum("_leaver").cast("long").alias("leavers")]
    return by_text(long.where(F.col("value").isNotNull()), ["key"], "value", *sums)


def attrition_rate_by_key(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    """Attrition rate (1 place, half up) per value of each key column, highest first."""
    g = _rate_rows(_roster(spark, data_dir, r), RATE_KEYS)
    g = g.withColumn("rate", pct_half_up(F.col("leavers"), F.col("total"), 1))
    w = Window.partitionBy("key").orderBy(F.col("rate").desc(), F.col("value"))
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def attrition_rate_grid(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    c = roster_with_cohort(spark, data_dir, r).where(F.col("cohort").isNotNull())
    c = c.select(canonical("department").alias("department"), "job_level", (F.col("cohort") == LEAVER).cast("int").alias("_l"))
    sums = [F.count(F.lit(1)).alias("total"), F.sum("_l").cast("long").alias("leavers")]
    g = by_text(c.where(F.col("department").isNotNull() & F.col("job_level").isNotNull()), ["job_level"], "department", *sums)
    return g.select("department", "job_level", "total", "leavers").withColumn("rate", pct_half_up(F.col("leavers"), F.col("total"), 1))


def stacked_proportions(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    """Share of leavers and stayers inside each category value, values ranked by leaver share."""
    g = _rate_rows(_roster(spark, data_dir, r), RATE_KEYS)
    leaver_share = F.col("leavers") / F.col("total")
    w = Window.partitionBy("key").orderBy(leaver_share.desc(), F.col("value"))
    g = g.withColumn("leaver_rate_rank", F.row_number().over(w).cast("int"))
    outcomes = F.array(
        F.struct(F.lit("Yes").alias("outcome"), F.col("leavers").alias("n")),
        F.struct(F.lit("No").alias("outcome"), (F.col("total") - F.col("leavers")).alias("n")),
    )
    rows = g.select(F.col("key").alias("category"), "value", "total", "leaver_rate_rank", F.inline(outcomes))
    return rows.where(F.col("n") > 0).select(
        "category", "value", "outcome", "n", (F.col("n") / F.col("total")).alias("share"), "leaver_rate_rank"
    )


def leaver_overtime_profile(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    c = roster_with_cohort(spark, data_dir, r).where(F.col("cohort") == LEAVER)
    g = by_text(c.select(canonical("over_time").alias("over_time")), [], "over_time", F.count(F.lit(1)).alias("n"))
    g = g.withColumn("pct", pct_half_up(F.col("n"), F.sum("n").over(Window.partitionBy()), 1))
    w = Window.orderBy(F.col("n").desc(), F.col("over_time").asc_nulls_last())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def cohort_means(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    """Mean age, income and tenure (1 place, half up) for everyone, leavers and stayers."""
    c = roster_with_cohort(spark, data_dir, r)
    aggs = []
    for v in DISTRIBUTION_COLUMNS:
        for pop, cond in (("all", F.lit(True)), ("l", F.col("cohort") == LEAVER), ("s", F.col("cohort") == STAYER)):
            aggs += [F.sum(F.when(cond, F.col(v))).alias(f"{v}_{pop}_s"), F.count(F.when(cond, F.col(v))).alias(f"{v}_{pop}_n")]
    one = c.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"),
                mean_half_up(f"{v}_all_s", f"{v}_all_n", 1).alias("all_employees"),
                mean_half_up(f"{v}_l_s", f"{v}_l_n", 1).alias("leavers"),
                mean_half_up(f"{v}_s_s", f"{v}_s_n", 1).alias("stayers"),
            )
            for v in DISTRIBUTION_COLUMNS
        ]
    )
    return one.select(F.inline(rows))


def satisfaction_share_within_attrition(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    c = roster_with_cohort(spark, data_dir, r).where(F.col("cohort").isNotNull() & F.col("job_satisfaction").isNotNull())
    g = c.groupBy(F.when(F.col("cohort") == LEAVER, "Yes").otherwise("No").alias("attrition"), "job_satisfaction").agg(
        F.count(F.lit(1)).alias("n")
    )
    return g.withColumn("pct", pct_half_up(F.col("n"), F.sum("n").over(Window.partitionBy("attrition")), 1))


def _populations(c: DataFrame) -> DataFrame:
    """Each roster row once per population it belongs to: ``all`` and, if any, its cohort."""
    out = c.withColumn("population", F.explode(F.array(F.lit("all"), F.col("cohort"))))
    return out.where(F.col("population").isNotNull())


def describe_numeric(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    c = roster_with_cohort(spark, data_dir, r)
    return S.describe_numeric(_populations(c), Q.NUMERIC).select(
        "population", "variable", "n", "mean", "median", "sd", "min", "max"
    )


def histogram_bins(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    return S.histogram(_roster(spark, data_dir, r), DISTRIBUTION_COLUMNS, 15)


def _box_long(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    """(variable, grouping, group_value, value, employee_number) rows for the box plots."""
    c = roster_with_cohort(spark, data_dir, r)
    groups = F.array(
        F.struct(F.lit("none").alias("grouping"), F.lit("all").alias("group_value")),
        F.struct(
            F.lit("attrition").alias("grouping"),
            F.when(F.col("cohort") == LEAVER, "Yes").when(F.col("cohort") == STAYER, "No").alias("group_value"),
        ),
        F.struct(F.lit("job_level").alias("grouping"), F.col("job_level").cast("string").alias("group_value")),
    )
    g = c.select("employee_number", *DISTRIBUTION_COLUMNS, F.inline(groups)).where(F.col("group_value").isNotNull())
    return S.long_values(g, DISTRIBUTION_COLUMNS, ["employee_number", "grouping", "group_value"])


def boxplot_stats(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    return S.boxplot_stats(_box_long(spark, data_dir, r))


def boxplot_outliers(spark: SparkSession, data_dir: str, r: DataFrame | None = None, boxes: DataFrame | None = None) -> DataFrame:
    return S.boxplot_outliers(_box_long(spark, data_dir, r), "employee_number", boxes)


def _correlation_input(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    c = roster_with_cohort(spark, data_dir, r).where(F.col("cohort").isNotNull())
    c = c.withColumn("attrition_flag", (F.col("cohort") == LEAVER).cast("int"))
    return c.withColumn("population", F.explode(F.array(F.lit("all"), F.col("cohort"))))


def correlation_matrix(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    variables = {"all": Q.NUMERIC + ["attrition_flag"], LEAVER: Q.NUMERIC, STAYER: Q.NUMERIC}
    return S.correlation_matrix(_correlation_input(spark, data_dir, r), variables)


def top_correlated_pairs(spark: SparkSession, data_dir: str, r: DataFrame | None = None, matrix: DataFrame | None = None) -> DataFrame:
    variables = {"all": Q.NUMERIC + ["attrition_flag"], STAYER: Q.NUMERIC}
    m = matrix if matrix is not None else S.correlation_matrix(_correlation_input(spark, data_dir, r), variables)
    return S.top_pairs(m, ["all", STAYER])


def income_correlations(spark: SparkSession, data_dir: str, r: DataFrame | None = None, matrix: DataFrame | None = None) -> DataFrame:
    m = matrix if matrix is not None else S.correlation_matrix(_correlation_input(spark, data_dir, r), {"all": Q.NUMERIC + ["attrition_flag"]})
    return S.correlations_with(m, "all", "monthly_income", ["attrition_flag"], descending=True)


def attrition_correlations(spark: SparkSession, data_dir: str, r: DataFrame | None = None, matrix: DataFrame | None = None) -> DataFrame:
    m = matrix if matrix is not None else S.correlation_matrix(_correlation_input(spark, data_dir, r), {"all": Q.NUMERIC + ["attrition_flag"]})
    out = S.correlations_with(m, "all", "attrition_flag", ["attrition_flag"], descending=False)
    return out.select("variable", "r", F.when(F.col("r").isNotNull(), F.col("r") > 0).alias("positive"), "rank")


def _stayer_pairs(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    c = roster_with_cohort(spark, data_dir, r).where(F.col("cohort") == STAYER)
    pairs = F.array(
        *[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).alias("xv"), F.col(y).alias("yv")) for x, y in TREND_PAIRS]
    )
    return c.select(F.inline(pairs)).where(F.col("xv").isNotNull() & F.col("yv").isNotNull())


def linear_trend(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    fit = S.linear_fit(_stayer_pairs(spark, data_dir, r))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    return fit.select(
        "x", "y", "n",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r2")).alias("r2"),
    )


def trend_band(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    return S.trend_band(S.linear_fit(_stayer_pairs(spark, data_dir, r)), 80)


def scatter_density(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    p = _stayer_pairs(spark, data_dir, r)
    return p.groupBy("x", "y", F.col("xv").cast("int").alias("x_value"), F.col("yv").cast("int").alias("y_value")).agg(
        F.count(F.lit(1)).alias("n")
    )


def approx_income_quartiles(spark: SparkSession, data_dir: str, r: DataFrame | None = None) -> DataFrame:
    return S.approx_quartiles(_roster(spark, data_dir, r), "job_level", "monthly_income")


def first_rows(spark: SparkSession, data_dir: str, r: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The k lowest and k highest employee numbers of the roster."""
    r = _roster(spark, data_dir, r).select("employee_number", "age", "department", "job_role", "monthly_income", "attrition")
    parts = []
    for end, order in (("first", F.col("employee_number").asc()), ("last", F.col("employee_number").desc())):
        top = r.withColumn("position", F.row_number().over(Window.orderBy(order)).cast("int")).where(F.col("position") <= k)
        parts.append(top.withColumn("end", F.lit(end)))
    cols = ["end", "position", "employee_number", "age", "department", "job_role", "monthly_income", "attrition"]
    return reduce(lambda a, b: a.unionByName(b), [p.select(*cols) for p in parts])


#: Text and coded columns of the roster that are summarised by their levels.
LEVEL_COLUMNS = [*TEXT_COLUMNS, "job_level", "job_satisfaction", "performance_rating", "work_life_balance"]


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels, missing values and text lengths of the roster's text and coded columns, texts as they are spelled."""
    return Q.level_summary(roster(spark, data_dir, ["employee_number", *LEVEL_COLUMNS]), LEVEL_COLUMNS)


def _levels_sql(column: str) -> str:
    rows = [f"SELECT '{column}' AS variable, 'count' AS statistic, CAST({column} AS VARCHAR) AS level, count(*) AS value FROM roster WHERE {column} IS NOT NULL GROUP BY {column}",
            f"SELECT '{column}', 'missing', NULL, count_if({column} IS NULL) FROM roster"]
    if column in TEXT_COLUMNS:
        rows += [f"SELECT '{column}', '{name}_length', NULL, {name}(length({column})) FROM roster" for name in ("min", "max")]
    return " UNION ALL ".join(rows)


LEVELS_SQL = {"categorical_summary": f"WITH {ROSTER_CTE} " + " UNION ALL ".join(map(_levels_sql, LEVEL_COLUMNS))}
