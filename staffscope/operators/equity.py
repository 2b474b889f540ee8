"""Pay and staying, compared between like and like: the adjusted pay gap and the retention curve.

Both report the company and every department. The employees are read once, into sums for each department; the company's
sums are the sums of these.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions.bands import attrition_flag
from staffscope.functions.text import canonical, fold

#: What pay is explained by, besides role and level. The gap is what remains between women and men.
EXPERIENCE = ["total_working_years", "years_at_company"]
#: A sum of squares below this share of its size before centring is rounding noise.
NOISE = 1e-12


def by_scope(sums: DataFrame) -> DataFrame:
    """Each row of `sums` (with `department`, folded, and `department_name`) once for the company and once for its department."""
    company = F.struct(F.lit("company").alias("scope"), F.lit(None).cast("string").alias("in_department"), F.lit(None).cast("string").alias("name"))
    department = F.struct(F.lit("department").alias("scope"), F.col("department").alias("in_department"), F.col("department_name").alias("name"))
    both = F.when(F.col("department").isNull(), F.array(company)).otherwise(F.array(company, department))
    kept = [c for c in sums.columns if c not in ("department", "department_name")]
    return sums.select(F.inline(both), *kept)


def _pair(a: str, b: str) -> str:
    return f"{a}*{b}"


def _without(regressor: str, squares: dict[str, Column], names: list[str], size: Column) -> dict[str, Column]:
    """Sums of products of `names` after taking out what `regressor` explains; one that has no variation of its own explains nothing."""
    own = squares[_pair(regressor, regressor)]
    out = {}
    for a, b in combinations_with_replacement(names, 2):
        if _pair(a, b) in squares:
            explained = squares[_pair(regressor, a)] * squares[_pair(regressor, b)] / own
            out[_pair(a, b)] = squares[_pair(a, b)] - F.when(own > NOISE * size, explained).otherwise(0.0)
    return out


def adjusted_pay_gap(roster: DataFrame) -> DataFrame:
    """How much less women earn than men, in percent of men's mean pay: as it stands, and at equal role, level and experience.

    The adjusted gap is the coefficient of being a woman in a least-squares fit of pay with a constant for each role and
    level. Such a constant needs no column of its own: pay, sex and experience are centred within each role and level,
    for which sums of products are enough. What experience explains is then taken out one regressor at a time. The
    coefficient is NULL if nothing of the difference between women and men is left to explain pay by.
    """
    names, pay = [*EXPERIENCE, "female"], "monthly_income"
    sex = fold("gender")
    used = roster.where(sex.isin("female", "male")).dropna(subset=["job_role", "job_level", pay, *EXPERIENCE]).select(
        fold("department").alias("department"), canonical("department").alias("department_name"), fold("job_role").alias("job_role"), "job_level",
        (sex == "female").cast("decimal(10,0)").alias("female"), *(F.col(c).cast("decimal(10,0)").alias(c) for c in [*EXPERIENCE, pay]),
    )
    products = [p for p in combinations_with_replacement([*names, pay], 2) if p != (pay, pay)]
    sums = {"n": F.count(F.lit(1)), **{c: F.sum(c) for c in [*names, pay]}, **{_pair(a, b): F.sum(F.col(a) * F.col(b)) for a, b in products}}
    cells = used.groupBy("department", "job_role", "job_level").agg(F.min("department_name").alias("department_name"), *(s.alias(c) for c, s in sums.items()))
    name = F.min("department_name").over(Window.partitionBy("department")).alias("department_name")
    scoped = by_scope(cells.select("department", name, "job_role", "job_level", *(F.col(f"`{c}`").cast("double").alias(c) for c in sums)))
    cells = scoped.groupBy("scope", "in_department", "job_role", "job_level").agg(F.min("name").alias("name"), *(F.sum(f"`{c}`").alias(c) for c in sums))

    def centred(a: str, b: str) -> Column:
        return F.sum(F.col(f"`{_pair(a, b)}`") - F.col(f"`{a}`") * F.col(f"`{b}`") / F.col("n"))

    groups = cells.groupBy("scope", "in_department").agg(
        F.min("name").alias("department_name"), F.sum("n").cast("bigint").alias("n"), F.sum("female").cast("bigint").alias("n_female"),
        F.sum(pay).alias("pay"), F.sum(f"`{_pair('female', pay)}`").alias("female_pay"),
        *(F.sum(f"`{_pair(c, c)}`").alias(f"size_{c}") for c in names), *(centred(a, b).alias(_pair(a, b)) for a, b in products),
    )
    left = {_pair(a, b): F.col(f"`{_pair(a, b)}`") for a, b in products}
    for k, regressor in enumerate(EXPERIENCE):
        left = _without(regressor, left, [*names[k + 1 :], pay], F.col(f"size_{regressor}"))
    own = left[_pair("female", "female")]
    n_male = F.col("n") - F.col("n_female")
    male, female = F.try_divide(F.col("pay") - F.col("female_pay"), n_male), F.try_divide("female_pay", "n_female")
    slope = F.when((own > NOISE * F.col("size_female")) & female.isNotNull(), left[_pair("female", pay)] / own)
    found = groups.select("scope", "department_name", "n_female", n_male.alias("n_male"), F.try_divide((male - female) * 100, male).alias("raw_gap_pct"), F.try_divide(-slope * 100, male).alias("adjusted_gap_pct"))
    company = roster.sparkSession.createDataFrame([("company",)], "scope string")
    nobody = company.join(found, "scope", "left_anti").withColumns({"n_female": F.lit(0), "n_male": F.lit(0)})
    return found.unionByName(nobody, allowMissingColumns=True)


def retention_curve(roster: DataFrame) -> DataFrame:
    """Share of employees who stay beyond each year of service, by the Kaplan-Meier estimate.

    Who is still employed counts as at risk up to their years so far, and as lost to sight afterwards. Employees are
    counted by department and year first, so the running totals and products go over one row a year.
    """
    counted = roster.where("years_at_company >= 0").groupBy(fold("department").alias("department"), "years_at_company").agg(
        F.min(canonical("department")).alias("department_name"), F.count(F.lit(1)).alias("n"), F.sum(attrition_flag("attrition")).alias("exits")
    )
    years = by_scope(counted).groupBy("scope", "in_department", "years_at_company").agg(F.min("name").alias("name"), F.sum("n").alias("n"), F.sum("exits").alias("exits"))
    group = Window.partitionBy("scope", "in_department")
    years = years.withColumns({"at_risk": F.sum("n").over(group.orderBy(F.desc("years_at_company"))), "department_name": F.min("name").over(group)})
    stay = 1 - F.col("exits") / F.col("at_risk")
    retained = F.product(stay).over(group.orderBy("years_at_company"))
    return years.select("scope", "department_name", "years_at_company", "at_risk", "exits", retained.alias("retained"))
