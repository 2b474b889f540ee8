"""Survey waves: the baseline before the initiative, the follow-up after it,
their labelled history, and the before/after comparisons.

The baseline wave is the current scores of every active employee; the
follow-up wave is one row per distinct survey submission.  Pairs join each
employee's baseline row to every follow-up row of that employee, so repeat
answers multiply as in any join.  Because the baseline row comes from the
same roster row as the employee attributes, a pair needs only one join of
employee-grain data with the follow-up rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffscope.functions import bands as B
from staffscope.functions.numbers import div_or_null, mean_decimal, mean_difference_decimal
from staffscope.sources.tables import SCORES

BASELINE = "BASELINE"
FOLLOW_UP = "POST_PINGPONG"

# Short metric names used in paired reports, with their display names.
METRICS = [
    ("env_sat", "environment_satisfaction", "Environment Satisfaction"),
    ("job_inv", "job_involvement", "Job Involvement"),
    ("job_sat", "job_satisfaction", "Job Satisfaction"),
    ("rel_sat", "relationship_satisfaction", "Relationship Satisfaction"),
    ("wlb", "work_life_balance", "Work Life Balance"),
]

HISTORY_COLUMNS = [
    "satisfaction_history_id",
    "employee_number",
    "survey_date",
    *SCORES,
    "survey_type",
    "environment_satisfaction_label",
    "job_involvement_label",
    "job_satisfaction_label",
    "relationship_satisfaction_label",
    "work_life_balance_label",
    "environment_satisfaction_pct",
    "job_satisfaction_pct",
]


# Roster columns that the baseline wave is made of, and those of the employee attributes that pairs show as well.
BASELINE_SOURCES = ["employee_number", "attrition", *SCORES]
PAIR_SOURCES = BASELINE_SOURCES + [
    "age", "gender", "marital_status", "department", "job_role", "job_level", "education", "distance_from_home",
    "years_at_company", "years_since_last_promotion", "monthly_income", "performance_rating",
]


def baseline_wave(roster: DataFrame) -> DataFrame:
    """Current scores of every active roster employee, dated at the as-of date."""
    return roster.where(B.attrition_flag("attrition") == 0).select(
        "employee_number",
        F.lit(B.AS_OF).alias("survey_date"),
        *SCORES,
        F.lit(BASELINE).alias("survey_type"),
    )


def follow_up_wave(survey: DataFrame) -> DataFrame:
    """One row per distinct submission; the date falls back to the submission day."""
    distinct = survey.dropDuplicates(["response_id"])
    return distinct.select(
        "response_id",
        "employee_number",
        *SCORES,
        F.coalesce(F.col("datasurvey"), F.to_date("submitted_at")).alias("survey_date"),
        F.lit(FOLLOW_UP).alias("survey_type"),
        "submitted_at",
        "received_at",
    )


def label_wave(rows: DataFrame) -> DataFrame:
    """Adds the five score labels and the two percentages."""
    return rows.select(
        "*",
        B.decode_scale("environment_satisfaction", B.SATISFACTION_LABELS).alias("environment_satisfaction_label"),
        B.decode_scale("job_involvement", B.INVOLVEMENT_LABELS).alias("job_involvement_label"),
        B.decode_scale("job_satisfaction", B.SATISFACTION_LABELS).alias("job_satisfaction_label"),
        B.decode_scale("relationship_satisfaction", B.SATISFACTION_LABELS).alias("relationship_satisfaction_label"),
        B.decode_scale("work_life_balance", B.WORK_LIFE_LABELS).alias("work_life_balance_label"),
        B.scale_to_percent("environment_satisfaction").alias("environment_satisfaction_pct"),
        B.scale_to_percent("job_satisfaction").alias("job_satisfaction_pct"),
    )


def history_rows(baseline: DataFrame, follow_up: DataFrame) -> DataFrame:
    """Both waves, labelled, without ids (for reports that do not show them)."""
    cols = ["employee_number", "survey_date", *SCORES, "survey_type"]
    return label_wave(baseline.select(*cols).unionByName(follow_up.select(*cols)))


def wave_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("survey_type").agg(F.count(F.lit(1)).alias("total"))


def paired_employees(wide: DataFrame) -> DataFrame:
    """Employees that pass the pairing joins (resolved department and role) and have a baseline row."""
    return wide.where(
        F.col("department_name").isNotNull() & F.col("job_role_name").isNotNull() & (F.col("attrition_flag") == 0)
    )


def wave_pairs(wide: DataFrame, follow_up: DataFrame) -> DataFrame:
    """One row per (baseline row, follow-up row) of the same employee.

    ``wide`` is the employee-wide view of the roster; its scores are the
    baseline wave.  Output: employee attributes, ``<m>_before``/``_after``/
    ``_delta`` and labels for each metric, and percentage columns.
    """
    before = label_wave(paired_employees(wide).select(
        "employee_number", "age", "age_band", "gender", "marital_status", "generation", "department_name",
        "job_role_name", F.col("role_job_level").alias("job_level"), "job_level_label", "is_manager", *SCORES,
    ))
    before = before.select(
        "employee_number", "age", "age_band", "gender", "marital_status", "generation", "department_name",
        "job_role_name", "job_level", "job_level_label", "is_manager",
        *[F.col(score).alias(f"{short}_before") for short, score, _ in METRICS],
        *[F.col(f"{score}_label").alias(f"{short}_label_before") for short, score, _ in METRICS],
        F.col("environment_satisfaction_pct").alias("env_sat_pct_before"),
        F.col("job_satisfaction_pct").alias("job_sat_pct_before"),
    )
    after = label_wave(follow_up.select("employee_number", *SCORES)).select(
        "employee_number",
        *[F.col(score).alias(f"{short}_after") for short, score, _ in METRICS],
        *[F.col(f"{score}_label").alias(f"{short}_label_after") for short, score, _ in METRICS],
        F.col("environment_satisfaction_pct").alias("env_sat_pct_after"),
        F.col("job_satisfaction_pct").alias("job_sat_pct_after"),
    )
    pairs = before.join(after, "employee_number")
    return pairs.select(
        "*",
        *[(F.col(f"{s}_after") - F.col(f"{s}_before")).cast("int").alias(f"{s}_delta") for s, _, _ in METRICS],
        (F.col("env_sat_pct_after") - F.col("env_sat_pct_before")).cast("decimal(6,2)").alias("env_sat_pct_delta"),
        (F.col("job_sat_pct_after") - F.col("job_sat_pct_before")).cast("decimal(6,2)").alias("job_sat_pct_delta"),
    )


COMPARISON_COLUMNS = [
    "employee_number", "age", "age_band", "gender", "marital_status", "generation", "department_name",
    "job_role_name", "job_level", "job_level_label", "is_manager",
    *[f"{s}_before" for s, _, _ in METRICS],
    *[f"{s}_after" for s, _, _ in METRICS],
    *[f"{s}_delta" for s, _, _ in METRICS],
    *[c for s, _, _ in METRICS for c in (f"{s}_label_before", f"{s}_label_after")],
    "env_sat_pct_before", "env_sat_pct_after", "env_sat_pct_delta",
    "job_sat_pct_before", "job_sat_pct_after", "job_sat_pct_delta",
]


def wave_comparison(pairs: DataFrame) -> DataFrame:
    return pairs.select(*COMPARISON_COLUMNS)


def total_delta(pairs: DataFrame) -> F.Column:
    return reduce(lambda a, b: a + b, [F.col(f"{s}_delta") for s, _, _ in METRICS]).cast("int")


def wave_improvements(pairs: DataFrame) -> DataFrame:
    t = total_delta(pairs)
    return pairs.select(
        "employee_number", "age", "gender", "department_name", "job_role_name",
        t.alias("total_delta"),
        F.when(t > 0, "Improved").when(t < 0, "Deteriorated").otherwise("No Change").alias("improvement_status"),
    )


def _metric_sums(pairs: DataFrame) -> DataFrame:
    """One aggregate with, per metric, counts and sums of before, after and delta."""
    aggs = [F.count(F.lit(1)).alias("_pairs")]
    for s, _, _ in METRICS:
        d = F.col(f"{s}_delta")
        aggs += [
            F.count_if(d > 0).alias(f"{s}_up"),
            F.count_if(d < 0).alias(f"{s}_down"),
            F.count_if(d == 0).alias(f"{s}_level"),
            F.count(d).alias(f"{s}_nd"),
            F.sum(f"{s}_before").alias(f"{s}_sb"),
            F.count(f"{s}_before").alias(f"{s}_nb"),
            F.sum(f"{s}_after").alias(f"{s}_sa"),
            F.count(f"{s}_after").alias(f"{s}_na"),
        ]
    return pairs.agg(*aggs)


def _per_metric(one: DataFrame, fields) -> DataFrame:
    rows = F.array(*[F.struct(*fields(s, name)) for s, _, name in METRICS])
    return one.select(F.inline(rows))


def metric_change_counts(pairs: DataFrame) -> DataFrame:
    one = _metric_sums(pairs)
    return _per_metric(
        one,
        lambda s, name: [
            F.lit(s).alias("metric"),
            F.col("_pairs").alias("total_employees"),
            F.col(f"{s}_up").alias("improved"),
            F.col(f"{s}_down").alias("deteriorated"),
            F.col(f"{s}_level").alias("no_change"),
            mean_difference_decimal(f"{s}_sa", f"{s}_na", f"{s}_sb", f"{s}_nb").alias("avg_change"),
        ],
    )


def metric_before_after(pairs: DataFrame) -> DataFrame:
    one = _metric_sums(pairs)

    def fields(s, name):
        b = div_or_null(F.col(f"{s}_sb"), F.col(f"{s}_nb"))
        a = div_or_null(F.col(f"{s}_sa"), F.col(f"{s}_na"))
        return [F.lit(name).alias("metric"), b.alias("avg_before"), a.alias("avg_after"), (a - b).alias("delta")]

    return _per_metric(one, fields)


def initiative_impact(pairs: DataFrame) -> DataFrame:
    one = _metric_sums(pairs)

    def fields(s, name):
        b = div_or_null(F.col(f"{s}_sb"), F.col(f"{s}_nb"))
        a = div_or_null(F.col(f"{s}_sa"), F.col(f"{s}_na"))
        return [
            F.lit(name).alias("metric"),
            F.try_divide((a - b) * 100, b).alias("change_pct"),
            div_or_null(F.col(f"{s}_up") * 100, F.col(f"{s}_nd")).alias("improved_pct"),
            div_or_null(F.col(f"{s}_down") * 100, F.col(f"{s}_nd")).alias("deteriorated_pct"),
        ]

    return _per_metric(one, fields)


def top_movers(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The k pairs with the largest and the k with the smallest summed change."""
    t = total_delta(pairs)
    scored = pairs.select(
        "employee_number", "department_name", "job_role_name", *[f"{s}_delta" for s, _, _ in METRICS], t.alias("total")
    ).where(F.col("total").isNotNull())
    ties = [F.col("employee_number")] + [F.col(f"{s}_delta") for s, _, _ in METRICS]
    out = []
    for direction, order in (("improvement", F.col("total").desc()), ("deterioration", F.col("total").asc())):
        w = Window.orderBy(order, *ties)
        top = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        out.append(top.withColumn("direction", F.lit(direction)))
    cols = ["direction", "rank", "employee_number", "department_name", "job_role_name",
            *[f"{s}_delta" for s, _, _ in METRICS], "total"]
    return out[0].select(*cols).unionByName(out[1].select(*cols))


def history_with_department(history: DataFrame, wide: DataFrame) -> DataFrame:
    """History rows of employees with a resolved department, with the department name."""
    emp = wide.where(F.col("department_name").isNotNull()).select("employee_number", "department_name")
    return history.join(emp, "employee_number")


def _wave_means(g):
    def mean(c):
        return div_or_null(F.sum(c), F.count(c))

    return [
        F.count(F.lit(1)).alias("employee_count"),
        mean("environment_satisfaction").alias("avg_env_sat"),
        mean("job_involvement").alias("avg_job_inv"),
        mean("job_satisfaction").alias("avg_job_sat"),
        mean("relationship_satisfaction").alias("avg_rel_sat"),
        mean("work_life_balance").alias("avg_wlb"),
        mean("environment_satisfaction_pct").alias("avg_env_sat_pct"),
        mean("job_satisfaction_pct").alias("avg_job_sat_pct"),
    ]


def wave_stats_by_department(history: DataFrame, wide: DataFrame) -> DataFrame:
    rows = history_with_department(history, wide)
    e = F.col("environment_satisfaction")
    return rows.groupBy("department_name", "survey_type").agg(
        *_wave_means(rows),
        F.count_if(e == 1).alias("env_sat_low"),
        F.count_if(e == 2).alias("env_sat_medium"),
        F.count_if(e == 3).alias("env_sat_high"),
        F.count_if(e == 4).alias("env_sat_very_high"),
    )


def wave_stats_by_generation(history: DataFrame, employees: DataFrame) -> DataFrame:
    rows = history.join(employees.select("employee_number", "generation"), "employee_number")
    return rows.groupBy("generation", "survey_type").agg(*_wave_means(rows))


def department_wave_report(history: DataFrame, wide: DataFrame) -> DataFrame:
    """Respondents and five means to two decimals per department and wave, in report order."""
    rows = history_with_department(history, wide)
    aggs = [F.count(F.lit(1)).alias("employee_count")]
    names = {"environment_satisfaction": "avg_env_sat", "job_involvement": "avg_job_inv",
             "job_satisfaction": "avg_job_sat", "relationship_satisfaction": "avg_rel_sat",
             "work_life_balance": "avg_wlb"}
    for score in SCORES:
        aggs += [F.sum(score).alias(f"_s_{score}"), F.count(score).alias(f"_n_{score}")]
    g = rows.groupBy("department_name", "survey_type").agg(*aggs)
    g = g.select(
        "department_name", "survey_type", "employee_count",
        *[mean_decimal(f"_s_{s}", f"_n_{s}").alias(names[s]) for s in SCORES],
    )
    w = Window.orderBy("department_name", "survey_type")
    return g.withColumn("report_order", F.row_number().over(w).cast("int"))


def missing_follow_up(wide: DataFrame, follow_up: DataFrame) -> DataFrame:
    """Active employees with a resolved department and no follow-up row."""
    active = wide.where(F.col("department_name").isNotNull() & (F.col("attrition_flag") == 0))
    # One row per answering employee: pre-aggregated, so a hot employee number adds nothing to the join.
    answered = follow_up.select("employee_number").distinct()
    return active.join(answered, "employee_number", "left_anti").select("employee_number", "age", "gender", "department_name")
