"""Dashboard measures and the scheduled refresh and exploratory report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.operators import equity
from staffscope.operators import measures as D
from staffscope.operators import model as M
from staffscope.operators import waves as W
from staffscope.operators.survey_history import numbered_rows
from staffscope.plans import eda_jobs as E
from staffscope.plans import quality_jobs as QJ
from staffscope.plans.model_jobs import publish_model, roster
from staffscope.plans.reference_sql import ROSTER_CTE, canonical_sql, fold_sql
from staffscope.session import run_folder
from staffscope.sources.tables import read_survey, row_counts, write_table


def analytics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee analytics view, derived in one pass from the roster."""
    return M.employee_analytics(M.employee_wide(roster(spark, data_dir)))


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster with its derived columns, for measures that need no department or role name."""
    return M.with_attributes(roster(spark, data_dir))


def gender_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.gender_parity(analytics_view(spark, data_dir))


def pay_gap_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.pay_gap_by_role(analytics_view(spark, data_dir))


def progression_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    r = roster(spark, data_dir, ["gender", "job_role", "job_level", "years_in_current_role", "years_since_last_promotion"])
    view = M.with_role(r, M.job_roles(r)).drop("job_level").withColumnRenamed("role_job_level", "job_level")
    return D.progression_by_gender(view)


def workforce_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.workforce_composition(analytics_view(spark, data_dir))


def retirement_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.retirement_exposure(analytics_view(spark, data_dir))


def satisfaction_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.satisfaction_by_segment(analytics_view(spark, data_dir))


def satisfaction_vs_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.satisfaction_vs_performance(employees(spark, data_dir))


def commute_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.commute_effect(employees(spark, data_dir))


def turnover_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.turnover_patterns(analytics_view(spark, data_dir))


def pay_vs_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.pay_vs_performance(employees(spark, data_dir))


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.salary_distribution(employees(spark, data_dir))


def adjusted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["employee_number", "department", "gender", "job_role", "job_level", "monthly_income", *equity.EXPERIENCE]
    return equity.adjusted_pay_gap(roster(spark, data_dir, columns))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.retention_curve(roster(spark, data_dir, ["employee_number", "department", "attrition", "years_at_company"]))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model and history, then rebuild every dashboard measure table from them.

    Measures read the published ``employee_analytics`` view (joins over the
    stored model tables); survey measures read the stored history.  Returns
    the row count of each refreshed table.
    """
    folder = run_folder(spark, "dashboard")
    tables = publish_model(spark, data_dir, f"{folder}/model")
    view = M.analytic_views(tables)["employee_analytics"]
    stored_view = write_table(view, f"{folder}/employee_analytics")
    survey = W.follow_up_wave(read_survey(spark, data_dir))
    stored_roster = spark.read.parquet(f"{folder}/model/roster").drop("_slice", "_pos")
    history = numbered_rows(W.baseline_wave(stored_roster).unionByName(survey, allowMissingColumns=True))
    history = write_table(history, f"{folder}/f_satisfaction_history", partition_by=["survey_type"])
    wide = M.employee_wide(stored_roster, tables["d_department"], tables["d_job_role"])
    pairs = write_table(W.wave_pairs(wide, survey), f"{folder}/wave_comparison")
    outputs = {name: fn(stored_view) for name, fn in D.MEASURES.items()}
    outputs.update(
        {
            "wave_stats_by_department": W.wave_stats_by_department(history, wide),
            "wave_stats_by_generation": W.wave_stats_by_generation(history, tables["d_employee"]),
            "department_wave_report": W.department_wave_report(history, wide),
            "metric_change_counts": W.metric_change_counts(pairs),
            "metric_before_after": W.metric_before_after(pairs),
            "initiative_impact": W.initiative_impact(pairs),
            "top_movers": W.top_movers(pairs),
            "wave_counts": W.wave_counts(history),
        }
    )
    stored = {name: write_table(df, f"{folder}/{name}") for name, df in outputs.items()}
    return row_counts(stored)


EXPLORATORY_SECTIONS = {
    "missing_values": QJ.missing_values,
    "duplicate_rows": QJ.duplicate_rows,
    "constant_columns": QJ.constant_columns,
    "column_roles": QJ.column_roles,
    "column_summary": E.column_summary,
    "describe_numeric": E.describe_numeric,
    "frequency_table": E.frequency_table,
    "cohort_means": E.cohort_means,
    "histogram_bins": E.histogram_bins,
    "boxplot_stats": E.boxplot_stats,
    "boxplot_outliers": E.boxplot_outliers,
    "attrition_rate_by_key": E.attrition_rate_by_key,
    "attrition_rate_grid": E.attrition_rate_grid,
    "stacked_proportions": E.stacked_proportions,
    "leaver_overtime_profile": E.leaver_overtime_profile,
    "satisfaction_share_within_attrition": E.satisfaction_share_within_attrition,
    "correlation_matrix": E.correlation_matrix,
    "top_correlated_pairs": E.top_correlated_pairs,
    "income_correlations": E.income_correlations,
    "attrition_correlations": E.attrition_correlations,
    "linear_trend": E.linear_trend,
    "trend_band": E.trend_band,
    "scatter_density": E.scatter_density,
}


# Sections computed from the roster (the others read the raw extract).
ROSTER_SECTIONS = {name for name, fn in EXPLORATORY_SECTIONS.items() if fn.__module__ == E.__name__}

# Sections that start from the stored table of an earlier one.
BUILT_ON = {"boxplot_outliers": "boxplot_stats"} | dict.fromkeys(["top_correlated_pairs", "income_correlations", "attrition_correlations"], "correlation_matrix")


def exploratory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every exploratory section over the roster and store each result table.

    The roster is computed once and stored; every section then reads the
    stored copy.  The correlation matrix and the quartiles of the box plots
    are worked out once and shared by all sections that need them.  Returns
    the row count of each section's table.
    """
    folder = run_folder(spark, "exploratory_report")
    stored_roster = write_table(roster(spark, data_dir), f"{folder}/roster")
    stored = {}
    for name, fn in EXPLORATORY_SECTIONS.items():
        earlier = [stored[BUILT_ON[name]]] if name in BUILT_ON else []
        result = fn(spark, data_dir, stored_roster, *earlier) if name in ROSTER_SECTIONS else fn(spark, data_dir)
        stored[name] = write_table(result, f"{folder}/{name}")
    return row_counts(stored)


RETENTION_CURVE_SQL = f"""WITH {ROSTER_CTE},
scoped AS (
  SELECT 'company' AS scope, NULL AS key, NULL AS department_name, years_at_company, attrition FROM roster
  UNION ALL
  SELECT 'department', {fold_sql('department')}, {canonical_sql('department')}, years_at_company, attrition FROM roster WHERE department IS NOT NULL
),
years AS (
  SELECT scope, key, min(department_name) AS department_name, years_at_company, count(*) AS n, count_if({fold_sql('attrition')} = 'yes') AS exits
  FROM scoped WHERE years_at_company >= 0 GROUP BY scope, key, years_at_company
),
risk AS (SELECT *, sum(n) OVER (PARTITION BY scope, key ORDER BY years_at_company DESC) AS at_risk FROM years)
SELECT scope, min(department_name) OVER (PARTITION BY scope, key) AS department_name, years_at_company, CAST(at_risk AS BIGINT) AS at_risk, exits,
       product(1 - exits / at_risk) OVER (PARTITION BY scope, key ORDER BY years_at_company) AS retained
FROM risk"""

RETENTION_SQL = {"retention_curve": RETENTION_CURVE_SQL}
