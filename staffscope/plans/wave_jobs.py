"""Survey-wave jobs: the satisfaction history and the before/after reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.functions.bands import attrition_flag
from staffscope.operators import model as M
from staffscope.operators import waves as W
from staffscope.operators.rates import share_of_total
from staffscope.operators.survey_history import SurveyHistory
from staffscope.plans.model_jobs import roster
from staffscope.session import run_folder
from staffscope.sources.tables import read_survey, write_table


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.employee_wide(roster(spark, data_dir, W.PAIR_SOURCES))


def _follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.follow_up_wave(read_survey(spark, data_dir))


def _history_rows(spark: SparkSession, data_dir: str, r: DataFrame) -> DataFrame:
    """Both waves, labelled, without ids, from a given roster."""
    return W.history_rows(W.baseline_wave(r), _follow_up(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.wave_pairs(_wide(spark, data_dir), _follow_up(spark, data_dir))


def baseline_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.baseline_wave(roster(spark, data_dir, W.BASELINE_SOURCES))


def satisfaction_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load both waves into the history table at the path ``table``, partitioned by ``survey_type``.

    Each wave's partition is replaced as a whole (dynamic partition
    overwrite), so re-running replaces a wave instead of appending it twice
    and leaves other waves untouched.  Wave counts are written to the
    run's own folder. Without ``table``, the history goes there as well.
    """
    folder = run_folder(spark, "satisfaction_history")
    waves = W.baseline_wave(roster(spark, data_dir, W.BASELINE_SOURCES)).unionByName(_follow_up(spark, data_dir), allowMissingColumns=True)
    stored = SurveyHistory(spark, table or f"{folder}/f_satisfaction_history").replace(waves)
    write_table(W.wave_counts(stored), f"{folder}/wave_counts")
    return stored.select(*W.HISTORY_COLUMNS)


def append_survey_wave(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the follow-up survey to the history table at the path ``table``, which holds the baseline.

    The baseline is stored first if the table is new.  What is stored keeps
    its files and ids; a response that is stored already is not added again.
    Rows per wave afterwards are written to the run's own folder.
    """
    folder = run_folder(spark, "append_survey_wave")
    history = SurveyHistory(spark, table or f"{folder}/f_satisfaction_history")
    if history.rows() is None:
        history.replace(W.baseline_wave(roster(spark, data_dir, W.BASELINE_SOURCES)))
    history.append(_follow_up(spark, data_dir))
    write_table(W.wave_counts(history.rows()), f"{folder}/wave_counts")
    return history.rows().select(*W.HISTORY_COLUMNS)


def wave_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.wave_counts(_history_rows(spark, data_dir, roster(spark, data_dir, W.BASELINE_SOURCES)))


def wave_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.wave_comparison(_pairs(spark, data_dir))


def wave_improvements(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.wave_improvements(_pairs(spark, data_dir))


def improvement_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_of_total(W.wave_improvements(_pairs(spark, data_dir)), "improvement_status")


def metric_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.metric_change_counts(_pairs(spark, data_dir))


def metric_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.metric_before_after(_pairs(spark, data_dir))


def initiative_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.initiative_impact(_pairs(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_movers(_pairs(spark, data_dir))


def missing_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    r = roster(spark, data_dir, ["employee_number", "age", "gender", "department", "attrition"])
    employees = M.with_department(r, M.department_names(r)).withColumn("attrition_flag", attrition_flag("attrition"))
    return W.missing_follow_up(employees, _follow_up(spark, data_dir))


def wave_stats_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    r = roster(spark, data_dir, W.PAIR_SOURCES)
    return W.wave_stats_by_department(_history_rows(spark, data_dir, r), M.employee_wide(r))


def wave_stats_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    r = roster(spark, data_dir, list(dict.fromkeys([*M.EMPLOYEE_SOURCES, *W.BASELINE_SOURCES])))
    return W.wave_stats_by_generation(_history_rows(spark, data_dir, r), M.dim_employee(r))


def department_wave_report(spark: SparkSession, data_dir: str) -> DataFrame:
    r = roster(spark, data_dir, W.PAIR_SOURCES)
    return W.department_wave_report(_history_rows(spark, data_dir, r), M.employee_wide(r))

