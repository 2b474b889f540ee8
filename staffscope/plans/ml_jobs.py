"""Attrition risk scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.operators import odds
from staffscope.operators.drivers import COLUMNS, attrition_drivers, risk_by_department
from staffscope.operators.roster import current_roster
from staffscope.plans.model_jobs import roster
from staffscope.sources.tables import read_extract


def attrition_drivers_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the attrition model on the roster's leavers and stayers; score every active employee and name the main driver."""
    return attrition_drivers(current_roster(read_extract(spark, data_dir), COLUMNS))


def attrition_risk_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees of each department in each risk band, with the model's held-out accuracy."""
    return risk_by_department(attrition_drivers_model(spark, data_dir))


def attrition_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each attribute of the roster's employees raises or lowers the odds of leaving, the others held equal."""
    return odds.attrition_odds_ratios(roster(spark, data_dir, odds.COLUMNS))
