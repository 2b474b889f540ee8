"""The workforce dimensional model built from the current roster.

Tables: ``d_department``, ``d_job_role`` (one row per role and level),
``d_employee``, ``d_education``, ``f_employee_movement`` and
``f_satisfaction``.  Each employee-grain table is one ``select`` over the
roster, with every band and label derived in the same pass.  The two small
dimensions are looked up with equi-joins on folded names, which Spark
plans as broadcast joins while the stored dimensions are small.

The analytic views (``employee_analytics``, ``attrition_analysis``,
``compensation_analysis``) are available two ways: ``analytic_views`` joins
the stored model tables, while ``employee_wide`` derives the same rows
straight from the roster with only the two small lookups, because every
employee-grain table holds exactly one row per roster employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staffscope.functions import bands as B
from staffscope.functions.text import canonical, fold
from staffscope.operators.keys import assign_keys
from staffscope.sources.tables import materialize

EMPLOYEE_COLUMNS = [
    "employee_number",
    "age",
    "gender",
    "marital_status",
    "over18",
    "distance_from_home",
    "employee_count",
    "total_working_years",
    "num_companies_worked",
    "standard_hours",
    "attrition",
    "age_band",
    "birth_year",
    "generation",
    "retirement_risk",
    "years_to_retirement",
    "retire_in_5yrs_flag_bit",
    "retire_in_5yrs_flag_varchar",
    "attrition_flag",
]

MOVEMENT_COLUMNS = [
    "employee_movement_id",
    "employee_number",
    "job_role_id",
    "department_id",
    "business_travel",
    "over_time",
    "years_at_company",
    "years_in_current_role",
    "years_with_curr_manager",
    "years_since_last_promotion",
    "job_involvement",
    "monthly_income",
    "monthly_rate",
    "hourly_rate",
    "daily_rate",
    "percent_salary_hike",
    "stock_option_level",
    "performance_rating",
    "training_times_last_year",
    "distance_from_home_band",
    "job_involvement_label",
    "tenure_category",
    "compensation_level_label",
    "annual_income",
    "performance_percent",
    "performance_rating_label",
    "date_movement",
    "date_movement_flag",
]

SATISFACTION_COLUMNS = [
    "satisfaction_id",
    "employee_number",
    "job_satisfaction",
    "environment_satisfaction",
    "relationship_satisfaction",
    "work_life_balance",
    "job_satisfaction_pct",
    "environment_satisfaction_pct",
    "environment_satisfaction_label",
    "relationship_satisfaction_label",
    "work_life_balance_label",
]

EDUCATION_COLUMNS = ["education_id", "employee_number", "education_level", "education_field", "education_level_label"]

ANALYTICS_COLUMNS = [
    "employee_number", "age", "age_band", "gender", "marital_status", "generation", "attrition", "attrition_flag",
    "retirement_risk", "years_to_retirement", "retire_in_5yrs_flag_bit", "retire_in_5yrs_flag_varchar",
    "total_working_years", "num_companies_worked", "education_level", "education_level_label", "education_field",
    "department_name", "job_role_name", "job_level", "job_level_label", "is_manager", "business_travel", "over_time",
    "years_at_company", "tenure_category", "years_in_current_role", "years_with_curr_manager",
    "years_since_last_promotion", "distance_from_home_band", "monthly_income", "annual_income",
    "compensation_level_label", "percent_salary_hike", "stock_option_level", "performance_rating",
    "performance_rating_label", "performance_percent", "job_involvement", "job_involvement_label",
    "training_times_last_year", "job_satisfaction", "job_satisfaction_pct", "environment_satisfaction",
    "environment_satisfaction_label", "relationship_satisfaction", "relationship_satisfaction_label",
    "work_life_balance", "work_life_balance_label",
]

ATTRITION_COLUMNS = [
    "employee_number", "age", "age_band", "gender", "generation", "attrition", "attrition_flag", "department_name",
    "job_role_name", "is_manager", "years_at_company", "tenure_category", "monthly_income",
    "compensation_level_label", "over_time", "distance_from_home_band", "job_satisfaction", "work_life_balance",
    "work_life_balance_label", "performance_rating", "performance_rating_label",
]

COMPENSATION_COLUMNS = [
    "employee_number", "age_band", "gender", "generation", "department_name", "job_role_name", "job_level_label",
    "education_level_label", "years_at_company", "monthly_income", "annual_income", "compensation_level_label",
    "percent_salary_hike", "stock_option_level", "performance_rating", "performance_rating_label",
]


# Roster columns that the employee table and the two fact tables are made of.
EMPLOYEE_SOURCES = EMPLOYEE_COLUMNS[:11]
MOVEMENT_SOURCES = MOVEMENT_COLUMNS[1:2] + MOVEMENT_COLUMNS[4:19] + ["department", "job_role", "job_level", "distance_from_home", "attrition"]
SATISFACTION_SOURCES = SATISFACTION_COLUMNS[1:6]


def department_names(roster: DataFrame) -> DataFrame:
    """Distinct non-NULL departments under folded matching, in canonical spelling (no ids)."""
    return (
        roster.where(F.col("department").isNotNull())
        .select("department").distinct()  # few spellings: the rest sorts no employees
        .groupBy(fold("department").alias("_k"))
        .agg(F.min(canonical("department")).alias("department_name"))
        .select("department_name")
    )


def dim_department(roster: DataFrame) -> DataFrame:
    """Department dimension: distinct departments numbered 1..n."""
    return assign_keys(department_names(roster), ["department_name"], "department_id")


def job_roles(roster: DataFrame) -> DataFrame:
    """Distinct (role, level) pairs with a non-NULL role, with label and manager flag (no ids)."""
    return (
        roster.where(F.col("job_role").isNotNull())
        .select("job_role", "job_level").distinct()
        .groupBy(fold("job_role").alias("_k"), F.col("job_level"))
        .agg(F.min(canonical("job_role")).alias("_name"))
        .withColumn("job_role_name", F.min("_name").over(Window.partitionBy("_k")))  # one spelling for all levels
        .select(
            "job_role_name",
            "job_level",
            B.decode_scale("job_level", B.JOB_LEVEL_LABELS).alias("job_level_label"),
            B.is_manager("job_role_name").alias("is_manager"),
        )
    )


def dim_job_role(roster: DataFrame) -> DataFrame:
    """Job role dimension: one row per (role, level), a NULL level being a pair of its own, numbered 1..n."""
    return assign_keys(job_roles(roster), ["job_role_name", "job_level"], "job_role_id")


def employee_attributes(roster: DataFrame) -> list:
    """Derived columns of ``d_employee`` over roster columns."""
    return [
        B.age_band("age").alias("age_band"),
        B.birth_year("age").alias("birth_year"),
        B.generation("age").alias("generation"),
        B.retirement_risk("age").alias("retirement_risk"),
        B.years_to_retirement("age").alias("years_to_retirement"),
        B.retire_within_horizon("age").alias("retire_in_5yrs_flag_bit"),
        B.retire_within_horizon_text("age").alias("retire_in_5yrs_flag_varchar"),
        B.attrition_flag("attrition").alias("attrition_flag"),
    ]


def dim_employee(roster: DataFrame) -> DataFrame:
    copied = EMPLOYEE_COLUMNS[:11]
    return roster.select(*copied, *employee_attributes(roster))


def _employee_keys(df: DataFrame, name: str, seq: str | None) -> DataFrame:
    """Number employee-grain rows 1..n by employee_number, or reuse a precomputed sequence column."""
    if seq is None:
        return assign_keys(df, ["employee_number"], name)
    return df.withColumnRenamed(seq, name)


def dim_education(roster: DataFrame, seq: str | None = None) -> DataFrame:
    d = roster.select(
        "employee_number",
        F.col("education").alias("education_level"),
        "education_field",
        B.decode_scale("education", B.EDUCATION_LABELS).alias("education_level_label"),
        *([seq] if seq else []),
    )
    return _employee_keys(d, "education_id", seq).select(*EDUCATION_COLUMNS)


def movement_attributes() -> list:
    """Derived columns of ``f_employee_movement`` over roster columns."""
    return [
        B.distance_band("distance_from_home").alias("distance_from_home_band"),
        B.decode_scale("job_involvement", B.INVOLVEMENT_LABELS).alias("job_involvement_label"),
        B.tenure_category("years_at_company").alias("tenure_category"),
        B.compensation_level("monthly_income").alias("compensation_level_label"),
        B.annual_income("monthly_income").alias("annual_income"),
        B.scale_to_percent("performance_rating").alias("performance_percent"),
        B.decode_scale("performance_rating", B.PERFORMANCE_LABELS).alias("performance_rating_label"),
        B.movement_date("years_since_last_promotion", B.attrition_flag("attrition")).alias("date_movement"),
        F.lit(None).cast("int").alias("date_movement_flag"),
    ]


def satisfaction_attributes() -> list:
    return [
        B.scale_to_percent("job_satisfaction").alias("job_satisfaction_pct"),
        B.scale_to_percent("environment_satisfaction").alias("environment_satisfaction_pct"),
        B.decode_scale("environment_satisfaction", B.SATISFACTION_LABELS).alias("environment_satisfaction_label"),
        B.decode_scale("relationship_satisfaction", B.SATISFACTION_LABELS).alias("relationship_satisfaction_label"),
        B.decode_scale("work_life_balance", B.WORK_LIFE_LABELS).alias("work_life_balance_label"),
    ]


def with_dimension_keys(roster: DataFrame, departments: DataFrame, roles: DataFrame) -> DataFrame:
    """Roster rows with ``department_id`` and ``job_role_id`` looked up; no match gives NULL.

    Names match after folding; a NULL job level never matches (plain equality).
    Lookups without id columns (``department_names``, ``job_roles``) resolve
    names only; a resolved row has a non-NULL ``department_name`` or
    ``job_role_name``.  Both name tables are stored first: Spark then knows
    their size when it plans the lookups, broadcasts them if they are small,
    and does not shuffle the roster on a few skewed names.
    """
    return with_role(with_department(roster, departments), roles)


def with_department(roster: DataFrame, departments: DataFrame) -> DataFrame:
    """The department part of ``with_dimension_keys``."""
    ids = ["department_id"] if "department_id" in departments.columns else []
    dept = materialize(departments.select(fold("department_name").alias("_dept_key"), *ids, "department_name"), "department_lookup")
    return roster.withColumn("_dept_key", fold("department")).join(dept, "_dept_key", "left").drop("_dept_key")


def with_role(roster: DataFrame, roles: DataFrame) -> DataFrame:
    """The job role part of ``with_dimension_keys``."""
    ids = ["job_role_id"] if "job_role_id" in roles.columns else []
    role = roles.select(
        fold("job_role_name").alias("_role_key"),
        F.col("job_level").alias("_role_level"),
        *ids,
        "job_role_name",
        "job_level_label",
        "is_manager",
    )
    role = materialize(role, "role_lookup")
    r = roster.withColumn("_role_key", fold("job_role"))
    r = r.join(role, (r["_role_key"] == role["_role_key"]) & (r["job_level"] == role["_role_level"]), "left")
    return r.drop("_role_key").withColumnRenamed("_role_level", "role_job_level")


def fact_employee_movement(roster: DataFrame, departments: DataFrame, roles: DataFrame, seq: str | None = None) -> DataFrame:
    keyed = with_dimension_keys(roster, departments, roles)
    f = keyed.select(*MOVEMENT_COLUMNS[1:19], *movement_attributes(), *([seq] if seq else []))
    return _employee_keys(f, "employee_movement_id", seq).select(*MOVEMENT_COLUMNS)


def fact_satisfaction(roster: DataFrame, seq: str | None = None) -> DataFrame:
    f = roster.select(
        "employee_number",
        "job_satisfaction",
        "environment_satisfaction",
        "relationship_satisfaction",
        "work_life_balance",
        *satisfaction_attributes(),
        *([seq] if seq else []),
    )
    return _employee_keys(f, "satisfaction_id", seq).select(*SATISFACTION_COLUMNS)


def build_model(roster: DataFrame, seq: str | None = None) -> dict[str, DataFrame]:
    """All six model tables, keyed by their published names.

    ``seq``, when given, names a roster column already numbering employees
    1..n by employee_number; the three numbered employee-grain tables reuse
    it instead of numbering the roster three more times.
    """
    departments = dim_department(roster)
    roles = dim_job_role(roster)
    return {
        "d_employee": dim_employee(roster),
        "d_department": departments,
        "d_job_role": roles,
        "d_education": dim_education(roster, seq),
        "f_employee_movement": fact_employee_movement(roster, departments, roles, seq),
        "f_satisfaction": fact_satisfaction(roster, seq),
    }


def employee_wide(roster: DataFrame, departments: DataFrame | None = None, roles: DataFrame | None = None) -> DataFrame:
    """Every model column for each roster employee, without employee-grain joins.

    Same rows as ``employee_analytics`` plus the lookup keys, computed in one
    pass over the roster and two small lookups.
    """
    departments = department_names(roster) if departments is None else departments
    roles = job_roles(roster) if roles is None else roles
    return with_attributes(with_dimension_keys(roster, departments, roles))


def with_attributes(roster: DataFrame) -> DataFrame:
    """Add every derived column that needs no lookup."""
    return roster.select(
        "*",
        *employee_attributes(roster),
        F.col("education").alias("education_level"),
        B.decode_scale("education", B.EDUCATION_LABELS).alias("education_level_label"),
        *movement_attributes(),
        *satisfaction_attributes(),
        B.decode_scale("job_satisfaction", B.SATISFACTION_LABELS).alias("job_satisfaction_label"),
    )


def resolved(wide: DataFrame):
    """Rows whose department and role both matched a dimension row."""
    return F.col("department_name").isNotNull() & F.col("job_role_name").isNotNull()


def _view_columns(wide: DataFrame, names: list[str]) -> list:
    """View columns; the job level is the role dimension's (NULL when the role is unresolved)."""
    return [F.col("role_job_level").alias("job_level") if n == "job_level" else F.col(n) for n in names]


def employee_analytics(wide: DataFrame) -> DataFrame:
    """One row per employee; unresolved department or role keeps the row with NULLs."""
    return wide.select(*_view_columns(wide, ANALYTICS_COLUMNS))


def attrition_analysis(wide: DataFrame) -> DataFrame:
    """Employees with a resolved department and role (inner-join semantics)."""
    return wide.where(resolved(wide)).select(*ATTRITION_COLUMNS)


def compensation_analysis(wide: DataFrame) -> DataFrame:
    return wide.where(resolved(wide)).select(*COMPENSATION_COLUMNS)


def has_shared_education(tables: dict[str, DataFrame]) -> bool:
    return "education_id" in tables["f_employee_movement"].columns


def shared_education(education: DataFrame) -> DataFrame:
    """One row per distinct level and field of the per-employee education table, compared exactly, numbered 1..n."""
    values = ["education_level", "education_field"]
    distinct = education.groupBy(*values).agg(F.min("education_level_label").alias("education_level_label"))
    return assign_keys(distinct, values, "education_id").select("education_id", *values, "education_level_label")


def movement_with_education(movement: DataFrame, education: DataFrame, shared: DataFrame) -> DataFrame:
    """The movement fact with the ``education_id`` of each employee's row in the stored ``shared`` table."""
    same = education["education_level"].eqNullSafe(shared["education_level"]) & education["education_field"].eqNullSafe(shared["education_field"])
    ids = education.join(shared, same).select("employee_number", shared["education_id"])
    return movement.join(ids, "employee_number").select(*movement.columns, "education_id")


def analytic_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three analytic views as joins over stored model tables, with an education row for each employee or with shared ones."""
    e = tables["d_employee"]
    ed, ed_key = tables["d_education"], "education_id"
    if not has_shared_education(tables):
        ed, ed_key = ed.drop("education_id"), "employee_number"
    m = tables["f_employee_movement"].drop("employee_movement_id")
    d = tables["d_department"]
    r = tables["d_job_role"]
    s = tables["f_satisfaction"].drop("satisfaction_id")
    base = e.join(m, "employee_number", "left").join(ed, ed_key, "left")
    base = base.join(d, "department_id", "left").join(r, "job_role_id", "left").join(s, "employee_number", "left")
    analytics = base.select(*ANALYTICS_COLUMNS)
    inner = (
        e.join(m, "employee_number")
        .join(d, "department_id")
        .join(r, "job_role_id")
    )
    attrition = inner.join(s, "employee_number").select(*ATTRITION_COLUMNS)
    compensation = inner.join(ed, ed_key).select(*COMPENSATION_COLUMNS)
    return {
        "employee_analytics": analytics,
        "attrition_analysis": attrition,
        "compensation_analysis": compensation,
    }
