"""Jobs that build, publish and check the workforce model.

Each job takes a session and the folder holding the input tables and
returns its result as a DataFrame.  Jobs that publish tables write them
under a fresh run folder of the shared checkpoint root and read them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions import bands as B
from staffscope.operators import model as M
from staffscope.operators import profile as Q
from staffscope.operators.keys import assign_keys, numbered, ordered_keys, with_positions
from staffscope.operators.rates import attrition_rate_by, rank_within, share_of_total
from staffscope.operators.roster import RosterStore, conflicts_from, roster_candidates, roster_from, stored_roster
from staffscope.operators.roster import current_roster as current_roster_of
from staffscope.plans.quality_jobs import constraint_violations, stage_extract
from staffscope.session import run_folder
from staffscope.sources.tables import EXTRACT_NAMES, read_extract, read_extract_lines, row_counts, write_table

TABLE_ORDER = ["d_employee", "d_department", "d_job_role", "d_education", "f_employee_movement", "f_satisfaction"]


def roster(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current roster (or some of its columns) from one pass over all extract runs, stored once for the job's branches."""
    return stored_roster(read_extract(spark, data_dir), columns)


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.employee_wide(roster(spark, data_dir))


def current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every extract run into a roster table, oldest first, and return the roster.

    The table lives in a new run folder; ``RosterStore.resume`` on the same
    folder after a stop finishes the remaining runs with the same result.
    Employees with tied conflicting rows are written to ``conflicts``.
    """
    extract = read_extract(spark, data_dir)
    folder = run_folder(spark, "roster")
    store = RosterStore(spark, folder)
    store.resume(extract)
    write_table(store.conflicts(), f"{folder}/conflicts")
    return store.roster()


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free surrogate ids 1..n for the roster's employees."""
    return assign_keys(roster(spark, data_dir, ["employee_number"]), ["employee_number"], "surrogate_id").select(
        "employee_number", "surrogate_id"
    )


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_department(roster(spark, data_dir, ["department"]))


def dim_job_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_job_role(roster(spark, data_dir, ["job_role", "job_level"]))


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_employee(roster(spark, data_dir, M.EMPLOYEE_SOURCES))


def dim_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_education(roster(spark, data_dir, ["employee_number", "education", "education_field"]))


def fact_employee_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    r = roster(spark, data_dir, M.MOVEMENT_SOURCES)
    return M.fact_employee_movement(r, M.dim_department(r), M.dim_job_role(r))


def fact_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.fact_satisfaction(roster(spark, data_dir, M.SATISFACTION_SOURCES))


def employee_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    view = M.employee_analytics(wide(spark, data_dir))
    view.createOrReplaceTempView("employee_analytics")
    return view


def attrition_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    view = M.attrition_analysis(wide(spark, data_dir))
    view.createOrReplaceTempView("attrition_analysis")
    return view


def compensation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    view = M.compensation_analysis(wide(spark, data_dir))
    view.createOrReplaceTempView("compensation_analysis")
    return view


def publish_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> dict[str, DataFrame]:
    """Publish the model of the current roster, which needs no record of when and from which file a row was loaded."""
    return publish_roster(current_roster_of(read_extract(spark, data_dir), EXTRACT_NAMES), folder or run_folder(spark, "model"))


def publish_roster(employees: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the six model tables, read them back and publish the analytic views.

    The roster is written once, with each row's position, so the six tables
    are derived from one stored copy and the employee-grain ids number its
    rows where they lie, without a sort.
    """
    stored = write_table(with_positions(employees), f"{folder}/roster")
    model = M.build_model(numbered(stored, "employee_seq"), seq="employee_seq")
    tables = {name: write_table(df, f"{folder}/{name}") for name, df in model.items()}
    for name, view in M.analytic_views(tables).items():
        view.createOrReplaceTempView(name)
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return tables


def publish_delivered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered CSV files to the published model, with an account of every line of every file.

    Lines go to a typed staging table or to the quarantine.  Equal rows make
    one employee, whichever files they are in; employee numbers whose rows
    differ are written to ``conflicts`` and left out, as are rows without a
    number.  The model is built from the others and checked like any other.
    """
    lines, folder = read_extract_lines(spark, data_dir), run_folder(spark, "delivered_extract")
    staging, quarantine = stage_extract(lines, folder)
    # Rows of delivered files carry no extract time: all rows of an employee count, and must agree.
    no_time = {"extracted_at": F.lit(None).cast("timestamp_ntz"), "source_file": F.lit(None).cast("string")}
    candidates = write_table(roster_candidates(staging.where("employee_number is not null").withColumns(no_time)), f"{folder}/candidates")
    write_table(conflicts_from(candidates).select("employee_number"), f"{folder}/conflicts")
    tables = publish_roster(roster_from(candidates), folder)
    refuse_broken_keys(tables)
    employees = tables["d_employee"].select("employee_number", "attrition_flag")
    loaded = staging.groupBy("file_name", "employee_number").agg(F.count(F.lit(1)).alias("lines")).join(employees, "employee_number", "left")
    loaded = loaded.groupBy("file_name").agg(F.sum("lines").alias("loaded_lines"), F.count("attrition_flag").alias("employees"), F.sum("attrition_flag").alias("leavers"))
    rejected = quarantine.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected_lines"))
    files = lines.select("file_name").distinct().join(loaded, "file_name", "left").join(rejected, "file_name", "left").fillna(0)
    return files.select("file_name", (F.col("loaded_lines") + F.col("rejected_lines")).alias("data_lines"), "loaded_lines", "rejected_lines", "employees", "leavers")


def model_column_catalog(spark: SparkSession, data_dir: str, pattern: str = "%") -> DataFrame:
    """Columns of the published model whose name matches ``pattern``, to compare before and after a migration."""
    return Q.column_catalog(publish_model(spark, data_dir), pattern)


def migrate_education(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Replace the per-employee education table by a shared one that the movement fact points to.

    Both new tables are written to ``folder``, every employee's values are compared with those before, and the views
    are published on the new tables. A model that is migrated already is returned as it is.
    """
    if M.has_shared_education(tables):
        return tables
    education = tables["d_education"]
    shared = write_table(M.shared_education(education), f"{folder}/d_education_shared")
    movement = write_table(M.movement_with_education(tables["f_employee_movement"], education, shared), f"{folder}/f_employee_movement_education")
    values = ["employee_number", "education_level", "education_field", "education_level_label"]
    before, after = education.select(*values), movement.select("employee_number", "education_id").join(shared, "education_id").select(*values)
    both = before.withColumn("side", F.lit(1)).unionByName(after.withColumn("side", F.lit(-1)))
    changed = both.groupBy(*values).agg(F.abs(F.sum("side")).alias("n")).agg(F.sum("n")).first()[0]
    if changed:
        raise ValueError(f"education values of employees would change: {changed} rows differ")
    migrated = tables | {"d_education": shared, "f_employee_movement": movement}
    for name, frame in (migrated | M.analytic_views(migrated)).items():
        frame.createOrReplaceTempView(name)
    return migrated


def share_education_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the published model to shared education rows and return these with their number of employees."""
    folder = run_folder(spark, "model")
    tables = migrate_education(publish_model(spark, data_dir, folder), folder)
    employees = tables["f_employee_movement"].groupBy("education_id").agg(F.count(F.lit(1)).alias("employees"))
    return tables["d_education"].join(employees, "education_id")


def refuse_broken_keys(tables: dict[str, DataFrame]) -> None:
    """Fail if the stored model violates a key or reference rule."""
    problems = Q.model_key_violations(tables).where(F.col("n") > 0).collect()
    if problems:
        raise ValueError(f"model constraints violated: {[(p['rule'], p['n']) for p in problems]}")


def build_workforce_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model, validate it, and return each table's row count.

    Violations of the rules for the inputs are counted and stored beside the
    tables.  Any violation of a key or reference rule fails the job.
    """
    folder = run_folder(spark, "model")
    candidates = write_table(roster_candidates(read_extract(spark, data_dir)), f"{folder}/candidates")
    tables = publish_roster(roster_from(candidates), folder)
    write_table(constraint_violations(spark, data_dir, candidates), f"{folder}/constraint_violations")
    refuse_broken_keys(tables)
    return row_counts({name: tables[name] for name in TABLE_ORDER})


def department_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition rate per department through the published model and attrition view."""
    publish_model(spark, data_dir)
    view = spark.table("attrition_analysis")
    rates = attrition_rate_by(view, F.col("department_name")).withColumnRenamed("value", "department_name")
    return rank_within(rates, [], [F.col("rate").desc(), F.col("department_name")]).select(
        "department_name", "total", "leavers", "rate", "rank"
    )


def attrition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per stored attrition value (no folding) and their share."""
    return share_of_total(M.dim_employee(roster(spark, data_dir, M.EMPLOYEE_SOURCES)), "attrition")


def generation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per generation with the truncated integer mean age."""
    e = M.dim_employee(roster(spark, data_dir, M.EMPLOYEE_SOURCES))
    g = e.groupBy("generation").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("age").alias("_s"),
        F.count("age").alias("_n"),
    )
    g = g.withColumn("avg_age", F.when(F.col("_n") > 0, F.floor(F.col("_s") / F.col("_n"))).cast("int"))
    return rank_within(g, [], [F.col("avg_age").asc_nulls_last(), F.col("generation")]).select(
        "generation", "employee_count", "avg_age", "rank"
    )


def movement_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute years since promotion from the movement date."""
    r = roster(spark, data_dir, ["employee_number", "attrition", "years_since_last_promotion"])
    m = r.select(
        "employee_number",
        B.attrition_flag("attrition").alias("attrition_flag"),
        "years_since_last_promotion",
        B.movement_date("years_since_last_promotion", B.attrition_flag("attrition")).alias("date_movement"),
    )
    m = m.withColumn(
        "years_calculated",
        F.when(F.col("date_movement").isNull(), F.lit("NULL (Attrition)")).otherwise(
            B.years_between("date_movement").cast("string")
        ),
    )
    m = ordered_keys(m, [F.col("attrition_flag").desc(), F.col("employee_number")], "order_rank")
    return m.select("employee_number", "attrition_flag", "years_since_last_promotion", "date_movement", "years_calculated", "order_rank")
