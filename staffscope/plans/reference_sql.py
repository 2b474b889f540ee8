"""DuckDB reference SQL for the queries whose result plain SQL can state exactly.

The tests run each statement in DuckDB over the same Parquet inputs
(registered as views ``hr_extract``, ``extract_lines`` and
``survey_responses``) and compare the rows with the Spark job's rows.  The
statements share a few common table expressions: the current roster, the
text-matching rules and the employee-level model columns.
"""

from __future__ import annotations

from staffscope.functions.text import CANONICAL_SPELLINGS


def fold_sql(c: str) -> str:
    """Matching key: no-break spaces as spaces, edges trimmed, lower case."""
    return f"lower(regexp_replace(replace({c}, chr(160), ' '), '^\\s+|\\s+$', '', 'g'))"


def trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')"


def canonical_sql(c: str) -> str:
    cases = " ".join(f"WHEN '{s.lower()}' THEN '{s}'" for s in CANONICAL_SPELLINGS)
    return f"CASE {fold_sql(c)} {cases} ELSE {trim_sql(c)} END"


def scale_sql(c: str, labels: dict[int, str]) -> str:
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    return f"CASE {c} {cases} ELSE 'Unknown' END"


def pct_sql(c: str) -> str:
    return f"TRY_CAST(round(CAST({c} - 1 AS DECIMAL(18,6)) * 100 / 3, 2) AS DECIMAL(5,2))"


def half_up_sql(num: str, den: str, places: int, scale: int = 100) -> str:
    """num * scale / den rounded half up, from integers (num >= 0, den > 0)."""
    k = scale * 10**places
    return f"(CASE WHEN {den} > 0 THEN ((2 * CAST({num} AS HUGEINT) * {k} + {den}) // (2 * {den})) / {10**places}.0 END)"


JOB_LEVELS = {1: "Associate", 2: "Specialist", 3: "Expert", 4: "Lead", 5: "Principal"}
EDUCATION = {1: "Below College", 2: "College", 3: "Bachelor", 4: "Master", 5: "Doctor"}
SATISFACTION = {1: "Low", 2: "Medium", 3: "High", 4: "Very High"}
PERFORMANCE = {1: "Low", 2: "Good", 3: "Excellent", 4: "Outstanding"}
WORK_LIFE = {1: "Bad", 2: "Good", 3: "Better", 4: "Best"}

ROSTER_CTE = """
latest AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM hr_extract
    QUALIFY rank() OVER (PARTITION BY employee_number ORDER BY extracted_at DESC) = 1)
),
roster AS (
  SELECT * EXCLUDE (_n) FROM (SELECT *, count(*) OVER (PARTITION BY employee_number) AS _n FROM latest) WHERE _n = 1
)"""

MODEL_CTE = ROSTER_CTE + f""",
d_department AS (
  SELECT row_number() OVER (ORDER BY department_name) AS department_id, department_name FROM (
    SELECT min({canonical_sql('department')}) AS department_name FROM roster
    WHERE department IS NOT NULL GROUP BY {fold_sql('department')})
),
d_job_role AS (
  SELECT row_number() OVER (ORDER BY job_role_name, job_level NULLS FIRST) AS job_role_id,
         job_role_name, job_level, {scale_sql('job_level', JOB_LEVELS)} AS job_level_label,
         CASE WHEN job_role_name ILIKE '%manager%' OR job_role_name ILIKE '%director%' THEN 1 ELSE 0 END AS is_manager
  FROM (SELECT min({canonical_sql('job_role')}) AS job_role_name, job_level FROM roster
        WHERE job_role IS NOT NULL GROUP BY {fold_sql('job_role')}, job_level)
),
emp AS (
  SELECT r.*,
    CASE WHEN age BETWEEN 18 AND 19 THEN '18-19' WHEN age BETWEEN 20 AND 29 THEN '20-29'
         WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
         WHEN age BETWEEN 50 AND 59 THEN '50-59' WHEN age >= 60 THEN '60+' ELSE 'Unknown' END AS age_band,
    CAST(2026 - age AS INTEGER) AS birth_year,
    CASE WHEN 2026 - age BETWEEN 1946 AND 1964 THEN 'Baby Boomers' WHEN 2026 - age BETWEEN 1965 AND 1980 THEN 'Generation X'
         WHEN 2026 - age BETWEEN 1981 AND 1996 THEN 'Millennials' WHEN 2026 - age BETWEEN 1997 AND 2010 THEN 'Generation Z'
         WHEN 2026 - age BETWEEN 2011 AND 2024 THEN 'Generation Alpha' WHEN 2026 - age >= 2025 THEN 'Generation Beta'
         ELSE 'Unknown' END AS generation,
    CASE WHEN age >= 60 THEN 1 ELSE 0 END AS retirement_risk,
    CAST(60 - age AS INTEGER) AS years_to_retirement,
    CASE WHEN 60 - age BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS retire_in_5yrs_flag_bit,
    CASE WHEN 60 - age BETWEEN 0 AND 5 THEN 'Within 5 years' ELSE 'No' END AS retire_in_5yrs_flag_varchar,
    CASE WHEN {fold_sql('attrition')} = 'yes' THEN 1 ELSE 0 END AS attrition_flag,
    {canonical_sql('department')} AS _dept_name,
    d.department_id, d.department_name,
    jr.job_role_id, jr.job_role_name, jr.job_level AS role_job_level, jr.job_level_label, jr.is_manager,
    education AS education_level, {scale_sql('education', EDUCATION)} AS education_level_label,
    CASE WHEN distance_from_home BETWEEN 0 AND 5 THEN 'Near (0-5)' WHEN distance_from_home BETWEEN 6 AND 15 THEN 'Medium (6-15)'
         WHEN distance_from_home >= 16 THEN 'Far (>15)' ELSE 'Unknown' END AS distance_from_home_band,
    {scale_sql('job_involvement', SATISFACTION)} AS job_involvement_label,
    CASE WHEN years_at_company BETWEEN 0 AND 1 THEN 'New Hire (0-1)' WHEN years_at_company BETWEEN 2 AND 5 THEN 'Early (2-5)'
         WHEN years_at_company BETWEEN 6 AND 10 THEN 'Mid (6-10)' WHEN years_at_company >= 11 THEN 'Senior (11+)'
         ELSE 'Unknown' END AS tenure_category,
    CASE WHEN monthly_income < 3000 THEN 'Low' WHEN monthly_income <= 8000 THEN 'Medium' WHEN monthly_income > 8000 THEN 'High'
         ELSE 'Unknown' END AS compensation_level_label,
    CAST(monthly_income AS BIGINT) * 12 AS annual_income,
    {pct_sql('performance_rating')} AS performance_percent,
    {scale_sql('performance_rating', PERFORMANCE)} AS performance_rating_label,
    CASE WHEN {fold_sql('attrition')} = 'yes' THEN NULL
         ELSE CAST(DATE '2026-01-22' - to_years(years_since_last_promotion) AS DATE) END AS date_movement,
    CAST(NULL AS INTEGER) AS date_movement_flag,
    {pct_sql('job_satisfaction')} AS job_satisfaction_pct,
    {pct_sql('environment_satisfaction')} AS environment_satisfaction_pct,
    {scale_sql('environment_satisfaction', SATISFACTION)} AS environment_satisfaction_label,
    {scale_sql('relationship_satisfaction', SATISFACTION)} AS relationship_satisfaction_label,
    {scale_sql('work_life_balance', WORK_LIFE)} AS work_life_balance_label
  FROM roster r
  LEFT JOIN d_department d ON {fold_sql('r.department')} = {fold_sql('d.department_name')}
  LEFT JOIN d_job_role jr ON {fold_sql('r.job_role')} = {fold_sql('jr.job_role_name')} AND r.job_level = jr.job_level
)"""

HISTORY_CTE = MODEL_CTE + f""",
follow_up AS (
  SELECT DISTINCT ON (response_id) response_id, employee_number, environment_satisfaction, job_involvement,
         job_satisfaction, relationship_satisfaction, work_life_balance,
         coalesce(datasurvey, CAST(submitted_at AS DATE)) AS survey_date, submitted_at, received_at
  FROM survey_responses
),
baseline AS (
  SELECT employee_number, DATE '2026-01-22' AS survey_date, environment_satisfaction, job_involvement, job_satisfaction,
         relationship_satisfaction, work_life_balance, 'BASELINE' AS survey_type
  FROM emp WHERE attrition_flag = 0
),
history AS (
  SELECT *,
    {scale_sql('environment_satisfaction', SATISFACTION)} AS environment_satisfaction_label,
    {scale_sql('job_involvement', SATISFACTION)} AS job_involvement_label,
    {scale_sql('job_satisfaction', SATISFACTION)} AS job_satisfaction_label,
    {scale_sql('relationship_satisfaction', SATISFACTION)} AS relationship_satisfaction_label,
    {scale_sql('work_life_balance', WORK_LIFE)} AS work_life_balance_label,
    {pct_sql('environment_satisfaction')} AS environment_satisfaction_pct,
    {pct_sql('job_satisfaction')} AS job_satisfaction_pct
  FROM (SELECT * FROM baseline UNION ALL
        SELECT employee_number, survey_date, environment_satisfaction, job_involvement, job_satisfaction,
               relationship_satisfaction, work_life_balance, 'POST_PINGPONG' FROM follow_up)
),
pairs AS (
  SELECT e.employee_number, e.age, e.age_band, e.gender, e.marital_status, e.generation, e.department_name,
    e.job_role_name, e.role_job_level AS job_level, e.job_level_label, e.is_manager,
    b.environment_satisfaction AS env_sat_before, b.job_involvement AS job_inv_before, b.job_satisfaction AS job_sat_before,
    b.relationship_satisfaction AS rel_sat_before, b.work_life_balance AS wlb_before,
    a.environment_satisfaction AS env_sat_after, a.job_involvement AS job_inv_after, a.job_satisfaction AS job_sat_after,
    a.relationship_satisfaction AS rel_sat_after, a.work_life_balance AS wlb_after,
    CAST(a.environment_satisfaction - b.environment_satisfaction AS INTEGER) AS env_sat_delta,
    CAST(a.job_involvement - b.job_involvement AS INTEGER) AS job_inv_delta,
    CAST(a.job_satisfaction - b.job_satisfaction AS INTEGER) AS job_sat_delta,
    CAST(a.relationship_satisfaction - b.relationship_satisfaction AS INTEGER) AS rel_sat_delta,
    CAST(a.work_life_balance - b.work_life_balance AS INTEGER) AS wlb_delta,
    b.environment_satisfaction_label AS env_sat_label_before, a.environment_satisfaction_label AS env_sat_label_after,
    b.job_involvement_label AS job_inv_label_before, a.job_involvement_label AS job_inv_label_after,
    b.job_satisfaction_label AS job_sat_label_before, a.job_satisfaction_label AS job_sat_label_after,
    b.relationship_satisfaction_label AS rel_sat_label_before, a.relationship_satisfaction_label AS rel_sat_label_after,
    b.work_life_balance_label AS wlb_label_before, a.work_life_balance_label AS wlb_label_after,
    b.environment_satisfaction_pct AS env_sat_pct_before, a.environment_satisfaction_pct AS env_sat_pct_after,
    CAST(a.environment_satisfaction_pct - b.environment_satisfaction_pct AS DECIMAL(6,2)) AS env_sat_pct_delta,
    b.job_satisfaction_pct AS job_sat_pct_before, a.job_satisfaction_pct AS job_sat_pct_after,
    CAST(a.job_satisfaction_pct - b.job_satisfaction_pct AS DECIMAL(6,2)) AS job_sat_pct_delta
  FROM emp e
  JOIN history b ON b.employee_number = e.employee_number AND b.survey_type = 'BASELINE'
  JOIN history a ON a.employee_number = e.employee_number AND a.survey_type = 'POST_PINGPONG'
  WHERE e.department_id IS NOT NULL AND e.job_role_id IS NOT NULL
)"""

EMPLOYEE_COLUMNS = (
    "employee_number, age, gender, marital_status, over18, distance_from_home, employee_count, total_working_years, "
    "num_companies_worked, standard_hours, attrition, age_band, birth_year, generation, retirement_risk, "
    "years_to_retirement, retire_in_5yrs_flag_bit, retire_in_5yrs_flag_varchar, attrition_flag"
)

ANALYTICS_COLUMNS = (
    "employee_number, age, age_band, gender, marital_status, generation, attrition, attrition_flag, retirement_risk, "
    "years_to_retirement, retire_in_5yrs_flag_bit, retire_in_5yrs_flag_varchar, total_working_years, "
    "num_companies_worked, education_level, education_level_label, education_field, department_name, job_role_name, "
    "role_job_level AS job_level, job_level_label, is_manager, business_travel, over_time, years_at_company, "
    "tenure_category, years_in_current_role, years_with_curr_manager, years_since_last_promotion, "
    "distance_from_home_band, monthly_income, annual_income, compensation_level_label, percent_salary_hike, "
    "stock_option_level, performance_rating, performance_rating_label, performance_percent, job_involvement, "
    "job_involvement_label, training_times_last_year, job_satisfaction, job_satisfaction_pct, environment_satisfaction, "
    "environment_satisfaction_label, relationship_satisfaction, relationship_satisfaction_label, work_life_balance, "
    "work_life_balance_label"
)

COHORT = f"CASE {fold_sql('attrition')} WHEN 'yes' THEN 'leavers' WHEN 'no' THEN 'stayers' END"


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


CURRENT_ROSTER_SQL = _with(ROSTER_CTE, "SELECT * FROM roster")

DIM_DEPARTMENT_SQL = _with(MODEL_CTE, "SELECT CAST(department_id AS BIGINT) AS department_id, department_name FROM d_department")

DIM_JOB_ROLE_SQL = _with(
    MODEL_CTE,
    "SELECT CAST(job_role_id AS BIGINT) AS job_role_id, job_role_name, job_level, job_level_label, is_manager FROM d_job_role",
)

DIM_EMPLOYEE_SQL = _with(MODEL_CTE, f"SELECT {EMPLOYEE_COLUMNS} FROM emp")

DIM_EDUCATION_SQL = _with(
    MODEL_CTE,
    "SELECT CAST(row_number() OVER (ORDER BY employee_number) AS BIGINT) AS education_id, employee_number, "
    "education_level, education_field, education_level_label FROM emp",
)

FACT_EMPLOYEE_MOVEMENT_SQL = _with(
    MODEL_CTE,
    "SELECT CAST(row_number() OVER (ORDER BY employee_number) AS BIGINT) AS employee_movement_id, employee_number, "
    "CAST(job_role_id AS BIGINT) AS job_role_id, CAST(department_id AS BIGINT) AS department_id, business_travel, "
    "over_time, years_at_company, years_in_current_role, years_with_curr_manager, years_since_last_promotion, "
    "job_involvement, monthly_income, monthly_rate, hourly_rate, daily_rate, percent_salary_hike, stock_option_level, "
    "performance_rating, training_times_last_year, distance_from_home_band, job_involvement_label, tenure_category, "
    "compensation_level_label, annual_income, performance_percent, performance_rating_label, date_movement, "
    "date_movement_flag FROM emp",
)

FACT_SATISFACTION_SQL = _with(
    MODEL_CTE,
    "SELECT CAST(row_number() OVER (ORDER BY employee_number) AS BIGINT) AS satisfaction_id, employee_number, "
    "job_satisfaction, environment_satisfaction, relationship_satisfaction, work_life_balance, job_satisfaction_pct, "
    "environment_satisfaction_pct, environment_satisfaction_label, relationship_satisfaction_label, "
    "work_life_balance_label FROM emp",
)

ASSIGN_SURROGATE_KEYS_SQL = _with(
    ROSTER_CTE,
    "SELECT employee_number, CAST(row_number() OVER (ORDER BY employee_number) AS BIGINT) AS surrogate_id FROM roster",
)

EMPLOYEE_ANALYTICS_SQL = _with(MODEL_CTE, f"SELECT {ANALYTICS_COLUMNS} FROM emp")

ATTRITION_ANALYSIS_SQL = _with(
    MODEL_CTE,
    "SELECT employee_number, age, age_band, gender, generation, attrition, attrition_flag, department_name, "
    "job_role_name, is_manager, years_at_company, tenure_category, monthly_income, compensation_level_label, over_time, "
    "distance_from_home_band, job_satisfaction, work_life_balance, work_life_balance_label, performance_rating, "
    "performance_rating_label FROM emp WHERE department_id IS NOT NULL AND job_role_id IS NOT NULL",
)

COMPENSATION_ANALYSIS_SQL = _with(
    MODEL_CTE,
    "SELECT employee_number, age_band, gender, generation, department_name, job_role_name, job_level_label, "
    "education_level_label, years_at_company, monthly_income, annual_income, compensation_level_label, "
    "percent_salary_hike, stock_option_level, performance_rating, performance_rating_label "
    "FROM emp WHERE department_id IS NOT NULL AND job_role_id IS NOT NULL",
)

DEPARTMENT_ATTRITION_SQL = _with(
    MODEL_CTE,
    f"""SELECT department_name, total, leavers, rate,
       CAST(row_number() OVER (ORDER BY rate DESC, department_name) AS INTEGER) AS rank
FROM (SELECT department_name, count(*) AS total, CAST(sum(attrition_flag) AS BIGINT) AS leavers,
             CAST({half_up_sql('sum(attrition_flag)', 'count(*)', 1)} AS DOUBLE) AS rate
      FROM emp WHERE department_id IS NOT NULL AND job_role_id IS NOT NULL GROUP BY department_name)""",
)

ATTRITION_SHARE_SQL = _with(
    MODEL_CTE,
    f"""SELECT attrition, employee_count,
       CAST({half_up_sql('employee_count', 'sum(employee_count) OVER ()', 2)} AS DECIMAL(5,2)) AS percentage
FROM (SELECT attrition, count(*) AS employee_count FROM emp GROUP BY attrition)""",
)

GENERATION_SUMMARY_SQL = _with(
    MODEL_CTE,
    """SELECT generation, employee_count, avg_age,
       CAST(row_number() OVER (ORDER BY avg_age NULLS LAST, generation) AS INTEGER) AS rank
FROM (SELECT generation, count(*) AS employee_count,
             CAST(CASE WHEN count(age) > 0 THEN floor(sum(age) / count(age)) END AS INTEGER) AS avg_age
      FROM emp GROUP BY generation)""",
)

MOVEMENT_DATE_CHECK_SQL = _with(
    MODEL_CTE,
    """SELECT employee_number, attrition_flag, years_since_last_promotion, date_movement,
       CASE WHEN date_movement IS NULL THEN 'NULL (Attrition)' ELSE CAST(2026 - year(date_movement) AS VARCHAR) END
         AS years_calculated,
       CAST(row_number() OVER (ORDER BY attrition_flag DESC, employee_number) AS BIGINT) AS order_rank
FROM emp""",
)

TIME_COMPONENT_AUDIT_SQL = """SELECT employee_number, extracted_at, CAST(extracted_at AS DATE) AS extracted_date,
       epoch_us(extracted_at) - epoch_us(CAST(CAST(extracted_at AS DATE) AS TIMESTAMP)) AS time_lost
FROM hr_extract
WHERE extracted_at IS NOT NULL AND extracted_at <> CAST(CAST(extracted_at AS DATE) AS TIMESTAMP)"""

NARROW_TIMESTAMP_TO_DATE_SQL = "SELECT * REPLACE (CAST(extracted_at AS DATE) AS extracted_at) FROM hr_extract"

DATE_RANGE_SQL = """SELECT count(extracted_at) AS n, min(CAST(extracted_at AS DATE)) AS first,
       max(CAST(extracted_at AS DATE)) AS last FROM hr_extract"""

EXTRACT_RUN_COUNTS_SQL = f"""SELECT source_file, count(*) AS rows, count(DISTINCT employee_number) AS employees,
       count(DISTINCT CASE WHEN {fold_sql('attrition')} = 'yes' THEN employee_number END) AS leavers,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM hr_extract GROUP BY source_file"""

DUPLICATE_ROWS_SQL = "SELECT CAST((SELECT count(*) FROM hr_extract) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hr_extract)) AS BIGINT) AS n"

COHORT_SPLIT_SQL = _with(ROSTER_CTE, f"SELECT employee_number, {COHORT} AS cohort FROM roster WHERE {COHORT} IS NOT NULL")

COMPLETE_CASES_SQL = _with(
    ROSTER_CTE,
    "SELECT employee_number FROM roster WHERE age IS NOT NULL AND daily_rate IS NOT NULL AND distance_from_home IS NOT NULL "
    "AND education IS NOT NULL AND employee_count IS NOT NULL AND employee_number IS NOT NULL "
    "AND environment_satisfaction IS NOT NULL AND hourly_rate IS NOT NULL AND job_involvement IS NOT NULL "
    "AND monthly_income IS NOT NULL AND monthly_rate IS NOT NULL AND num_companies_worked IS NOT NULL "
    "AND percent_salary_hike IS NOT NULL AND relationship_satisfaction IS NOT NULL AND standard_hours IS NOT NULL "
    "AND stock_option_level IS NOT NULL AND total_working_years IS NOT NULL AND training_times_last_year IS NOT NULL "
    "AND years_at_company IS NOT NULL AND years_in_current_role IS NOT NULL AND years_since_last_promotion IS NOT NULL "
    "AND years_with_curr_manager IS NOT NULL",
)


def _long(keys: list[str], numeric: set[str]) -> str:
    arms = []
    for k in keys:
        v = f"CAST({k} AS VARCHAR)" if k in numeric else canonical_sql(k)
        arms.append(f"SELECT '{k}' AS key, {v} AS value, cohort FROM c")
    return " UNION ALL ".join(arms)


FREQUENCY_TABLE_SQL = _with(
    ROSTER_CTE + f", c AS (SELECT *, {COHORT} AS cohort FROM roster)",
    f"""SELECT variable, value, n, CAST({half_up_sql('n', 'sum(n) OVER (PARTITION BY variable)', 2)} AS DOUBLE) AS pct,
       CAST(row_number() OVER (PARTITION BY variable ORDER BY n DESC, value) AS INTEGER) AS rank
FROM (SELECT key AS variable, value, count(*) AS n FROM ({_long(['attrition', 'department', 'gender', 'job_role', 'marital_status', 'job_satisfaction'], {'job_satisfaction'})})
      WHERE value IS NOT NULL GROUP BY key, value)""",
)

ATTRITION_RATE_BY_KEY_SQL = _with(
    ROSTER_CTE + f", c AS (SELECT *, {COHORT} AS cohort FROM roster WHERE {COHORT} IS NOT NULL)",
    f"""SELECT key, value, total, leavers, rate,
       CAST(row_number() OVER (PARTITION BY key ORDER BY rate DESC, value) AS INTEGER) AS rank
FROM (SELECT key, value, count(*) AS total, CAST(count(*) FILTER (WHERE cohort = 'leavers') AS BIGINT) AS leavers,
             CAST({half_up_sql("count(*) FILTER (WHERE cohort = 'leavers')", 'count(*)', 1)} AS DOUBLE) AS rate
      FROM ({_long(['department', 'job_role', 'marital_status', 'job_satisfaction', 'over_time'], {'job_satisfaction'})})
      WHERE value IS NOT NULL GROUP BY key, value)""",
)

ATTRITION_RATE_GRID_SQL = _with(
    ROSTER_CTE,
    f"""SELECT department, job_level, count(*) AS total, CAST(sum(l) AS BIGINT) AS leavers,
       CAST({half_up_sql('sum(l)', 'count(*)', 1)} AS DOUBLE) AS rate
FROM (SELECT {canonical_sql('department')} AS department, job_level,
             CASE WHEN {COHORT} = 'leavers' THEN 1 ELSE 0 END AS l
      FROM roster WHERE {COHORT} IS NOT NULL)
WHERE department IS NOT NULL AND job_level IS NOT NULL GROUP BY department, job_level""",
)

LEAVER_OVERTIME_PROFILE_SQL = _with(
    ROSTER_CTE,
    f"""SELECT over_time, n, CAST({half_up_sql('n', 'sum(n) OVER ()', 1)} AS DOUBLE) AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, over_time NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {canonical_sql('over_time')} AS over_time, count(*) AS n FROM roster WHERE {COHORT} = 'leavers' GROUP BY 1)""",
)

SATISFACTION_SHARE_WITHIN_ATTRITION_SQL = _with(
    ROSTER_CTE,
    f"""SELECT attrition, job_satisfaction, n,
       CAST({half_up_sql('n', 'sum(n) OVER (PARTITION BY attrition)', 1)} AS DOUBLE) AS pct
FROM (SELECT CASE WHEN {COHORT} = 'leavers' THEN 'Yes' ELSE 'No' END AS attrition, job_satisfaction, count(*) AS n
      FROM roster WHERE {COHORT} IS NOT NULL AND job_satisfaction IS NOT NULL GROUP BY 1, 2)""",
)


def _mean_half_up_sql(col: str, cond: str) -> str:
    s = f"sum({col}) FILTER (WHERE {cond})"
    n = f"count({col}) FILTER (WHERE {cond})"
    return f"CAST(CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs(CAST({s} AS HUGEINT)) * 10 + {n}) // (2 * {n})) / 10.0 END AS DOUBLE)"


COHORT_MEANS_SQL = _with(
    ROSTER_CTE + f", c AS (SELECT *, {COHORT} AS cohort FROM roster)",
    " UNION ALL ".join(
        f"SELECT '{v}' AS variable, {_mean_half_up_sql(v, 'TRUE')} AS all_employees, "
        f"{_mean_half_up_sql(v, chr(39) + 'leavers' + chr(39) + ' = cohort')} AS leavers, "
        f"{_mean_half_up_sql(v, chr(39) + 'stayers' + chr(39) + ' = cohort')} AS stayers FROM c"
        for v in ["age", "monthly_income", "years_at_company"]
    ),
)

FIRST_ROWS_SQL = _with(
    ROSTER_CTE,
    """SELECT * FROM (
  SELECT 'first' AS "end", CAST(row_number() OVER (ORDER BY employee_number) AS INTEGER) AS position,
         employee_number, age, department, job_role, monthly_income, attrition FROM roster
  UNION ALL
  SELECT 'last', CAST(row_number() OVER (ORDER BY employee_number DESC) AS INTEGER),
         employee_number, age, department, job_role, monthly_income, attrition FROM roster)
WHERE position <= 10""",
)

SCALE_DISTRIBUTION_SQL = _with(
    MODEL_CTE,
    "SELECT environment_satisfaction, environment_satisfaction_pct, environment_satisfaction_label, count(*) AS total "
    "FROM emp GROUP BY ALL",
)

BASELINE_WAVE_SQL = _with(HISTORY_CTE, "SELECT employee_number, survey_date, environment_satisfaction, job_involvement, "
                          "job_satisfaction, relationship_satisfaction, work_life_balance, survey_type FROM baseline")

SATISFACTION_HISTORY_SQL = _with(
    HISTORY_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY survey_type, employee_number, survey_date, environment_satisfaction NULLS FIRST,
         job_involvement NULLS FIRST, job_satisfaction NULLS FIRST, relationship_satisfaction NULLS FIRST,
         work_life_balance NULLS FIRST) AS BIGINT) AS satisfaction_history_id,
       employee_number, survey_date, environment_satisfaction, job_involvement, job_satisfaction,
       relationship_satisfaction, work_life_balance, survey_type, environment_satisfaction_label, job_involvement_label,
       job_satisfaction_label, relationship_satisfaction_label, work_life_balance_label, environment_satisfaction_pct,
       job_satisfaction_pct FROM history""",
)

WAVE_COUNTS_SQL = _with(HISTORY_CTE, "SELECT survey_type, count(*) AS total FROM history GROUP BY survey_type")

WAVE_COMPARISON_SQL = _with(HISTORY_CTE, "SELECT * FROM pairs")

_TOTAL = "CAST(env_sat_delta + job_inv_delta + job_sat_delta + rel_sat_delta + wlb_delta AS INTEGER)"

WAVE_IMPROVEMENTS_SQL = _with(
    HISTORY_CTE,
    f"""SELECT employee_number, age, gender, department_name, job_role_name, {_TOTAL} AS total_delta,
       CASE WHEN {_TOTAL} > 0 THEN 'Improved' WHEN {_TOTAL} < 0 THEN 'Deteriorated' ELSE 'No Change' END
         AS improvement_status FROM pairs""",
)

IMPROVEMENT_STATUS_SHARE_SQL = _with(
    HISTORY_CTE,
    f"""SELECT improvement_status, employee_count,
       CAST({half_up_sql('employee_count', 'sum(employee_count) OVER ()', 2)} AS DECIMAL(5,2)) AS percentage
FROM (SELECT CASE WHEN {_TOTAL} > 0 THEN 'Improved' WHEN {_TOTAL} < 0 THEN 'Deteriorated' ELSE 'No Change' END
        AS improvement_status, count(*) AS employee_count FROM pairs GROUP BY 1)""",
)

MISSING_FOLLOW_UP_SQL = _with(
    HISTORY_CTE,
    """SELECT employee_number, age, gender, department_name FROM emp
WHERE department_id IS NOT NULL AND attrition_flag = 0
  AND employee_number NOT IN (SELECT employee_number FROM follow_up)""",
)

TOP_MOVERS_SQL = _with(
    HISTORY_CTE,
    f"""SELECT * FROM (
  SELECT 'improvement' AS direction,
         CAST(row_number() OVER (ORDER BY total DESC, employee_number, env_sat_delta, job_inv_delta, job_sat_delta,
                                 rel_sat_delta, wlb_delta) AS INTEGER) AS rank,
         employee_number, department_name, job_role_name, env_sat_delta, job_inv_delta, job_sat_delta, rel_sat_delta,
         wlb_delta, total
  FROM (SELECT *, {_TOTAL} AS total FROM pairs) WHERE total IS NOT NULL
  UNION ALL
  SELECT 'deterioration',
         CAST(row_number() OVER (ORDER BY total, employee_number, env_sat_delta, job_inv_delta, job_sat_delta,
                                 rel_sat_delta, wlb_delta) AS INTEGER),
         employee_number, department_name, job_role_name, env_sat_delta, job_inv_delta, job_sat_delta, rel_sat_delta,
         wlb_delta, total
  FROM (SELECT *, {_TOTAL} AS total FROM pairs) WHERE total IS NOT NULL)
WHERE rank <= 10""",
)


def _signed_round_sql(num: str, den: str) -> str:
    return (
        f"CASE WHEN {den} > 0 THEN TRY_CAST(sign({num}) * ((2 * abs({num}) * 100 + {den}) // (2 * {den})) / 100.0 "
        f"AS DECIMAL(5,2)) END"
    )


METRIC_CHANGE_COUNTS_SQL = _with(
    HISTORY_CTE,
    " UNION ALL ".join(
        f"""SELECT '{m}' AS metric, count(*) AS total_employees, count(*) FILTER (WHERE {m}_delta > 0) AS improved,
       count(*) FILTER (WHERE {m}_delta < 0) AS deteriorated, count(*) FILTER (WHERE {m}_delta = 0) AS no_change,
       {_signed_round_sql(f'(CAST(sum({m}_after) AS HUGEINT) * count({m}_before) - CAST(sum({m}_before) AS HUGEINT) * count({m}_after))', f'(CAST(count({m}_after) AS HUGEINT) * count({m}_before))')} AS avg_change
FROM pairs"""
        for m in ["env_sat", "job_inv", "job_sat", "rel_sat", "wlb"]
    ),
)

DEPARTMENT_WAVE_REPORT_SQL = _with(
    HISTORY_CTE,
    f"""SELECT department_name, survey_type, employee_count, avg_env_sat, avg_job_inv, avg_job_sat, avg_rel_sat, avg_wlb,
       CAST(row_number() OVER (ORDER BY department_name, survey_type) AS INTEGER) AS report_order
FROM (SELECT e.department_name, h.survey_type, count(*) AS employee_count,
  {_signed_round_sql('CAST(sum(h.environment_satisfaction) AS HUGEINT)', 'count(h.environment_satisfaction)')} AS avg_env_sat,
  {_signed_round_sql('CAST(sum(h.job_involvement) AS HUGEINT)', 'count(h.job_involvement)')} AS avg_job_inv,
  {_signed_round_sql('CAST(sum(h.job_satisfaction) AS HUGEINT)', 'count(h.job_satisfaction)')} AS avg_job_sat,
  {_signed_round_sql('CAST(sum(h.relationship_satisfaction) AS HUGEINT)', 'count(h.relationship_satisfaction)')} AS avg_rel_sat,
  {_signed_round_sql('CAST(sum(h.work_life_balance) AS HUGEINT)', 'count(h.work_life_balance)')} AS avg_wlb
  FROM history h JOIN emp e ON e.employee_number = h.employee_number
  WHERE e.department_id IS NOT NULL GROUP BY 1, 2)""",
)

CONSTRAINT_VIOLATIONS_SQL = _with(
    ROSTER_CTE + """, responses AS (SELECT DISTINCT ON (response_id) * FROM survey_responses),
tied AS (SELECT employee_number FROM latest GROUP BY employee_number HAVING count(*) > 1)""",
    """SELECT 'tied_extract_rows' AS rule, (SELECT count(*) FROM tied) AS n
UNION ALL SELECT 'age_null', (SELECT count(*) FROM roster WHERE age IS NULL)
UNION ALL SELECT 'text_too_long', (SELECT count(*) FROM roster WHERE length(attrition) > 10 OR length(over_time) > 10
  OR length(gender) > 20 OR length(business_travel) > 50 OR length(marital_status) > 50 OR length(department) > 100
  OR length(job_role) > 100 OR length(education_field) > 100 OR length(over18) > 5)
UNION ALL SELECT 'role_level_null', (SELECT count(*) FROM roster WHERE job_role IS NOT NULL AND job_level IS NULL)
UNION ALL SELECT 'survey_unknown_employee',
  (SELECT count(*) FROM responses WHERE employee_number NOT IN (SELECT employee_number FROM roster))
UNION ALL SELECT 'survey_repeat_employee',
  (SELECT count(*) FROM (SELECT employee_number FROM responses GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'survey_date_null', (SELECT count(*) FROM responses WHERE datasurvey IS NULL)""",
)

BUILD_WORKFORCE_MODEL_SQL = _with(
    MODEL_CTE,
    """SELECT 'd_employee' AS table_name, (SELECT count(*) FROM emp) AS record_count
UNION ALL SELECT 'd_department', (SELECT count(*) FROM d_department)
UNION ALL SELECT 'd_job_role', (SELECT count(*) FROM d_job_role)
UNION ALL SELECT 'd_education', (SELECT count(*) FROM emp)
UNION ALL SELECT 'f_employee_movement', (SELECT count(*) FROM emp)
UNION ALL SELECT 'f_satisfaction', (SELECT count(*) FROM emp)""",
)

SALARY_DISTRIBUTION_SQL = _with(
    MODEL_CTE,
    "SELECT compensation_level_label, count(*) AS n, count(*) * 100 / sum(count(*)) OVER () AS pct FROM emp GROUP BY 1",
)

RETIREMENT_EXPOSURE_SQL = _with(
    MODEL_CTE,
    """SELECT dimension, value, count(*) AS n, CAST(sum(r) AS BIGINT) AS at_risk, sum(r) * 100 / count(*) AS pct FROM (
  SELECT 'overall' AS dimension, 'all' AS value, retire_in_5yrs_flag_bit AS r FROM emp
  UNION ALL SELECT 'department', department_name, retire_in_5yrs_flag_bit FROM emp
  UNION ALL SELECT 'job_role', job_role_name, retire_in_5yrs_flag_bit FROM emp) GROUP BY 1, 2""",
)

WORKFORCE_COMPOSITION_SQL = _with(
    MODEL_CTE,
    f"""SELECT dimension, value, count(*) AS n, count(*) * 100 / sum(count(*)) OVER (PARTITION BY dimension) AS pct FROM (
  SELECT 'gender' AS dimension, {canonical_sql('gender')} AS value FROM emp
  UNION ALL SELECT 'job_level_label', job_level_label FROM emp
  UNION ALL SELECT 'age_band', age_band FROM emp
  UNION ALL SELECT 'generation', generation FROM emp) GROUP BY 1, 2""",
)


STACKED_PROPORTIONS_SQL = _with(
    ROSTER_CTE + f""", c AS (SELECT *, {COHORT} AS cohort FROM roster WHERE {COHORT} IS NOT NULL),
g AS (SELECT key, value, count(*) AS total, count(*) FILTER (WHERE cohort = 'leavers') AS leavers
      FROM ({_long(['department', 'job_role', 'marital_status', 'job_satisfaction', 'over_time'], {'job_satisfaction'})})
      WHERE value IS NOT NULL GROUP BY key, value),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY key ORDER BY leavers / total DESC, value) AS INTEGER)
        AS leaver_rate_rank FROM g)""",
    """SELECT key AS category, value, 'Yes' AS outcome, leavers AS n, leavers / total AS share, leaver_rate_rank
FROM r WHERE leavers > 0
UNION ALL
SELECT key, value, 'No', total - leavers, (total - leavers) / total, leaver_rate_rank FROM r WHERE total - leavers > 0""",
)

GENDER_PARITY_SQL = _with(
    MODEL_CTE + f""", g AS (SELECT *, CASE WHEN {canonical_sql('gender')} = 'Female' THEN 1 ELSE 0 END AS f
      FROM emp WHERE {canonical_sql('gender')} IN ('Female', 'Male'))""",
    """SELECT dimension, value, count(*) AS n, sum(f) * 100 / count(*) AS female_pct,
       sum(f) * 100 / count(*) - 50 AS gap_pp FROM (
  SELECT 'overall' AS dimension, 'all' AS value, f FROM g
  UNION ALL SELECT 'job_level', CAST(role_job_level AS VARCHAR), f FROM g
  UNION ALL SELECT 'department', department_name, f FROM g)
WHERE value IS NOT NULL GROUP BY dimension, value""",
)

PROGRESSION_BY_GENDER_SQL = _with(
    MODEL_CTE,
    f"""SELECT {canonical_sql('gender')} AS gender, count(*) AS n, avg(role_job_level) AS avg_job_level,
       avg(years_in_current_role) AS avg_years_in_current_role,
       avg(years_since_last_promotion) AS avg_years_since_last_promotion,
       count(*) FILTER (WHERE is_manager = 1) * 100 / count(*) AS manager_pct
FROM emp GROUP BY 1""",
)

PAY_GAP_BY_ROLE_SQL = _with(
    MODEL_CTE,
    f"""SELECT job_role_name, avg_female, avg_male,
       CASE WHEN avg_male <> 0 THEN (avg_male - avg_female) * 100 / avg_male END AS gap_pct
FROM (SELECT job_role_name,
             avg(monthly_income) FILTER (WHERE {canonical_sql('gender')} = 'Female') AS avg_female,
             avg(monthly_income) FILTER (WHERE {canonical_sql('gender')} = 'Male') AS avg_male
      FROM emp WHERE job_role_name IS NOT NULL GROUP BY 1)""",
)

COMMUTE_EFFECT_SQL = _with(
    MODEL_CTE,
    """SELECT distance_from_home_band, count(*) AS n, avg(job_satisfaction) AS avg_job_satisfaction,
       avg(environment_satisfaction) AS avg_environment_satisfaction, avg(work_life_balance) AS avg_work_life_balance,
       avg(performance_rating) AS avg_performance_rating FROM emp GROUP BY 1""",
)

PAY_VS_PERFORMANCE_SQL = _with(
    MODEL_CTE,
    """SELECT performance_rating, count(*) AS n, avg(percent_salary_hike) AS avg_hike, avg(monthly_income) AS avg_income
FROM emp GROUP BY 1""",
)

SATISFACTION_BY_SEGMENT_SQL = _with(
    MODEL_CTE,
    f"""SELECT dimension, value, count(*) AS n, avg(s) AS mean, count(*) FILTER (WHERE s >= 3) AS satisfied,
       count(*) FILTER (WHERE s <= 2) AS dissatisfied FROM (
  SELECT 'overall' AS dimension, 'all' AS value, job_satisfaction AS s FROM emp
  UNION ALL SELECT 'department_name', department_name, job_satisfaction FROM emp
  UNION ALL SELECT 'gender', {canonical_sql('gender')}, job_satisfaction FROM emp
  UNION ALL SELECT 'generation', generation, job_satisfaction FROM emp
  UNION ALL SELECT 'job_role_name', job_role_name, job_satisfaction FROM emp
  UNION ALL SELECT 'tenure_category', tenure_category, job_satisfaction FROM emp)
GROUP BY dimension, value""",
)

_WAVE_MEANS = """count(*) AS employee_count, avg(h.environment_satisfaction) AS avg_env_sat,
       avg(h.job_involvement) AS avg_job_inv, avg(h.job_satisfaction) AS avg_job_sat,
       avg(h.relationship_satisfaction) AS avg_rel_sat, avg(h.work_life_balance) AS avg_wlb,
       CAST(avg(h.environment_satisfaction_pct) AS DOUBLE) AS avg_env_sat_pct,
       CAST(avg(h.job_satisfaction_pct) AS DOUBLE) AS avg_job_sat_pct"""

WAVE_STATS_BY_GENERATION_SQL = _with(
    HISTORY_CTE,
    f"""SELECT e.generation, h.survey_type, {_WAVE_MEANS}
FROM history h JOIN emp e ON e.employee_number = h.employee_number GROUP BY 1, 2""",
)

WAVE_STATS_BY_DEPARTMENT_SQL = _with(
    HISTORY_CTE,
    f"""SELECT e.department_name, h.survey_type, {_WAVE_MEANS},
       count(*) FILTER (WHERE h.environment_satisfaction = 1) AS env_sat_low,
       count(*) FILTER (WHERE h.environment_satisfaction = 2) AS env_sat_medium,
       count(*) FILTER (WHERE h.environment_satisfaction = 3) AS env_sat_high,
       count(*) FILTER (WHERE h.environment_satisfaction = 4) AS env_sat_very_high
FROM history h JOIN emp e ON e.employee_number = h.employee_number
WHERE e.department_id IS NOT NULL GROUP BY 1, 2""",
)

_METRIC_NAMES = [
    ("env_sat", "Environment Satisfaction"),
    ("job_inv", "Job Involvement"),
    ("job_sat", "Job Satisfaction"),
    ("rel_sat", "Relationship Satisfaction"),
    ("wlb", "Work Life Balance"),
]

METRIC_BEFORE_AFTER_SQL = _with(
    HISTORY_CTE,
    " UNION ALL ".join(
        f"SELECT '{name}' AS metric, avg({m}_before) AS avg_before, avg({m}_after) AS avg_after, "
        f"avg({m}_after) - avg({m}_before) AS delta FROM pairs"
        for m, name in _METRIC_NAMES
    ),
)

INITIATIVE_IMPACT_SQL = _with(
    HISTORY_CTE,
    " UNION ALL ".join(
        f"""SELECT '{name}' AS metric,
       CASE WHEN avg({m}_before) <> 0 THEN (avg({m}_after) - avg({m}_before)) * 100 / avg({m}_before) END AS change_pct,
       CASE WHEN count({m}_delta) > 0 THEN count(*) FILTER (WHERE {m}_delta > 0) * 100 / count({m}_delta) END AS improved_pct,
       CASE WHEN count({m}_delta) > 0 THEN count(*) FILTER (WHERE {m}_delta < 0) * 100 / count({m}_delta) END AS deteriorated_pct
FROM pairs"""
        for m, name in _METRIC_NAMES
    ),
)

_EXTRACT_ALL = [
    "age", "attrition", "business_travel", "daily_rate", "department", "distance_from_home", "education",
    "education_field", "employee_count", "employee_number", "environment_satisfaction", "gender", "hourly_rate",
    "job_involvement", "job_level", "job_role", "job_satisfaction", "marital_status", "monthly_income", "monthly_rate",
    "num_companies_worked", "over18", "over_time", "percent_salary_hike", "performance_rating",
    "relationship_satisfaction", "standard_hours", "stock_option_level", "total_working_years",
    "training_times_last_year", "work_life_balance", "years_at_company", "years_in_current_role",
    "years_since_last_promotion", "years_with_curr_manager", "extracted_at", "source_file",
]

MISSING_VALUES_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing FROM hr_extract" for c in _EXTRACT_ALL
) + ")\nSELECT * FROM m WHERE n_missing > 0 UNION ALL SELECT '*', CAST(sum(n_missing) AS BIGINT) FROM m"

CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name FROM hr_extract HAVING count({c}) = 0 "
    f"OR (count({c}) = count(*) AND min({c}) = max({c}))"
    for c in _EXTRACT_ALL
)


_NUMERIC = [
    "age", "daily_rate", "distance_from_home", "education", "employee_count", "employee_number",
    "environment_satisfaction", "hourly_rate", "job_involvement", "monthly_income", "monthly_rate",
    "num_companies_worked", "percent_salary_hike", "relationship_satisfaction", "standard_hours", "stock_option_level",
    "total_working_years", "training_times_last_year", "years_at_company", "years_in_current_role",
    "years_since_last_promotion", "years_with_curr_manager",
]
_INTEGER = [c for c in _EXTRACT_ALL if c not in (
    "attrition", "business_travel", "department", "education_field", "gender", "job_role", "marital_status",
    "over18", "over_time", "extracted_at", "source_file")]

DESCRIBE_NUMERIC_SQL = _with(
    ROSTER_CTE + f""", c AS (SELECT *, {COHORT} AS cohort FROM roster),
p AS (SELECT 'all' AS population, * FROM c UNION ALL SELECT cohort, * FROM c WHERE cohort IS NOT NULL)""",
    " UNION ALL ".join(
        f"SELECT population, '{v}' AS variable, count({v}) AS n, avg({v}) AS mean, quantile_cont({v}, 0.5) AS median, "
        f"stddev_samp({v}) AS sd, CAST(min({v}) AS DOUBLE) AS min, CAST(max({v}) AS DOUBLE) AS max FROM p GROUP BY population"
        for v in _NUMERIC
    ),
)

COLUMN_SUMMARY_SQL = _with(
    ROSTER_CTE,
    " UNION ALL ".join(
        f"""SELECT '{v}' AS variable, s.statistic, s.value FROM (
  SELECT CAST(min({v}) AS DOUBLE) AS "min", quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median,
         avg({v}) AS mean, quantile_cont({v}, 0.75) AS q3, CAST(max({v}) AS DOUBLE) AS "max",
         CAST(count(*) FILTER (WHERE {v} IS NULL) AS DOUBLE) AS missing FROM roster) a,
  LATERAL (VALUES ('min', a."min"), ('q1', a.q1), ('median', a.median), ('mean', a.mean), ('q3', a.q3),
                  ('max', a."max"), ('missing', a.missing)) s(statistic, value)"""
        for v in _INTEGER
    ),
)

TURNOVER_PATTERNS_SQL = _with(
    MODEL_CTE + """, g AS (
  SELECT dimension, value, count(*) AS total, CAST(sum(attrition_flag) AS BIGINT) AS leavers FROM (
    SELECT 'department_name' AS dimension, department_name AS value, attrition_flag FROM emp
    UNION ALL SELECT 'generation', generation, attrition_flag FROM emp
    UNION ALL SELECT 'tenure_category', tenure_category, attrition_flag FROM emp) GROUP BY 1, 2),
s AS (
  SELECT *, leavers * 100 / total AS rate,
         CASE WHEN sum(leavers) OVER (PARTITION BY dimension) > 0
              THEN leavers * 100 / sum(leavers) OVER (PARTITION BY dimension) END AS share_of_exits,
         coalesce(list_position(['New Hire (0-1)', 'Early (2-5)', 'Mid (6-10)', 'Senior (11+)', 'Unknown'], value), 6)
           AS ord FROM g)""",
    """SELECT dimension, value, total, leavers, rate, share_of_exits,
       CASE WHEN dimension = 'tenure_category' THEN sum(share_of_exits) OVER (PARTITION BY dimension ORDER BY ord
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_share_of_exits FROM s""",
)

_TREND_PAIRS = [
    ("total_working_years", "monthly_income"),
    ("years_with_curr_manager", "years_at_company"),
    ("years_at_company", "years_in_current_role"),
    ("years_in_current_role", "years_since_last_promotion"),
]

SCATTER_DENSITY_SQL = _with(
    ROSTER_CTE + f", c AS (SELECT * FROM roster WHERE {COHORT} = 'stayers')",
    "SELECT x, y, x_value, y_value, count(*) AS n FROM ("
    + " UNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, CAST({x} AS INTEGER) AS x_value, CAST({y} AS INTEGER) AS y_value FROM c"
        for x, y in _TREND_PAIRS
    )
    + ") WHERE x_value IS NOT NULL AND y_value IS NOT NULL GROUP BY x, y, x_value, y_value",
)


LINEAR_TREND_SQL = _with(
    ROSTER_CTE + f", c AS (SELECT * FROM roster WHERE {COHORT} = 'stayers')",
    """SELECT x, y, count(*) AS n,
       CASE WHEN var_pop(xv) > 0 THEN regr_slope(yv, xv) END AS slope,
       CASE WHEN var_pop(xv) > 0 THEN regr_intercept(yv, xv) END AS intercept,
       CASE WHEN var_pop(xv) > 0 AND var_pop(yv) > 0 THEN regr_r2(yv, xv) END AS r2
FROM ("""
    + " UNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, CAST({x} AS DOUBLE) AS xv, CAST({y} AS DOUBLE) AS yv FROM c" for x, y in _TREND_PAIRS
    )
    + ") WHERE xv IS NOT NULL AND yv IS NOT NULL GROUP BY x, y",
)


COLUMN_ROLES_SQL = """SELECT column_name,
       CASE WHEN column_name IN ('attrition', 'gender', 'department', 'marital_status', 'job_role', 'job_level',
                                 'job_satisfaction', 'work_life_balance', 'performance_rating') THEN 'categorical'
            WHEN column_name IN ('business_travel', 'education_field', 'over18', 'over_time') THEN 'other'
            ELSE 'numeric' END AS role
FROM (DESCRIBE hr_extract) WHERE column_name NOT IN ('extracted_at', 'source_file')"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL returning the same rows as the Spark job."""
    return {
        "current_roster": CURRENT_ROSTER_SQL,
        "dim_department": DIM_DEPARTMENT_SQL,
        "dim_job_role": DIM_JOB_ROLE_SQL,
        "dim_employee": DIM_EMPLOYEE_SQL,
        "dim_education": DIM_EDUCATION_SQL,
        "fact_employee_movement": FACT_EMPLOYEE_MOVEMENT_SQL,
        "fact_satisfaction": FACT_SATISFACTION_SQL,
        "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS_SQL,
        "employee_analytics": EMPLOYEE_ANALYTICS_SQL,
        "attrition_analysis": ATTRITION_ANALYSIS_SQL,
        "compensation_analysis": COMPENSATION_ANALYSIS_SQL,
        "department_attrition": DEPARTMENT_ATTRITION_SQL,
        "attrition_share": ATTRITION_SHARE_SQL,
        "generation_summary": GENERATION_SUMMARY_SQL,
        "movement_date_check": MOVEMENT_DATE_CHECK_SQL,
        "time_component_audit": TIME_COMPONENT_AUDIT_SQL,
        "narrow_timestamp_to_date": NARROW_TIMESTAMP_TO_DATE_SQL,
        "date_range": DATE_RANGE_SQL,
        "extract_run_counts": EXTRACT_RUN_COUNTS_SQL,
        "duplicate_rows": DUPLICATE_ROWS_SQL,
        "cohort_split": COHORT_SPLIT_SQL,
        "complete_cases": COMPLETE_CASES_SQL,
        "frequency_table": FREQUENCY_TABLE_SQL,
        "attrition_rate_by_key": ATTRITION_RATE_BY_KEY_SQL,
        "attrition_rate_grid": ATTRITION_RATE_GRID_SQL,
        "leaver_overtime_profile": LEAVER_OVERTIME_PROFILE_SQL,
        "satisfaction_share_within_attrition": SATISFACTION_SHARE_WITHIN_ATTRITION_SQL,
        "cohort_means": COHORT_MEANS_SQL,
        "first_rows": FIRST_ROWS_SQL,
        "scale_distribution": SCALE_DISTRIBUTION_SQL,
        "baseline_wave": BASELINE_WAVE_SQL,
        "satisfaction_history": SATISFACTION_HISTORY_SQL,
        "wave_counts": WAVE_COUNTS_SQL,
        "wave_comparison": WAVE_COMPARISON_SQL,
        "wave_improvements": WAVE_IMPROVEMENTS_SQL,
        "improvement_status_share": IMPROVEMENT_STATUS_SHARE_SQL,
        "missing_follow_up": MISSING_FOLLOW_UP_SQL,
        "top_movers": TOP_MOVERS_SQL,
        "metric_change_counts": METRIC_CHANGE_COUNTS_SQL,
        "department_wave_report": DEPARTMENT_WAVE_REPORT_SQL,
        "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
        "build_workforce_model": BUILD_WORKFORCE_MODEL_SQL,
        "salary_distribution": SALARY_DISTRIBUTION_SQL,
        "retirement_exposure": RETIREMENT_EXPOSURE_SQL,
        "workforce_composition": WORKFORCE_COMPOSITION_SQL,
        "stacked_proportions": STACKED_PROPORTIONS_SQL,
        "gender_parity": GENDER_PARITY_SQL,
        "progression_by_gender": PROGRESSION_BY_GENDER_SQL,
        "pay_gap_by_role": PAY_GAP_BY_ROLE_SQL,
        "commute_effect": COMMUTE_EFFECT_SQL,
        "pay_vs_performance": PAY_VS_PERFORMANCE_SQL,
        "satisfaction_by_segment": SATISFACTION_BY_SEGMENT_SQL,
        "wave_stats_by_generation": WAVE_STATS_BY_GENERATION_SQL,
        "wave_stats_by_department": WAVE_STATS_BY_DEPARTMENT_SQL,
        "metric_before_after": METRIC_BEFORE_AFTER_SQL,
        "initiative_impact": INITIATIVE_IMPACT_SQL,
        "missing_values": MISSING_VALUES_SQL,
        "constant_columns": CONSTANT_COLUMNS_SQL,
        "describe_numeric": DESCRIBE_NUMERIC_SQL,
        "column_summary": COLUMN_SUMMARY_SQL,
        "turnover_patterns": TURNOVER_PATTERNS_SQL,
        "scatter_density": SCATTER_DENSITY_SQL,
        "linear_trend": LINEAR_TREND_SQL,
        "column_roles": COLUMN_ROLES_SQL,
    }
