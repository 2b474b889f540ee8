"""Operators checked on small tables built here, against hand-worked or brute-force results."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from staffscope.operators import profile as Q
from staffscope.operators import stats as S
from staffscope.operators.keys import append_with_keys, assign_keys
from staffscope.sources import extract_csv as X
from staffscope.sources.tables import EXTRACT_COLUMNS, EXTRACT_NAMES

T0 = dt.datetime(2025, 12, 1, 2, 0)
T1 = dt.datetime(2026, 1, 5, 2, 30)


def extract_rows(spark, rows):
    """Extract rows from (employee, extracted_at, source_file, monthly_income) with other columns NULL."""
    schema = ", ".join(f"{n} {t}" for n, t in EXTRACT_COLUMNS) + ", extracted_at timestamp, source_file string"
    full = []
    for emp, ts, src, income in rows:
        values = {n: None for n in EXTRACT_NAMES}
        values.update(employee_number=emp, monthly_income=income, employee_count=1, over18="Y", standard_hours=80)
        full.append(tuple(values[n] for n in EXTRACT_NAMES) + (ts, src))
    return spark.createDataFrame(full, schema)


@pytest.fixture()
def dirty_extract(spark):
    return extract_rows(
        spark,
        [
            (1, T0, "a.csv", 1000),
            (1, T1, "b.csv", 1100),  # newer run wins
            (2, T0, "a.csv", 2000),  # missing from the later run: keeps its last row
            (3, T1, "b.csv", 3000),
            (3, T1, "b.csv", 3000),  # exact copy counts once
            (4, T1, "b.csv", 4000),
            (4, T1, "b.csv", 4100),  # conflicting rows at the latest time: left out
            (5, T0, "a.csv", None),
            (5, T1, "b.csv", None),
        ],
    )


def test_surrogate_keys_gap_free_and_appendable(spark):
    df = spark.createDataFrame([(k,) for k in [50, 7, 3, 1000, 42, -1]], "employee_number long")
    keyed = assign_keys(df, ["employee_number"], "id", buckets=3)
    ids = sorted((r["employee_number"], r["id"]) for r in keyed.collect())
    assert ids == [(-1, 1), (3, 2), (7, 3), (42, 4), (50, 5), (1000, 6)]
    batch = spark.createDataFrame([(9,), (1,)], "employee_number long")
    more = append_with_keys(keyed, batch, ["employee_number"], "id")
    assert sorted(r["id"] for r in more.collect()) == [7, 8]


def test_constant_columns_and_duplicates(spark):
    df = spark.createDataFrame([(1, 1, None), (1, None, None)], "a int, b int, c int")
    assert sorted(r[0] for r in Q.constant_columns(df).collect()) == ["a", "c"]
    dups = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x"), (2, None), (2, None)], "a int, b string")
    assert Q.duplicate_rows(dups).first()["n"] == 3


def test_missing_values_counts_cells(spark):
    df = spark.createDataFrame([(1, None, "NA"), (None, None, "")], "a int, b int, c string")
    got = {r["column_name"]: r["n_missing"] for r in Q.missing_values(df).collect()}
    assert got == {"a": 1, "b": 2, "*": 3}


def test_histogram_right_closed_bins(spark):
    df = spark.createDataFrame([(0,), (2,), (3,), (4,), (None,)], "v int")
    got = [(r["bin"], r["lo"], r["hi"], r["n"]) for r in S.histogram(df, ["v"], bins=2).orderBy("bin").collect()]
    assert got == [(1, 0.0, 2.0, 2), (2, 2.0, 4.0, 2)]
    const = spark.createDataFrame([(5,), (5,)], "v int")
    assert [(r["lo"], r["hi"], r["n"]) for r in S.histogram(const, ["v"]).collect()] == [(5.0, 5.0, 2)]


def test_histogram_counts_match_brute_force(spark):
    values = [((i * 37) % 101) * 13 for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    bins = S.histogram(df, ["v"]).orderBy("bin").collect()
    assert sum(r["n"] for r in bins) == len(values)
    for r in bins:
        inside = [v for v in values if (r["lo"] < v <= r["hi"]) or (r["bin"] == 1 and v == r["lo"])]
        assert len(inside) == r["n"]


def _long(spark, values, group="all"):
    rows = [("v", "none", group, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "variable string, grouping string, group_value string, employee_number long, value long")


def test_boxplot_hinges_and_linear_quartiles(spark):
    got = {r["method"]: r for r in S.boxplot_stats(_long(spark, [1, 2, 3, 4, 5, 6])).collect()}
    assert (got["hinges"]["q1"], got["hinges"]["q3"]) == (2.0, 5.0)
    assert (got["linear"]["q1"], got["linear"]["q3"]) == (2.25, 4.75)
    assert got["linear"]["median"] == 3.5


def test_boxplot_whiskers_and_outliers(spark):
    long = _long(spark, [1, 2, 3, 4, 100])
    hinges = [r for r in S.boxplot_stats(long).collect() if r["method"] == "hinges"][0]
    assert (hinges["q1"], hinges["q3"], hinges["whisker_lo"], hinges["whisker_hi"], hinges["n_outliers"]) == (2.0, 4.0, 1.0, 4.0, 1)
    outliers = [(r["method"], r["value"]) for r in S.boxplot_outliers(long, "employee_number").collect()]
    assert ("hinges", 100.0) in outliers


def test_boxplot_outliers_send_the_fences_to_the_rows(spark):
    found = S.boxplot_outliers(_long(spark, [1, 2, 3, 4, 100]), "employee_number")
    top_join = found._jdf.queryExecution().optimizedPlan().toString().split("Join ")[1].splitlines()[0]
    assert "rightHint=(strategy=broadcast)" in top_join


def test_linear_fit_and_band(spark):
    rows = [("x", "y", x, y) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])]
    pairs = spark.createDataFrame(rows, "x string, y string, xv int, yv int")
    fit = S.linear_fit(pairs).first()
    assert math.isclose(fit["slope"], 0.6) and math.isclose(fit["intercept"], 2.2) and math.isclose(fit["r2"], 0.6)
    band = S.trend_band(S.linear_fit(pairs), points=5).orderBy("point").collect()
    mid = band[2]
    assert math.isclose(mid["x"], 3.0) and math.isclose(mid["fit"], 4.0) and math.isclose(mid["se"], 0.4, rel_tol=1e-9)
    assert math.isclose(mid["hi"] - mid["fit"], 1.272979, rel_tol=1e-5)


def test_correlation_matrix_matches_brute_force(spark):
    rows = [(i, (i * 7) % 11, (i * i) % 13, 5) for i in range(60)]
    df = spark.createDataFrame(rows, "a int, b int, c int, k int").withColumn("population", F.lit("all"))
    got = {(r["var1"], r["var2"]): r["r"] for r in S.correlation_matrix(df, {"all": ["a", "b", "c", "k"]}).collect()}

    def pearson(x, y):
        mx, my = sum(x) / len(x), sum(y) / len(y)
        sxy = sum((u - mx) * (v - my) for u, v in zip(x, y))
        return sxy / math.sqrt(sum((u - mx) ** 2 for u in x) * sum((v - my) ** 2 for v in y))

    cols = {n: [r[i] for r in rows] for i, n in enumerate("abck")}
    for a, b in itertools.product("abc", repeat=2):
        assert math.isclose(got[(a, b)], pearson(cols[a], cols[b]), abs_tol=1e-12)
    assert got[("a", "k")] is None and got[("k", "k")] is None


def test_csv_lines_parse_and_quarantine(spark):
    header = "\ufeff" + ",".join(n.title().replace("_", "") for n in EXTRACT_NAMES)
    good = "41,Yes,Travel_Rarely,1102,Sales,1,2,Life Sciences,1,1,2,Female,94,3,2,Sales Executive,4,Single,5993,19479,8,Y,Yes,11,3,1,80,0,8,0,1,6,4,0,5"
    quoted = good.replace(",Sales,", ',"Sales, Marketing",').replace(",1,1,2,", ",1,2,2,")
    rows = [
        ("f.csv", 1, header),
        ("f.csv", 2, good + "\r"),
        ("f.csv", 3, ""),
        ("f.csv", 4, quoted),
        ("f.csv", 5, good.replace("41,", "4.5,", 1)),
        ("f.csv", 6, good + ",extra"),
        ("f.csv", 7, good.replace(",5993,", ",NA,")),
        ("f.csv", 8, good.replace("41,", "99999999999,", 1)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    accepted, rejected = X.load_typed(lines)
    ok = {r["line_number"]: r for r in accepted.collect()}
    assert sorted(ok) == [2, 4, 7]
    assert ok[4]["department"] == "Sales, Marketing" and ok[7]["monthly_income"] is None
    assert ok[2]["years_with_curr_manager"] == 5
    bad = {r["line_number"]: r["reason"] for r in rejected.collect()}
    assert bad == {5: "bad_integer", 6: "field_count", 8: "bad_integer"}
    assert X.missing_headers(X.split_lines(lines)).count() == 0



def test_column_roles_in_metadata(spark):
    df = extract_rows(spark, [(1, T0, "a.csv", 1000)])
    marked = Q.mark_roles(df)
    assert marked.schema["job_level"].metadata["role"] == "categorical"
    numeric = Q.select_by_role(marked, "numeric").columns
    assert numeric == Q.NUMERIC
    assert "over_time" in Q.select_by_role(marked, "other").columns
