"""From delivered files to the published model, and the catalog of its columns."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import re
from collections import defaultdict

import pytest

from staffscope.operators.profile import column_catalog
from staffscope.plans import model_jobs
from staffscope.sources.tables import EXTRACT_COLUMNS, read_extract_lines


def plain_account(lines: list[tuple[str, int, str]]) -> dict[str, tuple]:
    """Data, loaded and rejected lines, employees and leavers of each file, line by line."""
    files, loaded, rows, holders = defaultdict(lambda: [0, 0]), {}, defaultdict(set), defaultdict(set)
    for name, _, line in sorted(lines):
        if name not in loaded:
            loaded[name] = 0  # the header
            continue
        line = line.removesuffix("\r")
        if not line.strip():
            continue
        files[name][0] += 1
        values = [None if v in ("NA", "") else v for v in next(csv.reader([line]))]
        bits = {"int": 31, "bigint": 63}
        good = len(values) == 35 and all(
            v is None or kind == "string" or (re.fullmatch("-?[0-9]+", v) and -(2 ** bits[kind]) <= int(v) < 2 ** bits[kind]) for v, (_, kind) in zip(values, EXTRACT_COLUMNS)
        )
        if good:
            loaded[name] += 1
            row = tuple(v if v is None or kind == "string" else int(v) for v, (_, kind) in zip(values, EXTRACT_COLUMNS))
            rows[row[9]].add(row)
            holders[name].add(row[9])
    certain = {number: next(iter(some)) for number, some in rows.items() if number is not None and len(some) == 1}
    leavers = {n for n, row in certain.items() if (row[1] or "").replace(" ", " ").strip().lower() == "yes"}
    return {f: (files[f][0], n, files[f][0] - n, len(holders[f] & certain.keys()), len(holders[f] & leavers)) for f, n in loaded.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_line_is_accounted_for(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = [(r["file_name"], r["line_number"], r["line"]) for r in read_extract_lines(spark, data_dir).dropDuplicates().collect()]
    found = {r["file_name"]: tuple(r)[1:] for r in model_jobs.publish_delivered_extract(spark, data_dir).collect()}
    assert found == plain_account(lines)
    assert spark.table("employee_analytics").count() == spark.table("d_employee").count() > 0


def test_repeated_and_differing_rows(spark, tmp_path):
    header = ",".join(name for name, _ in EXTRACT_COLUMNS)

    def line(number, attrition="No", age=30):  # made up for the test
        values = {"employee_number": number, "attrition": attrition, "age": age}
        return ",".join(str(values.get(name, "NA")) for name, _ in EXTRACT_COLUMNS)

    files = {"a.csv": [header, line(1), line(1), line(2, "Yes"), line(3), line("NA"), "", "broken"], "b.csv": [header, line(1), line(3, age=31)], "c.csv": [header]}
    rows = [(name, k, text) for name, some in files.items() for k, text in enumerate(some, 1)]
    spark.createDataFrame(rows, "file_name string, line_number long, line string").write.parquet(f"{tmp_path}/extract_lines.parquet")
    found = {tuple(r) for r in model_jobs.publish_delivered_extract(spark, str(tmp_path)).collect()}
    assert found == {("a.csv", 6, 5, 1, 2, 1), ("b.csv", 2, 2, 0, 1, 0), ("c.csv", 0, 0, 0, 0, 0)}


def test_column_catalog(spark):
    rows = [(1, "é\U0001f600", decimal.Decimal("1.50"), None), (2, None, None, dt.date(2026, 1, 1))]
    tables = {"t": spark.createDataFrame(rows, "id long, Name string, pay_pct decimal(5,2), day date"), "empty": spark.createDataFrame([], "level int, name string")}
    assert {tuple(r) for r in column_catalog(tables).collect()} == {
        ("t", "id", "bigint", None, 19, 0, False), ("t", "Name", "string", 2, None, None, True), ("t", "pay_pct", "decimal(5,2)", None, 5, 2, True),
        ("t", "day", "date", None, None, None, True), ("empty", "level", "int", None, 10, 0, False), ("empty", "name", "string", None, None, None, False),
    }
    assert {r["column_name"] for r in column_catalog(tables, "NAM%").collect()} == {"Name", "name"}
    assert {r["column_name"] for r in column_catalog(tables, "%_p%").collect()} == {"pay_pct"}
    with pytest.raises(ValueError):
        column_catalog(tables, "_d")


def test_published_model_keeps_no_load_columns(spark, small_dir, tmp_path):
    model_jobs.publish_model(spark, small_dir, f"{tmp_path}/model")
    stored = spark.read.parquet(f"{tmp_path}/model/roster").drop("_slice", "_pos")
    assert stored.columns == [name for name, _ in EXTRACT_COLUMNS]
