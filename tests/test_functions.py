"""Edge cases of the derived columns, text matching and exact rounding."""

from __future__ import annotations

import datetime as dt
import decimal



from staffscope.functions import bands as B
from staffscope.functions.numbers import mean_difference_decimal, pct_decimal, pct_half_up
from staffscope.functions.tdist import t_quantile
from staffscope.functions.text import canonical, fold, snake_case


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_age_band(spark):
    got = values(spark, [(17,), (18,), (19,), (20,), (59,), (60,), (None,)], "age int", B.age_band("age"))
    assert got == ["Unknown", "18-19", "18-19", "20-29", "50-59", "60+", "Unknown"]


def test_generation(spark):
    got = values(spark, [(29,), (30,), (45,), (46,), (61,), (62,), (81,)], "age int", B.generation("age"))
    assert got == ["Generation Z", "Millennials", "Millennials", "Generation X", "Generation X", "Baby Boomers", "Unknown"]


def test_retirement_flags(spark):
    df = spark.createDataFrame([(54,), (55,), (60,), (61,), (None,)], "age int")
    got = df.select(B.retirement_risk("age"), B.years_to_retirement("age"), B.retire_within_horizon("age")).collect()
    assert [tuple(r) for r in got] == [(0, 6, 0), (0, 5, 1), (1, 0, 1), (1, -1, 0), (0, None, 0)]


def test_bands(spark):
    assert values(spark, [(-1,), (5,), (6,), (15,), (16,)], "d int", B.distance_band("d")) == [
        "Unknown", "Near (0-5)", "Medium (6-15)", "Medium (6-15)", "Far (>15)"]
    assert values(spark, [(1,), (2,), (5,), (6,), (10,), (11,)], "y int", B.tenure_category("y")) == [
        "New Hire (0-1)", "Early (2-5)", "Early (2-5)", "Mid (6-10)", "Mid (6-10)", "Senior (11+)"]
    assert values(spark, [(2999,), (3000,), (8000,), (8001,), (None,)], "m int", B.compensation_level("m")) == [
        "Low", "Medium", "Medium", "High", "Unknown"]


def test_scale_to_percent(spark):
    got = values(spark, [(1,), (2,), (3,), (4,), (5,), (0,), (44,), (None,)], "s int", B.scale_to_percent("s"))
    expected = ["0.00", "33.33", "66.67", "100.00", "133.33", "-33.33", None, None]
    assert got == [decimal.Decimal(v) if v else None for v in expected]


def test_is_manager_and_attrition_flag(spark):
    roles = values(spark, [("Manager",), ("Research Director",), ("Sales Executive",)], "r string", B.is_manager("r"))
    assert roles == [1, 1, 0]
    flags = values(spark, [("Yes",), (" yes ",), ("YES",), ("No",), (None,), ("Y",)], "a string", B.attrition_flag("a"))
    assert flags == [1, 1, 1, 0, 0, 0]


def test_movement_date_and_years(spark):
    df = spark.createDataFrame([(3, 0), (3, 1)], "y int, l int")
    got = [r[0] for r in df.select(B.movement_date("y", "l")).collect()]
    assert got == [dt.date(2023, 1, 22), None]
    years = values(spark, [(dt.date(2025, 12, 31),)], "d date", B.years_between("d"))
    assert years == [1]


def test_text_matching(spark):
    # Invented spellings of real category names, as they appear in dirty extracts.
    rows = [("Research\u00a0& Development",), ("Research & Development ",), (" SALES ",), ("hr team ",), (None,)]
    got = spark.createDataFrame(rows, "d string").select(fold("d"), canonical("d")).collect()
    assert [tuple(r) for r in got] == [
        ("research & development", "Research & Development"),
        ("research & development", "Research & Development"),
        ("sales", "Sales"),
        ("hr team", "hr team"),
        (None, None),
    ]
    names = values(spark, [("YearsWithCurrManager",), ("Over18",), ("job_role",)], "h string", snake_case("h"))
    assert names == ["years_with_curr_manager", "over18", "job_role"]


def test_exact_percentages(spark):
    df = spark.createDataFrame([(1, 16), (1, 8), (2, 3), (0, 5)], "n long, d long")
    one = [r[0] for r in df.select(pct_half_up("n", "d", 1)).collect()]
    assert one == [6.3, 12.5, 66.7, 0.0]
    two = [r[0] for r in df.select(pct_decimal("n", "d", 2)).collect()]
    assert two == [decimal.Decimal(v) for v in ["6.25", "12.50", "66.67", "0.00"]]


def test_mean_difference_rounds_the_exact_fraction(spark):
    # 467/200 - 0/1 = 2.335 exactly: half away from zero gives 2.34, not the binary 2.33.
    df = spark.createDataFrame([(467, 200, 0, 1), (-467, 200, 0, 1)], "sa long, na long, sb long, nb long")
    got = [r[0] for r in df.select(mean_difference_decimal("sa", "na", "sb", "nb")).collect()]
    assert got == [decimal.Decimal("2.34"), decimal.Decimal("-2.34")]


def test_t_quantiles():
    # Published two-sided 95% critical values of Student's t.
    table = {1: 12.706205, 2: 4.302653, 3: 3.182446, 10: 2.228139, 30: 2.042272, 1000: 1.962339}
    for df, expected in table.items():
        assert abs(t_quantile(0.975, df) - expected) < 1e-5
    assert t_quantile(0.975, 0) is None



