"""Rules that hold whatever the session: text groups, time zones, late files, unread lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from staffscope.functions.tdist import MANY, t_quantile
from staffscope.functions.times import clock_micros
from staffscope.operators.rates import by_text
from staffscope.plans import quality_jobs as Q
from staffscope.sources.tables import read_extract_lines, read_survey
from staffscope.streaming.survey_stream import ingest


def test_matching_texts_are_one_group(spark):
    rows = spark.createDataFrame([("Legal",), ("LEGAL",), ("legal ",), (None,)], "team string")
    assert {tuple(r) for r in by_text(rows, [], "team", F.count(F.lit(1)).alias("n")).collect()} == {("LEGAL", 3), (None, 1)}


def test_clock_time_ignores_the_session_zone(spark):
    times = spark.sql("select timestamp_ntz '2025-10-26 02:45:00.5' a, timestamp_ntz '2025-10-26 03:10:00' b")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert times.select(clock_micros(F.col("b")) - clock_micros(F.col("a"))).first()[0] == 1_499_500_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_files_that_land_out_of_order_lose_nothing(spark, small_dir, tmp_path):
    survey = read_survey(spark, small_dir)
    days = survey.select(F.percentile_approx(F.to_date("received_at").cast("timestamp").cast("long"), [0.3, 0.6]).alias("d")).first()["d"]
    cuts = [dt.date(1970, 1, 1) + dt.timedelta(seconds=d) for d in days]
    part = F.when(F.to_date("received_at") > F.lit(cuts[1]), 0).when(F.to_date("received_at") > F.lit(cuts[0]), 1).otherwise(2)
    landing, history, checkpoint = (str(tmp_path / x) for x in ("landing", "history", "checkpoint"))
    for number in range(3):
        survey.where(part == number).coalesce(1).write.parquet(f"{landing}/{number}")
        result = ingest(spark, f"{landing}/*", history, checkpoint)
    assert result.count() == result.select("response_id").distinct().count() == survey.select("response_id").distinct().count()


def test_inferred_load_keeps_the_text_of_unread_lines(spark, odd_dir):
    lines = read_extract_lines(spark, odd_dir)
    blank = F.regexp_replace("line", r"^\ufeff|\s+", "") == ""
    files = lines.select("file_name").distinct().count()
    loaded = Q.load_extract_csv_inferred(spark, odd_dir)
    assert loaded.count() == lines.where(~blank).count() - files
    assert loaded.where("unread_line is not null").count() > 0


def test_t_quantile_methods_agree(spark):
    for p in (0.9, 0.975, 0.995):
        assert abs(t_quantile(p, MANY - 1) - t_quantile(p, MANY)) < 1e-5
    assert abs(t_quantile(0.975, 10**10) - 1.959963984540054) < 1e-9


def test_roster_conflicts_and_roster_cover_all_employees(spark, small_dir):
    from staffscope.plans.model_jobs import roster

    everyone = spark.read.parquet(f"{small_dir}/hr_extract.parquet").select("employee_number").distinct().count()
    assert Q.roster_conflicts(spark, small_dir).count() + roster(spark, small_dir).count() == everyone


def test_arrival_lag_ends_with_all_submissions(spark, small_dir):
    last = Q.survey_arrival_lag(spark, small_dir).orderBy(F.desc("delay_days")).first()
    assert last["share_within"] == 1.0
