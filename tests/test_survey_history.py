"""The stored satisfaction history: whole waves, repeated appends and the stream share one table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from staffscope.operators.survey_history import SurveyHistory
from staffscope.operators.waves import HISTORY_COLUMNS, follow_up_wave
from staffscope.plans import wave_jobs
from staffscope.sources.tables import read_survey
from staffscope.streaming.survey_stream import ingest

ID = "satisfaction_history_id"


def files_below(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def without_ids(rows):
    return sorted(map(str, rows.drop(ID).collect()))


def test_append_keeps_the_baseline_and_can_be_repeated(spark, small_dir, tmp_path):
    whole = wave_jobs.satisfaction_history(spark, small_dir)
    table = f"{tmp_path}/history"
    history = SurveyHistory(spark, table)
    baseline = history.replace(wave_jobs.baseline_wave(spark, small_dir)).select(*HISTORY_COLUMNS)
    before, files = {tuple(r) for r in baseline.collect()}, files_below(table)
    for _ in range(2):
        stored = wave_jobs.append_survey_wave(spark, small_dir, table)
        assert stored.columns == HISTORY_COLUMNS and without_ids(stored) == without_ids(whole)
        assert {tuple(r) for r in stored.where("survey_type = 'BASELINE'").collect()} == before
        assert sorted(r[0] for r in stored.select(ID).collect()) == list(range(1, whole.count() + 1))
        assert files.items() <= files_below(table).items()
    ranges = [(r["first_id"], r["last_id"]) for r in spark.read.parquet(f"{table}_ids").collect()]
    assert ranges == [(len(before) + 1, whole.count())]


def test_an_append_that_was_cut_off_is_completed(spark, small_dir, tmp_path):
    survey = follow_up_wave(read_survey(spark, small_dir))
    history = SurveyHistory(spark, str(tmp_path / "history"))
    part = history.append(survey.where("response_id % 3 = 0"))
    assert 0 < part < survey.count() and history.append(survey) == survey.count() - part
    assert history.append(survey) == 0 and history.append(survey.limit(0)) == 0
    stored = history.rows()
    assert stored.count() == stored.select("response_id").distinct().count() == stored.agg(F.max(ID)).first()[0] == survey.count()


def test_the_stream_adds_to_the_same_history(spark, small_dir, tmp_path):
    whole = wave_jobs.satisfaction_history(spark, small_dir)
    landing, table, checkpoint = (str(tmp_path / x) for x in ("landing", "history", "checkpoint"))
    SurveyHistory(spark, table).replace(wave_jobs.baseline_wave(spark, small_dir))
    read_survey(spark, small_dir).repartition(3).write.parquet(landing)
    streamed = ingest(spark, landing, table, checkpoint)
    assert streamed.count() == whole.where("survey_type != 'BASELINE'").count()
    assert without_ids(SurveyHistory(spark, table).rows().select(*HISTORY_COLUMNS)) == without_ids(whole)
    # The whole follow-up wave can replace what the stream stored, and the stream goes on after that.
    wave_jobs.satisfaction_history(spark, small_dir, table)
    read_survey(spark, small_dir).limit(40).write.mode("append").parquet(landing)
    ingest(spark, landing, table, checkpoint)
    assert without_ids(spark.read.parquet(table).select(*HISTORY_COLUMNS)) == without_ids(whole)
