"""Moving the model's education table to shared rows."""

from __future__ import annotations

import pytest

from staffscope.operators import model as M
from staffscope.plans.model_jobs import migrate_education, publish_model

from helpers import as_multiset, spark_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_views_stay_the_same_and_a_second_migration_changes_nothing(spark, request, tmp_path, folder):
    tables = publish_model(spark, request.getfixturevalue(folder), f"{tmp_path}/model")
    before = M.analytic_views(tables)
    migrated = migrate_education(tables, f"{tmp_path}/model")
    for name in ("employee_analytics", "compensation_analysis"):
        columns = before[name].columns
        assert as_multiset(spark_rows(spark.table(name)), columns) == as_multiset(spark_rows(before[name]), columns)
    shared, old = migrated["d_education"].collect(), tables["d_education"].collect()
    assert sorted(r["education_id"] for r in shared) == list(range(1, len(shared) + 1))
    assert {(r["education_level"], r["education_field"]) for r in shared} == {(r["education_level"], r["education_field"]) for r in old}
    assert migrated["f_employee_movement"].where("education_id is null").count() == 0
    assert migrated["f_employee_movement"].count() == tables["f_employee_movement"].count()
    assert migrate_education(migrated, f"{tmp_path}/model") is migrated
