"""Jobs that write tables: round trips, partition overwrite, quarantine and versions."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck

from tasklane.operators import intake, lifecycle, recurrence, reports
from tasklane.plans import catalog, jobs
from tasklane.sources import tables as tb
from tasklane.sources import versioned


def _path(root, name):
    return tb.table_path(str(root), name)


def test_save_table_round_trip(spark, data_root, scratch_dir):
    src = _path(data_root / "odd", tb.TASKS)
    out = jobs.save_table_job(spark, src, str(scratch_dir / "saved"))
    assert_same_rows(out, duck(data_root / "odd"), "SELECT * FROM todo_tasks")
    with pytest.raises(Exception):
        jobs.save_table_job(spark, src, str(scratch_dir / "saved"))


def test_save_refuses_input_location(spark, scratch_dir):
    from tasklane.schema import TASK_SCHEMA

    p = str(scratch_dir / "t")
    spark.createDataFrame([], TASK_SCHEMA).write.parquet(p)
    with pytest.raises(ValueError):
        jobs.write_table(spark.read.parquet(p), p, p)


def test_missing_templates_are_empty_and_missing_tasks_fail(spark, scratch_dir):
    assert tb.load_templates(spark, str(scratch_dir / "nope")).count() == 0
    assert len(tb.load_templates(spark, str(scratch_dir / "nope")).columns) == 19
    with pytest.raises(Exception):
        tb.load_tasks(spark, str(scratch_dir / "nope"))


def test_intake_job_writes_three_tables(spark, data_root, scratch_dir):
    base = data_root / "odd"
    out = jobs.intake_job(
        spark, _path(base, tb.TASKS), _path(base, tb.TEMPLATES), _path(base, tb.REQUESTS), str(scratch_dir)
    )
    con = duck(base)
    assert_same_rows(out, con, intake.APPEND_TASKS_SQL)
    assert_same_rows(spark.read.parquet(str(scratch_dir / "templates")), con, intake.REGISTER_TEMPLATES_SQL)
    rejected = spark.read.parquet(str(scratch_dir / "rejected_requests"))
    n_rej = con.execute(intake.CHECKED_REQUESTS_SQL + "SELECT count(*) FROM checked WHERE reject_reason IS NOT NULL").fetchall()[0][0]
    assert rejected.count() == n_rej


def test_apply_actions_job_equals_replay(spark, data_root, scratch_dir):
    base = data_root / "odd"
    out = jobs.apply_actions_job(spark, _path(base, tb.TASKS), _path(base, tb.ACTIONS), str(scratch_dir))
    con = duck(base)
    assert_same_rows(out, con, lifecycle.REPLAY_ACTIONS_SQL)
    unmatched = spark.read.parquet(str(scratch_dir / "unmatched_actions"))
    assert_same_rows(unmatched, con, lifecycle.UNMATCHED_ACTIONS_SQL)


def test_digest_rerun_replaces_only_its_day(spark, data_root, scratch_dir):
    base = data_root / "sf0.001"
    root = str(scratch_dir / "digest")
    n_first = jobs.morning_digest_job(spark, _path(base, tb.TASKS), root, "2024-07-01").count()
    jobs.morning_digest_job(spark, _path(base, tb.TASKS), root, "2024-07-02")
    again = jobs.morning_digest_job(spark, _path(base, tb.TASKS), root, "2024-07-01")
    assert again.count() == n_first
    assert spark.read.parquet(root).count() == 2 * n_first
    assert_same_rows(again.drop("digest_date"), duck(base), reports.MORNING_DIGEST_SQL)


def test_daily_recurrence_job_rerun_adds_nothing(spark, data_root, scratch_dir):
    base = data_root / "odd"
    first = jobs.daily_recurrence_job(
        spark, _path(base, tb.TASKS), _path(base, tb.TEMPLATES), str(scratch_dir / "a"), "2024-07-01"
    )
    assert_same_rows(first, duck(base), recurrence.DAILY_RECURRENCE_SQL)
    second = jobs.daily_recurrence_job(
        spark, str(scratch_dir / "a"), _path(base, tb.TEMPLATES), str(scratch_dir / "b"), "2024-07-01"
    )
    assert second.count() == first.count()


def test_upsert_publishes_a_new_version(spark, data_root, scratch_dir):
    base = data_root / "odd"
    root = str(scratch_dir / "state")
    versioned.publish(spark, root, catalog._tasks(spark, str(base)))
    assert versioned.current_version(spark, root) == "v-000001"
    out = jobs.upsert_task_state(spark, root, _path(base, tb.ACTIONS))
    assert versioned.current_version(spark, root) == "v-000002"
    assert_same_rows(out, duck(base), lifecycle.REPLAY_ACTIONS_SQL)


def test_snapshot_check_splits_rows(spark, data_root, scratch_dir):
    base = data_root / "odd"
    bad = jobs.snapshot_check_job(spark, _path(base, tb.TASKS), str(scratch_dir))
    clean = spark.read.parquet(str(scratch_dir / "validated"))
    quarantined = spark.read.parquet(str(scratch_dir / "quarantine"))
    assert clean.count() + quarantined.count() == catalog._tasks(spark, str(base)).count()
    assert bad.count() >= quarantined.count()


def test_history_rebuild_interleaves_commands_clicks_and_runs(spark, scratch_dir):
    import datetime as dt

    from tasklane.schema import ACTION_SCHEMA, REQUEST_SCHEMA, TASK_SCHEMA

    d = dt.datetime
    paths = {name: str(scratch_dir / f"{name}.parquet") for name in ["tasks", "templates", "requests", "actions"]}
    spark.createDataFrame([], TASK_SCHEMA).write.parquet(paths["tasks"])
    spark.createDataFrame(
        [(1, 100, d(2024, 7, 1, 9, 0), "Water", "home", None, None, None, True, "1", None, None, None)],
        REQUEST_SCHEMA,
    ).write.parquet(paths["requests"])
    spark.createDataFrame(
        [(1, 7, d(2024, 7, 1, 10, 0), "Water", "complete", d(2024, 7, 1, 10, 0))], ACTION_SCHEMA
    ).write.parquet(paths["actions"])
    out = jobs.history_rebuild(
        spark,
        paths["tasks"],
        str(scratch_dir / "no_templates"),
        paths["requests"],
        paths["actions"],
        str(scratch_dir / "out"),
        "2024-07-01",
        "2024-07-03",
    )
    rows = sorted(out.collect(), key=lambda r: r.created_at)
    assert [(r.status, r.created_at) for r in rows] == [
        ("Completed", d(2024, 7, 1, 9, 0)),
        ("Not Started", d(2024, 7, 3, 7, 45)),
    ]
    assert rows[0].completed_at == d(2024, 7, 1, 10, 0)
