"""Click replay and single-click updates against reference SQL and hand-made logs."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same_rows, duck

from tasklane.operators import lifecycle
from tasklane.plans import catalog
from tasklane.schema import ACTION_SCHEMA, TASK_SCHEMA

CASES = [
    ("dedupe_actions", catalog.run_dedupe_actions, lifecycle.DEDUPE_ACTIONS_SQL),
    ("start_tasks", catalog.run_start_tasks, lifecycle.START_TASKS_SQL),
    ("pause_tasks", catalog.run_pause_tasks, lifecycle.PAUSE_TASKS_SQL),
    ("complete_tasks", catalog.run_complete_tasks, lifecycle.COMPLETE_TASKS_SQL),
    ("replay_actions", catalog.run_replay_actions, lifecycle.REPLAY_ACTIONS_SQL),
    ("work_sessions", catalog.run_work_sessions, lifecycle.WORK_SESSIONS_SQL),
    ("daily_timesheet", catalog.run_daily_timesheet, lifecycle.DAILY_TIMESHEET_SQL),
    ("unmatched_actions", catalog.run_unmatched_actions, lifecycle.UNMATCHED_ACTIONS_SQL),
    ("validate_actions", catalog.run_validate_actions, lifecycle.VALIDATE_ACTIONS_SQL),
    ("changed_task_rows", catalog.run_changed_task_rows, lifecycle.CHANGED_TASK_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = data_root / folder
    assert_same_rows(run(spark, str(base)), duck(base), sql)


D = dt.datetime(2024, 7, 1)


def _task(rid, name="Laundry", status="Not Started", started=None, hours=0.0, seq=None):
    return (
        1, rid, seq if seq is not None else -(1_700_000_000 + rid), name, D, "home", None, None, None,
        False, None, None, 1, status, started, None, hours, False, None,
    )


def _click(aid, action, hh, mm, ss=0, name="Laundry"):
    t = D.replace(hour=hh, minute=mm, second=ss)
    return (1, aid, t, name, action, t)


def _replay(spark, tasks, clicks, accrue=True):
    t = spark.createDataFrame(tasks, TASK_SCHEMA)
    a = spark.createDataFrame(clicks, ACTION_SCHEMA)
    return {r.request_id: r for r in lifecycle.replay_actions(t, a, accrue).collect()}


def test_two_intervals_add_up(spark):
    out = _replay(
        spark,
        [_task(1)],
        [_click(1, "start", 9, 0), _click(2, "pause", 10, 30), _click(3, "start", 11, 0), _click(4, "pause", 11, 20)],
    )
    assert out[1].status == "Hiatus" and out[1].logged_hours == pytest.approx(1.833)


def test_restart_discards_running_time(spark):
    out = _replay(spark, [_task(1)], [_click(1, "start", 9, 0), _click(2, "start", 10, 0), _click(3, "pause", 10, 30)])
    assert out[1].logged_hours == pytest.approx(0.5)


def test_clicks_after_complete_are_ignored(spark):
    out = _replay(
        spark,
        [_task(1)],
        [_click(1, "start", 9, 0), _click(2, "pause", 10, 0), _click(3, "complete", 12, 0), _click(4, "start", 13, 0)],
    )
    r = out[1]
    assert r.status == "Completed" and r.completed_at == D.replace(hour=12) and r.completed is True
    assert r.logged_hours == pytest.approx(1.0) and r.started_at == D.replace(hour=9)


def test_pause_adds_first_rows_time_to_all_rows_of_the_name(spark):
    tasks = [
        _task(1, status="In Progress", started=D.replace(hour=8), hours=1.0, seq=-1_700_000_010),
        _task(2, status="Not Started", seq=-1_700_000_000),
    ]
    out = _replay(spark, tasks, [_click(1, "pause", 9, 0)])
    assert out[1].status == out[2].status == "Hiatus"
    assert out[1].logged_hours == pytest.approx(2.0) and out[2].logged_hours == pytest.approx(1.0)


def test_nine_seconds_round_to_three_thousandths(spark):
    tasks = [_task(1, status="In Progress", started=D.replace(hour=9))]
    out = _replay(spark, tasks, [_click(1, "pause", 9, 0, 9)])
    assert out[1].logged_hours == pytest.approx(0.003)


def test_complete_without_accrue_keeps_hours(spark):
    tasks = [_task(1, status="In Progress", started=D.replace(hour=9), hours=1.0)]
    clicks = [_click(1, "complete", 11, 0)]
    assert _replay(spark, tasks, clicks)[1].logged_hours == pytest.approx(3.0)
    assert _replay(spark, tasks, clicks, accrue=False)[1].logged_hours == pytest.approx(1.0)


def test_completed_rows_and_unknown_names_are_untouched(spark):
    tasks = [_task(1, status="Completed"), _task(2, name="Other")]
    out = _replay(spark, tasks, [_click(1, "start", 9, 0), _click(2, "pause", 9, 5, name="Nope")])
    assert out[1].status == "Completed" and out[2].status == "Not Started"


def test_replay_equals_single_steps(spark):
    """One click per pair: replay agrees with the single-click updates."""
    tasks = spark.createDataFrame(
        [_task(1, status="In Progress", started=D.replace(hour=7)), _task(2, name="B"), _task(3, name="C")],
        TASK_SCHEMA,
    )
    clicks = spark.createDataFrame(
        [_click(1, "pause", 9, 0), _click(2, "start", 9, 0, name="B"), _click(3, "complete", 9, 0, name="C")],
        ACTION_SCHEMA,
    )
    one = sorted(lifecycle.replay_actions(tasks, clicks).collect())
    step = lifecycle.complete_tasks(
        lifecycle.start_tasks(lifecycle.pause_tasks(tasks, clicks), clicks), clicks
    )
    assert one == sorted(step.collect())
