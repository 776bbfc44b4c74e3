"""Forecasts, adherence, corrected timesheets and the archive. All hand-written rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from itertools import combinations

import pytest
from helpers import assert_same_rows, duck, rows_of_spark
from test_hand_made import tasks

from tasklane.operators import archive, names, planning, progress, recurrence, timesheets
from tasklane.plans import catalog, jobs
from tasklane.schema import ACTION_SCHEMA, TASK_SCHEMA

D = dt.datetime
CASES = [
    (catalog.run_workload_forecast, planning.WORKLOAD_FORECAST_SQL),
    (catalog.run_recurrence_adherence, recurrence.RECURRENCE_ADHERENCE_SQL),
    (catalog.run_timesheet_corrections, timesheets.TIMESHEET_CORRECTIONS_SQL),
    (catalog.run_archive_tasks_job, archive.ARCHIVED_TASKS_SQL),
    (catalog.run_overlapping_timers, timesheets.OVERLAPPING_TIMERS_SQL),
    (catalog.run_goal_progress, progress.GOAL_PROGRESS_SQL),
    (catalog.run_completion_curve, progress.COMPLETION_CURVE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[run.__name__ for run, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, run, sql):
    base = data_root / folder
    assert assert_same_rows(run(spark, str(base)), duck(base), sql) > 0


def test_forecast_works_down_the_list(spark):
    table = tasks(
        spark,
        {"priority": 9, "estimated_time": " 6.5 ", "logged_hours": 0.5, "due_at": D(2024, 7, 1)},
        {"priority": 8, "estimated_time": "2 hours", "due_at": D(2024, 7, 1)},
        {"priority": 7, "estimated_time": "1.001", "due_at": D(2024, 7, 1)},
        {"priority": 6, "estimated_time": "1", "logged_hours": 5.0},
        {"priority": 5, "estimated_time": "9999", "status": None},
    )
    got = planning.workload_forecast(table).orderBy("rank").select("remaining_milli_hours", "finish_date", "misses_due")
    day = dt.date(2024, 7, 1)
    assert [tuple(r) for r in got.collect()] == [
        (6000, day, False),
        (1000, day, False),
        (1001, day + dt.timedelta(1), True),
        (0, day + dt.timedelta(1), False),
        (9999000, dt.date(2024, 6, 30) + dt.timedelta(1251), False),
    ]


def test_streaks(spark):
    def made(day, done=None):
        status = "Completed" if done else "Not Started"
        return {"request_id": 0, "seq": day, "created_at": D(2024, 6, day), "status": status, "completed_at": done}

    table = tasks(
        spark,
        made(1, D(2024, 6, 3)), made(4, D(2024, 6, 5)), made(7, D(2024, 6, 9, 0, 0, 1)), made(10, D(2024, 6, 11)),
        made(29), made(20),
    )
    templates = tasks(spark, {"interval_days": 2}, {"interval_days": 2**31 - 1})
    got = recurrence.recurrence_adherence(templates, table).orderBy("request_id").collect()
    assert [tuple(r)[3:] for r in got] == [(3, 2, 2, 0), (0, 0, 0, 0)]


def test_late_clicks_correct_a_timesheet(spark):
    def log(*rows):
        full = [(1, k, at, "t0", action, seen or at) for k, (at, action, seen) in enumerate(rows)]
        return spark.createDataFrame(full, ACTION_SCHEMA)

    def corrected(*rows):
        return [tuple(r)[1:] for r in timesheets.timesheet_corrections(tasks(spark, {}), log(*rows)).orderBy("work_date").collect()]

    first, second = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    start, pause = (D(2024, 6, 1, 9), "start", None), (D(2024, 6, 1, 11), "pause", None)
    assert corrected(start, pause) == []
    # Received at midnight is too late for the day; a minute before is not.
    assert corrected(start, (D(2024, 6, 1, 11), "pause", D(2024, 6, 2))) == [(first, 0, 2000)]
    assert corrected(start, (D(2024, 6, 1, 11), "pause", D(2024, 6, 1, 23, 59))) == []
    # A late restart shortens an interval that ended in time.
    assert corrected(start, (D(2024, 6, 1, 10), "start", D(2024, 6, 3)), pause) == [(first, 2000, 1000)]
    # A late complete ends the task before work that was already published; the next day knew of it.
    assert corrected(
        start, pause, (D(2024, 6, 1, 8), "complete", D(2024, 6, 2, 7)), (D(2024, 6, 2, 9), "start", None),
        (D(2024, 6, 2, 10), "pause", None),
    ) == [(first, 2000, 0)]
    # A click received two days late is unknown the next day, too.
    assert corrected(start, (D(2024, 6, 1, 10), "pause", D(2024, 6, 3)), (D(2024, 6, 2, 9), "pause", None)) == [
        (first, 0, 1000), (second, 24000, 0),
    ]


def test_corrections_with_odd_clicks(spark):
    """Made-up clicks: repeated, never received, without a time, and made after a complete."""
    day, late = D(2024, 6, 1), D(2024, 6, 5)
    log = [
        (1, 1, day.replace(hour=9), "t0", "start", day.replace(hour=9)),
        (1, 1, day.replace(hour=9), "t0", "start", day.replace(hour=9)),
        (1, 2, day.replace(hour=10), "t0", "pause", None),
        (1, 3, None, "t1", "complete", day),
        (1, 4, day.replace(hour=9), "t1", "start", day),
        (1, 5, day.replace(hour=11), "t1", "pause", day),
        (1, 6, day.replace(hour=8), "t2", "start", day),
        (1, 7, day.replace(hour=9), "t2", "complete", day),
        (1, 8, D(2024, 6, 2, 9), "t2", "start", D(2024, 6, 2)),
        (1, 9, D(2024, 6, 2, 10), "t2", "pause", D(2024, 6, 2)),
        (1, 10, D(2024, 6, 1, 8, 30), "t2", "complete", late),
        (1, 11, D(2024, 6, 3, 9), None, "start", late),
    ]
    got = timesheets.timesheet_corrections(tasks(spark, {}, {}, {}), spark.createDataFrame(log, ACTION_SCHEMA)).collect()
    # Published: two hours of t1 and one of t2. Final: one hour of t0 and half an hour of t2.
    assert [tuple(r) for r in got] == [(1, day.date(), 3000, 1500)]


def test_both_timesheets_share_one_shuffle_of_the_clicks(spark, data_root):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # as for large tables
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = catalog.run_timesheet_corrections(spark, str(data_root / "sf0.001"))
        plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for key in settings:
            spark.conf.unset(key)
    # The other reads of the log only look for each name's first complete.
    assert sum("FileScan" in line and "received_at" in line and "action#" in line for line in plan) == 2


def test_archive_keeps_every_row_once(spark, scratch_dir):
    def done(month, name="a"):
        return {"task": name, "status": "Completed", "completed_at": D(2024, month, 5)}

    table = tasks(spark, done(1), done(2), done(2), done(6), done(1, "b"), {"task": "a"})
    old, new, newer, store = (str(scratch_dir / x) for x in ("old", "new", "newer", "archive"))
    table.write.parquet(old)
    args = ("2024-06-30 23:00:00", 90)
    moved = jobs.archive_tasks_job(spark, old, store, new, *args)
    assert sorted(r["archive_month"].month for r in moved.collect()) == [1, 2, 2]
    rest = spark.read.schema(TASK_SCHEMA).parquet(new)
    assert sorted(map(str, rows_of_spark(moved.drop("archive_month").unionAll(rest)))) == sorted(map(str, rows_of_spark(table)))
    # Again on the old table, as after a failure, and on the new one.
    assert jobs.archive_tasks_job(spark, old, store, new, *args).count() == 3
    assert jobs.archive_tasks_job(spark, new, store, newer, *args).count() == 3
    assert spark.read.parquet(newer).count() == 3
    with pytest.raises(ValueError):
        jobs.archive_tasks_job(spark, old, store, old, *args)


def _alike(stored, least=0.8):
    """Every two names of an owner compared."""

    def parts(name):
        name = " ".join(unicodedata.normalize("NFC", name.lower()).split())
        return {name[k : k + 3] for k in range(max(1, len(name) - 2))} if name else set()

    found = {}
    for (owner, a), (other, b) in combinations(sorted(stored), 2):
        x, y = parts(a), parts(b)
        if owner == other and x and y and len(x & y) / len(x | y) >= least:
            found[owner, a, b] = len(x & y) / len(x | y)
    return found


def test_similar_names_move_only_parts_that_two_names_have(spark):
    table = tasks(spark, *({"owner_id": owner, "task": name} for owner in (1, None) for name in ("Pay rent", "pay  rent", "Pay rent", "x")))
    found = names.similar_names(table)
    assert "LeftOuter" not in found._jdf.queryExecution().optimizedPlan().toString()
    # Tasks without an owner have no names to agree with.
    assert [tuple(r) for r in found.collect()] == [(1, "Pay rent", "pay  rent", 1.0)]


def test_similar_names_match_every_comparison(spark, data_root):
    rng = random.Random(6)
    base = ["Water the plants in the kitchen", "Pay rent", "Café bill", "ab", "a", "日本語の勉強", "Call the plumber about the sink"]
    made = {(k % 3, "".join(c if rng.random() > 0.04 else rng.choice("xyz ") for c in rng.choice(base))) for k in range(240)}
    made |= {(1, " pay  RENT"), (1, "PAY RENT"), (1, "Cafe\u0301 bill"), (1, ""), (1, " "), (1, "A"), (2, "aaaaaaa"), (2, "aaaaa")}
    table = tasks(spark, *({"owner_id": owner, "task": name} for owner, name in made))
    stored = spark.read.parquet(str(data_root / "sf0.001" / "todo_tasks.parquet"))
    for least in (0.3, 1.0):
        got = {tuple(r)[:3]: r["similarity"] for r in names.similar_names(table, least).collect()}
        assert got == _alike(made, least)
    for rows in (table, stored):
        want = _alike({(r["owner_id"], r["task"]) for r in rows.select("owner_id", "task").distinct().collect()})
        got = names.similar_names(rows).collect()
        assert {tuple(r)[:3]: r["similarity"] for r in got} == want and len(got) == len(want)
        assert got or rows is stored
