"""Jobs on small hand-made tables, with every expected row written out. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from datetime import timedelta

import pytest

from tasklane.operators import backlog, history, insights, intake, lifecycle, recurrence
from tasklane.plans import jobs
from tasklane.schema import ACTION_SCHEMA, PICK_SCHEMA, REQUEST_SCHEMA, TASK_COLUMNS, TASK_SCHEMA
from tasklane.sources import versioned
from tasklane.streaming import clicks as click_streams

D = dt.datetime
DEFAULTS = dict.fromkeys(TASK_COLUMNS) | {
    "owner_id": 1, "category": "home", "created_at": D(2024, 6, 1), "recurring": False, "priority": 1,
    "status": "Not Started", "logged_hours": 0.0, "completed": False,
}


def tasks(spark, *rows):
    full = [DEFAULTS | {"request_id": k, "seq": -1000 - k, "task": f"t{k}"} | r for k, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[c] for c in TASK_COLUMNS) for r in full], TASK_SCHEMA)


def clicks(spark, *rows):
    return spark.createDataFrame([(1, k, at, name, action, at) for k, (at, name, action) in enumerate(rows)], ACTION_SCHEMA)


def test_list_order_and_picks(spark):
    table = tasks(
        spark,
        {"priority": 1},
        {"priority": None},
        {"priority": 5, "due_at": D(2024, 7, 2)},
        {"priority": 5, "due_at": D(2024, 7, 1, 9)},
        {"priority": 5, "due_at": D(2024, 7, 1, 8)},
        {"priority": 5},
        {"priority": 9, "status": "Completed"},
    )
    order = [r["task"] for r in backlog.rank_tasks(table).orderBy("rank").collect()]
    assert order == ["t4", "t3", "t2", "t5", "t0", "t1"]
    picks = spark.createDataFrame([(1, k, D(2024, 7, 1), i) for k, i in enumerate((0, 5, 6, 10**9))], PICK_SCHEMA)
    got = {r["pick_id"]: r["task"] for r in backlog.task_at_rank(table, picks).collect()}
    assert got == {0: "t4", 1: "t1", 2: None, 3: None}


def test_full_ranks_shuffle_their_rows_once(spark):
    plan = backlog.rank_tasks(tasks(spark, {}))._jdf.queryExecution().executedPlan().toString()
    # One exchange of the rows; the other two carry a line per bucket.
    by_bucket = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_bucket_2" in line]
    assert "rangepartitioning(" not in plan and len(by_bucket) <= 3


def test_replay_reads_tasks_once_and_merges_repeats_in_place(spark, scratch_dir):
    stored, log = str(scratch_dir / "tasks"), str(scratch_dir / "clicks")
    tasks(spark, {}).write.parquet(stored)
    clicks(spark, (D(2024, 7, 1, 9), "t0", "start")).write.parquet(log)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # with it, the plan shows no reuse before it has run
    try:
        updates = lifecycle.replay_updates(spark.read.parquet(stored), spark.read.parquet(log))
        plan = updates._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum("FileScan" in line and "started_at" in line for line in plan) == 1
    # Repeats are merged where the clicks lie, not by a shuffle over every column.
    assert not any(re.search(r"Exchange hashpartitioning\([^)]*received_at", line) for line in plan)


def test_replay_of_odd_clicks(spark):
    """Made-up clicks: repeated, without a time or a name, and of an unknown kind."""
    log = [
        (1, 1, D(2024, 7, 1, 9), "t0", "start", D(2024, 7, 1, 9)),
        (1, 1, D(2024, 7, 1, 9), "t0", "start", D(2024, 7, 1, 9)),
        (1, 2, None, "t0", "pause", None),
        (1, 3, D(2024, 7, 1, 10), "t0", "snooze", None),
        (1, 4, D(2024, 7, 1, 11), "t0", "pause", None),
        (1, 4, D(2024, 7, 1, 11), "t0", "pause", None),
        (1, 5, D(2024, 7, 1, 11), None, "complete", None),
        (None, 6, D(2024, 7, 1, 11), "t0", "complete", None),
        # A complete without a time comes before all clicks that have one.
        (1, 7, D(2024, 7, 1, 9), "t1", "start", None),
        (1, 8, None, "t1", "complete", None),
    ]
    replayed = lifecycle.replay_actions(tasks(spark, {}, {}, {}), spark.createDataFrame(log, ACTION_SCHEMA))
    got = [(r["task"], r["status"], r["logged_hours"], r["completed_at"]) for r in replayed.orderBy("task").collect()]
    assert got == [("t0", "Hiatus", 2.0, None), ("t1", "Completed", 0.0, None), ("t2", "Not Started", 0.0, None)]


def test_intervals_of_any_size(spark):
    done = {"status": "Completed", "completed_at": D(2024, 6, 20)}
    table = tasks(spark, done, done, done)
    templates = tasks(spark, *({"recurring": True, "interval_days": n} for n in (2**31 - 1, -(2**31), 5)))
    got = {r["task"]: (r["next_due_at"], r["due_now"]) for r in recurrence.template_schedule(templates, table).collect()}
    assert got == {"t0": (None, False), "t1": (None, True), "t2": (D(2024, 6, 25), True)}
    assert recurrence.respawn_tasks(table, templates).count() == 5
    assert recurrence.recurrence_catch_up(table, templates, "2024-07-01", "2024-07-03").count() == 5


def test_digest_of_a_day_without_rows(spark, scratch_dir):
    root, full, empty = (str(scratch_dir / n) for n in ("digest", "full", "empty"))
    done = [{"status": "Completed", "completed_at": D(2024, 7, day, 12)} for day in (1, 2)]
    tasks(spark, *done).write.parquet(full)
    tasks(spark, {}).write.parquet(empty)
    assert jobs.evening_digest_job(spark, empty, root, "2024-07-01").count() == 0
    assert jobs.evening_digest_job(spark, full, root, "2024-07-01").count() == 2
    assert jobs.evening_digest_job(spark, full, root, "2024-07-02").count() == 1
    assert jobs.evening_digest_job(spark, empty, root, "2024-07-01").count() == 0
    assert spark.read.parquet(root).count() == 1
    with pytest.raises(ValueError):
        jobs.morning_digest_job(spark, full, full, "2024-07-01")


def test_clicks_leave_later_tasks_alone(spark, scratch_dir):
    paths = {n: str(scratch_dir / n) for n in ("tasks", "templates", "requests", "clicks", "out")}
    tasks(spark, {"task": "old"}, {"task": "other"}).write.parquet(paths["tasks"])
    tasks(spark).write.parquet(paths["templates"])
    command = (1, 100, D(2024, 7, 1, 12), "new", "home", None, None, None, False, None, None, None, None)
    spark.createDataFrame([command], REQUEST_SCHEMA).write.parquet(paths["requests"])
    made = [(D(2024, 7, 1, 9), "new", "complete"), (D(2024, 7, 1, 9), "old", "start"), (D(2024, 7, 1, 10, 30), "old", "complete")]
    clicks(spark, *made).write.parquet(paths["clicks"])
    out = jobs.history_rebuild(spark, *paths.values(), "2024-07-01", "2024-07-02")
    assert {(r["task"], r["status"], r["logged_hours"]) for r in out.collect()} == {
        ("old", "Completed", 1.5), ("other", "Not Started", 0.0), ("new", "Not Started", 0.0),
    }


def _step_by_step(commands, clicks, runs):
    """Task rows of one name after every event, one click at a time."""
    events = [(t, 0, 0, "run") for t in runs] + [(t, 1, k, "new") for k, t in commands] + [(t, 2, k, a) for k, (t, a) in clicks]
    rows = []
    for t, _, number, what in sorted(events):
        active = sorted((r for r in rows if r["status"] != "Completed"), key=lambda r: r["seq"])
        second = t.replace(microsecond=0)
        done = [r["done"] for r in rows if r["done"]]
        if what == "new":
            rows.append({"id": number, "seq": -second.timestamp(), "status": "Not Started", "milli": 0, "start": None, "done": None})
        elif what == "run" and rows and not active and (t - max(done)).days >= 1:
            rows += [
                {"id": k, "seq": second.timestamp(), "status": "Not Started", "milli": 0, "start": None, "done": None}
                for k, made in commands if made < t
            ]
        elif what in ("start", "pause", "complete") and active:
            spent = 0
            if what != "start" and active[0]["status"] == "In Progress":
                spent = max(0, ((t - active[0]["start"]) // timedelta(microseconds=1) + 1_800_000) // 3_600_000)
            for r in active:
                r["milli"] += spent
                r["status"] = {"start": "In Progress", "pause": "Hiatus", "complete": "Completed"}[what]
                r["start"] = second if what == "start" else r["start"]
                r["done"] = second if what == "complete" else None
    return sorted(((r["id"], r["status"], r["milli"] / 1000, r["start"], r["done"]) for r in rows), key=str)


def test_history_equals_a_step_by_step_replay(spark):
    rng = random.Random(3)
    runs = [D(2024, 7, day, 7, 45) for day in (1, 2, 3, 4)]

    def moment():
        return D(2024, 7, rng.randrange(1, 5), rng.choice((7, 8, 12)), rng.choice((44, 45, 46)), 0, rng.choice((0, 400_000)))

    names, built, made = {}, [], []
    for name in (f"n{k}" for k in range(40)):
        commands = [(len(built) + k, t) for k, t in enumerate(sorted({moment().replace(second=k) for k in range(rng.randrange(1, 3))}))]
        clicked = [(len(made) + k, (moment(), rng.choice(("start", "start", "pause", "complete")))) for k in range(rng.randrange(12))]
        names[name] = _step_by_step(commands, clicked, runs)
        built += [(1, k, t, name, "home", None, None, None, True, "1", None, None, None) for k, t in commands]
        made += [(1, k, t, name, action, t) for k, (t, action) in clicked]
    requests = spark.createDataFrame(built, REQUEST_SCHEMA)
    commands = intake.build_tasks(requests).join(requests.select("request_id", "requested_at"), "request_id")
    clicked = spark.createDataFrame(made, ACTION_SCHEMA)
    found = {name: [] for name in names}
    for r in history.replay_names(tasks(spark), tasks(spark), commands, clicked, runs).collect():
        found[r["task"]].append((r["request_id"], r["status"], r["logged_hours"], r["started_at"], r["completed_at"]))
    assert {name: sorted(rows, key=str) for name, rows in found.items()} == names


def test_history_moves_clicks_once_and_completed_rows_never(spark):
    table = tasks(spark, {"task": "a"}, {"task": "b", "status": "Completed", "completed_at": D(2024, 6, 2)})
    commands = intake.build_tasks(spark.createDataFrame([], REQUEST_SCHEMA), "requested_at")
    steps = [(D(2024, 7, 1, 9), "a", "start"), (D(2024, 7, 1, 10), "a", "pause"), (D(2024, 7, 1, 11), "b", "start")]
    clicked = clicks(spark, *steps)
    found = history.replay_names(table, tasks(spark), commands, clicked.union(clicked), [D(2024, 7, 1, 7, 45)])
    # One move each for clicks, last completions and all events, and at most two to drop repeated commands.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and 3 <= plan.count("Exchange hashpartitioning") <= 5
    assert {r["task"]: (r["status"], r["logged_hours"]) for r in found.collect()} == {"a": ("Hiatus", 1.0), "b": ("Completed", 0.0)}


def test_unfinished_versions_are_not_read(spark, scratch_dir):
    root = str(scratch_dir / "table")
    versioned.publish(spark, root, tasks(spark, {}))
    (scratch_dir / "table" / "v-000002").mkdir()
    assert versioned.current_version(spark, root) == "v-000001"
    versioned.publish(spark, root, tasks(spark, {}, {}))
    assert versioned.read_current(spark, root).count() == 2


def test_intake_writes_do_not_depend_on_each_other(spark, scratch_dir):
    paths = {n: str(scratch_dir / n) for n in ("no_tasks", "templates", "requests")}
    tasks(spark, {"recurring": True}).write.parquet(paths["templates"])
    spark.createDataFrame([], REQUEST_SCHEMA).write.parquet(paths["requests"])
    with pytest.raises(Exception):
        jobs.intake_job(spark, *paths.values(), str(scratch_dir / "out"))
    assert spark.read.parquet(str(scratch_dir / "out" / "templates")).count() == 1


def test_click_state_survives_an_empty_file_and_refuses_another_snapshot(spark, scratch_dir):
    snapshot, landing, out, chk = (str(scratch_dir / n) for n in ("tasks", "landing", "out", "chk"))
    tasks(spark, {}).write.parquet(snapshot)
    clicks(spark).coalesce(1).write.parquet(landing)

    def run(source, root):
        query = click_streams.start_task_state(spark, source, landing, root, chk)
        query.awaitTermination()
        assert query.exception() is None

    run(snapshot, out)
    clicks(spark, (D(2024, 7, 1, 9), "t0", "start")).write.mode("append").parquet(landing)
    run(snapshot, out)
    assert [r["status"] for r in click_streams.task_state(spark, snapshot, out).collect()] == ["In Progress"]
    with pytest.raises(ValueError):
        run(snapshot, out + "-2")
    tasks(spark, {}, {}).write.mode("overwrite").parquet(snapshot)
    with pytest.raises(ValueError):
        run(snapshot, out)


def test_timesheet_by_category_uses_the_row_whose_timer_counts(spark):
    table = tasks(spark, {"task": "a", "category": "late"}, {"task": "a", "category": "first"}, {"task": "b"})
    log = clicks(
        spark, (D(2024, 7, 1, 9), "a", "start"), (D(2024, 7, 1, 10), "a", "pause"), (D(2024, 7, 2, 9), "b", "start"),
        (D(2024, 7, 2, 9, 30), "b", "complete"),
    )
    got = {tuple(r) for r in lifecycle.timesheet_by_category(table, log).collect()}
    assert got == {(1, "first", dt.date(2024, 7, 1), 1000, 1), (1, "home", dt.date(2024, 7, 2), 500, 1)}


def test_backlog_history_day_by_day(spark):
    table = tasks(
        spark,
        {"created_at": D(2024, 6, 27), "due_at": D(2024, 6, 27), "status": "Completed", "completed_at": D(2024, 6, 29)},
        {"created_at": D(2024, 6, 29, 23)},
        {"created_at": D(2024, 6, 29), "status": "Completed"},
    )
    got = [tuple(r)[2:] for r in insights.backlog_history(table).orderBy("day").collect()]
    assert got == [(1, 0, 1, 0), (0, 0, 1, 1), (1, 1, 1, 0), (0, 0, 1, 0)]
