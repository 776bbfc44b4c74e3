"""Properties: replay against a sequential fold written in plain Python, and plan checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import rows_of_spark

from tasklane.operators import backlog, lifecycle, recurrence, reports
from tasklane.plans import catalog
from tasklane.schema import ACTION_SCHEMA, TASK_COLUMNS, TASK_SCHEMA

T0 = dt.datetime(2024, 7, 1, 8, 0, 0)
STATUSES = ["Not Started", "In Progress", "Hiatus", "Blocked", "Completed", None]


def _generate(seed: int, owners: int = 40):
    """Made-up tasks and clicks with ties, repeats, unknown names and late clicks."""
    rnd = random.Random(seed)
    tasks, clicks = [], []
    rid = 1
    aid = 1
    for owner in range(owners):
        names = [f"n{i}" for i in range(rnd.randint(1, 4))]
        for name in names:
            for _ in range(rnd.randint(1, 3)):
                status = rnd.choice(STATUSES)
                started = T0 - dt.timedelta(seconds=rnd.randint(1, 90000)) if rnd.random() < 0.7 else None
                seq = rnd.choice([-1, 1]) * (1_700_000_000 + rnd.randint(0, 5))
                hours = rnd.choice([0.0, 1.25, 0.333, None])
                tasks.append(
                    (owner, rid, seq, name, T0, "c", None, None, None, False, None, None, 1,
                     status, started, None, hours, False, None)
                )
                rid += 1
        for _ in range(rnd.randint(0, 12)):
            name = rnd.choice(names + ["ghost"])
            ts = T0 + dt.timedelta(seconds=rnd.randint(0, 20000), microseconds=rnd.randint(0, 999999))
            if clicks and rnd.random() < 0.15:
                ts = clicks[-1][2]  # a tie in ts
            row = (owner, aid, ts, name, rnd.choice(["start", "pause", "complete"]), ts)
            clicks.append(row)
            if rnd.random() < 0.1:
                clicks.append(row)  # a repeated delivery
            aid += 1
    return tasks, clicks


def _milli(a: dt.datetime, b: dt.datetime) -> int:
    micros = (b - a) // dt.timedelta(microseconds=1)
    return max(0, (micros + 1_800_000) // 3_600_000)


def _cut(t: dt.datetime) -> dt.datetime:
    return t.replace(microsecond=0)


def _fold(tasks, clicks, accrue=True):
    """Apply clicks one at a time, in (ts, action_id) order, like a sequence of button presses."""
    rows = {r[1]: list(r) for r in tasks}
    seen = set()
    ordered = []
    for c in sorted(clicks, key=lambda c: (c[2], c[1])):
        if c[1] not in seen:
            seen.add(c[1])
            ordered.append(c)
    col = {c: i for i, c in enumerate(TASK_COLUMNS)}
    for owner, _aid, ts, name, action, _recv in ordered:
        active = [r for r in rows.values() if r[0] == owner and r[3] == name and r[col["status"]] != "Completed"]
        if not active:
            continue
        first = min(active, key=lambda r: (r[2], -r[1] if r[2] < 0 else r[1]))
        running = first[col["status"]] == "In Progress" and first[col["started_at"]] is not None
        if action == "start":
            for r in active:
                r[col["status"]] = "In Progress"
                r[col["started_at"]] = _cut(ts)
            continue
        add = _milli(first[col["started_at"]], ts) if running and (action == "pause" or accrue) else None
        for r in active:
            if add is not None and r[col["logged_hours"]] is not None:
                r[col["logged_hours"]] = (round(r[col["logged_hours"]] * 1000) + add) / 1000
            if action == "pause":
                r[col["status"]] = "Hiatus"
            else:
                r[col["status"]] = "Completed"
                r[col["completed"]] = True
                r[col["completed_at"]] = _cut(ts)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_sequential_fold(spark, seed):
    tasks, clicks = _generate(seed)
    got = lifecycle.replay_actions(
        spark.createDataFrame(tasks, TASK_SCHEMA), spark.createDataFrame(clicks, ACTION_SCHEMA)
    )
    want = _fold(tasks, clicks)
    out = {r.request_id: r for r in got.collect()}
    assert len(out) == len(tasks)
    for rid, row in want.items():
        g = out[rid]
        for i, c in enumerate(TASK_COLUMNS):
            w = row[i]
            if c == "logged_hours" and w is not None:
                assert g[c] == pytest.approx(w, abs=1e-9), (rid, c)
            else:
                assert g[c] == w, (rid, c, g[c], w)


def test_owners_do_not_affect_each_other(spark):
    tasks, clicks = _generate(7)
    t_all = spark.createDataFrame(tasks, TASK_SCHEMA)
    c_all = spark.createDataFrame(clicks, ACTION_SCHEMA)
    whole = {r.request_id: r for r in lifecycle.replay_actions(t_all, c_all).collect()}
    one = lifecycle.replay_actions(t_all.where("owner_id = 3"), c_all.where("owner_id = 3")).collect()
    assert one and all(whole[r.request_id] == r for r in one)


def test_completed_rows_never_change(spark):
    tasks, clicks = _generate(11)
    t = spark.createDataFrame(tasks, TASK_SCHEMA)
    out = {r.request_id: r for r in lifecycle.replay_actions(t, spark.createDataFrame(clicks, ACTION_SCHEMA)).collect()}
    for r in t.where("status = 'Completed'").collect():
        assert out[r.request_id] == r


PLAN_QUERIES = [
    "top_tasks", "rank_tasks", "morning_digest", "evening_digest", "task_at_rank", "replay_actions",
    "work_sessions", "validate_requests", "build_tasks", "due_templates", "respawn_tasks",
    "completion_receipts", "owner_backlog_stats", "extract_task_names", "recurrence_catch_up",
]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_stay_in_the_jvm_and_partitioned(spark, data_root, name):
    df = getattr(catalog, f"run_{name}")(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("run", [catalog.run_top_tasks, catalog.run_morning_digest, catalog.run_replay_actions])
def test_results_ignore_time_zone_and_partition_count(spark, data_root, run):
    base = str(data_root / "odd")
    first = sorted(rows_of_spark(run(spark, base)))
    conf = spark.conf
    tz, parts = conf.get("spark.sql.session.timeZone"), conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(rows_of_spark(run(spark, base))) == first
    finally:
        conf.set("spark.sql.session.timeZone", tz)
        conf.set("spark.sql.shuffle.partitions", parts)


def test_second_respawn_adds_nothing(spark, data_root):
    base = str(data_root / "odd")
    tasks, templates = catalog._tasks(spark, base), catalog._templates(spark, base)
    once = recurrence.respawn_tasks(tasks, templates)
    assert recurrence.respawn_tasks(once, templates).count() == once.count()


def test_receipt_pick_ends(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, i, -i, "Laundry", t, "c", None, None, None, False, None, None, 1, "Completed", None, None, 0.0, True, at)
        for i, at in [(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 8))]
    ]
    tasks = spark.createDataFrame(rows, TASK_SCHEMA)
    clicks = spark.createDataFrame([(1, 1, t, "Laundry", "complete", t)], ACTION_SCHEMA)
    assert reports.completion_receipts(tasks, clicks).first().request_id == 2
    assert reports.completion_receipts(tasks, clicks, pick="oldest").first().request_id == 1
    assert backlog.completion_history(tasks, clicks).where("position = 1").first().request_id == 2
