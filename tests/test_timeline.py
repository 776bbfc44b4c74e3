"""Tasks recovered from messages, and positions in lists that change over time. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import assert_same_rows, duck

from tasklane.operators import recovery, sequence, timeline
from tasklane.plans import catalog, jobs
from tasklane.schema import ACTION_SCHEMA, MESSAGE_SCHEMA, PICK_SCHEMA, REQUEST_SCHEMA, TASK_SCHEMA

START = dt.datetime(2024, 7, 1)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_recovered_tasks(spark, data_root, folder):
    base = data_root / folder
    assert assert_same_rows(catalog.run_recover_tasks_job(spark, str(base)), duck(base), recovery.RECOVERED_TASKS_SQL)


def test_recovery_reads_cards_and_lists(spark, scratch_dir):
    card = {"title": "Tea", "fields": [{"name": "Pending", "value": "Due: 2024-07-09 x\nPriority: 3\nPriority: 4\n[LINK](a(b))"}]}
    lists = {
        "title": "To Do List",
        "fields": [
            {"name": " 12. 3. Tea", "value": "Priority: None\nStatus: None\nDue: 2024-02-30"},
            {"name": "1. Tea", "value": "Status: Old\nPriority: 1"},
            {"name": "2. ", "value": "Priority: 1"},
            {"name": "Rice", "value": "No Priority: 1"},
            {"name": "Rice", "value": None},
        ],
    }
    rows = [(1, 5, START, None, [card, lists]), (2, 5, START - dt.timedelta(1), "x", [lists]), (3, 5, START, None, None)]
    path = str(scratch_dir / "messages")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(path)
    tasks = jobs.recover_tasks_job(spark, path, str(scratch_dir / "out"))
    got = {r["task"]: tuple(r)[2:7] for r in tasks.collect()}
    assert got == {"Tea": ("Pending", 3, dt.date(2024, 7, 9), "a(b)", 1), "3. Tea": (None, None, None, None, 1)}
    unread = spark.read.parquet(str(scratch_dir / "out" / "quarantine"))
    assert sorted(r["problem"] for r in unread.collect()) == ["no_name"] * 2 + ["no_priority"] * 4


def test_positions_at_any_time_match_brute_force(spark):
    rng = random.Random(4)
    rows, picks = [], []
    for k in range(700):
        born = START + dt.timedelta(hours=rng.randrange(400))
        gone = born + dt.timedelta(hours=rng.randrange(1, 300)) if rng.random() < 0.7 else None
        due = rng.choice([None, START, START + dt.timedelta(3)])
        rows.append((rng.choice([1, 1, 1, 2]), k, -k, f"t{k}", rng.choice([None, 1, 1, 5]), due, born, gone))
    for k in range(400):
        idx = rng.choice([rng.randrange(10), rng.randrange(400), -1])
        picks.append((rng.randrange(1, 4), k, START + dt.timedelta(hours=rng.randrange(-5, 500)), idx))
    schema = "owner_id long, request_id long, seq long, task string, priority int, due_at timestamp_ntz, alive_from timestamp_ntz, alive_until timestamp_ntz"
    found = timeline.tasks_at_times(spark, spark.createDataFrame(rows, schema), spark.createDataFrame(picks, PICK_SCHEMA))
    got = {r["pick_id"]: r["task"] for r in found.collect()}
    last = dt.datetime.max
    ordered = sorted(rows, key=lambda r: (r[4] is None, -(r[4] or 0), r[5] or last, r[2]))
    for owner, pick, at, idx in picks:
        alive = [r[3] for r in ordered if r[0] == owner and r[6] <= at and (r[7] is None or at < r[7])]
        assert got[pick] == (alive[idx] if 0 <= idx < len(alive) else None)
    assert len(got) == len(picks)


def test_short_lists_skip_the_steps_of_long_ones(spark, monkeypatch):
    owners = []

    def number_within(df, *args, **kwargs):
        owners.append({r["owner_id"] for r in df.select("owner_id").distinct().collect()})
        return sequence.number_within(df, *args, **kwargs)

    monkeypatch.setattr(timeline, "number_within", number_within)
    rows = [(1 if k < 300 else 2, k, -k, f"t{k}", 1, None, START, None) for k in range(303)]
    schema = "owner_id long, request_id long, seq long, task string, priority int, due_at timestamp_ntz, alive_from timestamp_ntz, alive_until timestamp_ntz"
    picks = [(1, 1, START, 299), (2, 2, START, 1), (2, 3, START, 3)]
    found = timeline.tasks_at_times(spark, spark.createDataFrame(rows, schema), spark.createDataFrame(picks, PICK_SCHEMA))
    assert {r["pick_id"]: r["task"] for r in found.collect()} == {1: "t0", 2: "t301", 3: None}
    assert owners == [{1, 2}, {1}, {1, 2}, {1, 2}]


def test_picks_see_what_happened_before_them(spark, scratch_dir):
    def at(hour, micros=0):
        return START.replace(hour=hour, microsecond=micros)

    tables = {
        "tasks": ([], TASK_SCHEMA),
        "templates": ([], TASK_SCHEMA),
        "requests": (
            [(1, n, at(9, n), name, "home", None, None, None, None, None, None, p, None) for n, name, p in [(100, "Tea", 1), (200, "Rice", 5)]],
            REQUEST_SCHEMA,
        ),
        "actions": ([(1, 7, at(12, 500), "Rice", "complete", at(12))], ACTION_SCHEMA),
        "picks": ([(1, k, t, 0) for k, t in enumerate([at(8), at(9, 150), at(10), at(12, 499), at(12, 500)])], PICK_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(scratch_dir / name))
    paths = [str(scratch_dir / name) for name in tables]
    found = jobs.picks_at_click_time(spark, *paths, str(scratch_dir / "out"), "2024-07-01", "2024-07-02")
    assert [r["task"] for r in found.orderBy("pick_id").collect()] == [None, "Tea", "Rice", "Rice", "Tea"]
