"""Streams against batch results: whole-table runs, several micro-batches and a restart."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, duck

from tasklane.operators import backlog, intake, lifecycle
from tasklane.plans import catalog
from tasklane.streaming import clicks, common, completions, picks
from tasklane.streaming import intake as stream_intake

WHOLE = [
    ("stream_action_dedup", catalog.run_stream_action_dedup, lifecycle.DEDUPE_ACTIONS_SQL),
    ("stream_owner_activity", catalog.run_stream_owner_activity, clicks.OWNER_ACTIVITY_SQL),
    ("stream_task_state", catalog.run_stream_task_state, lifecycle.REPLAY_ACTIONS_SQL),
    ("stream_intake", catalog.run_stream_intake, intake.BUILD_TASKS_SQL),
    ("stream_pick_resolution", catalog.run_stream_pick_resolution, backlog.TASK_AT_RANK_SQL),
    ("stream_daily_completions", catalog.run_stream_daily_completions, completions.DAILY_COMPLETIONS_SQL),
]


@pytest.mark.parametrize("name,run,sql", WHOLE, ids=[c[0] for c in WHOLE])
def test_whole_table_stream_equals_batch(spark, data_root, name, run, sql):
    base = data_root / "odd"
    assert_same_rows(run(spark, str(base)), duck(base), sql)


def _landing(src: Path, dest: Path, parts: int) -> list[Path]:
    """Cut a table into ``parts`` files in arrival (file) order, oldest first."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        p = dest / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        files.append(p)
    return files


def _stage(files: list[Path], landing: Path, upto: int) -> None:
    for f in files[:upto]:
        target = landing / f.name
        if not target.exists():
            os.link(f, target)


def test_task_state_survives_restart(spark, data_root, scratch_dir):
    base = data_root / "odd"
    parts = scratch_dir / "parts"
    landing = scratch_dir / "landing"
    parts.mkdir()
    landing.mkdir()
    files = _landing(base / "task_actions.parquet", parts, 5)
    snapshot = str(base / "todo_tasks.parquet")
    out, ck = str(scratch_dir / "out"), str(scratch_dir / "ck")
    _stage(files, landing, 2)
    q = clicks.start_task_state(spark, snapshot, str(landing), out, ck, max_files_per_trigger=1)
    common.run_until_done(q)
    _stage(files, landing, 5)
    q = clicks.start_task_state(spark, snapshot, str(landing), out, ck, max_files_per_trigger=1)
    common.run_until_done(q)
    batches = {p.name for p in (scratch_dir / "out" / "pair_state").iterdir() if p.name.startswith("batch_id=")}
    assert len(batches) == 5
    assert_same_rows(clicks.task_state(spark, snapshot, out), duck(base), lifecycle.REPLAY_ACTIONS_SQL)
    with pytest.raises(ValueError):
        clicks.start_task_state(spark, str(data_root / "sf0.001" / "todo_tasks.parquet"), str(landing), out, ck)


def test_task_state_reads_the_snapshot_once_a_batch(spark, data_root, scratch_dir, monkeypatch):
    base, from_files = data_root / "sf0.001", []

    def write(df, root, batch_id):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        from_files.append(sum(leaves.apply(k).nodeName().startswith("LogicalRelation") for k in range(leaves.size())))
        common.write_batch(df, root, batch_id)

    monkeypatch.setattr(clicks, "write_batch", write)
    args = [str(base / f"{name}.parquet") for name in ("todo_tasks", "task_actions")]
    common.run_until_done(clicks.start_task_state(spark, *args, str(scratch_dir / "out"), str(scratch_dir / "ck")))
    # What is kept of the snapshot serves both outputs; the second also reads the first.
    assert from_files == [0, 1]


def test_intake_and_dedup_across_batches_and_restart(spark, data_root, scratch_dir):
    base = data_root / "odd"
    for table, sql, starter, reader in [
        ("task_requests", intake.BUILD_TASKS_SQL, stream_intake.start_intake, stream_intake.intake_tasks),
        ("task_actions", lifecycle.DEDUPE_ACTIONS_SQL, clicks.start_action_dedup, None),
    ]:
        root = scratch_dir / table
        parts, landing = root / "parts", root / "landing"
        parts.mkdir(parents=True)
        landing.mkdir()
        files = _landing(base / f"{table}.parquet", parts, 4)
        out, ck = str(root / "out"), str(root / "ck")
        for upto in (2, 4):
            _stage(files, landing, upto)
            common.run_until_done(starter(spark, str(landing), out, ck, max_files_per_trigger=1))
        result = reader(spark, out) if reader else spark.read.parquet(out).select(*lifecycle.CLICK_COLUMNS)
        assert_same_rows(result, duck(base), sql)


def test_daily_completions_show_closed_windows_with_late_rows(spark, data_root, scratch_dir):
    base = data_root / "odd"
    parts, landing = scratch_dir / "parts", scratch_dir / "landing"
    parts.mkdir()
    landing.mkdir()
    files = _landing(base / "todo_tasks.parquet", parts, 3)
    out, ck = str(scratch_dir / "out"), str(scratch_dir / "ck")
    for upto in (1, 3):
        _stage(files, landing, upto)
        common.run_until_done(
            completions.start_daily_completions(spark, str(landing), out, ck, max_files_per_trigger=1)
        )
    after = completions.daily_completions(spark, out, input_ended=True)
    assert_same_rows(after, duck(base), completions.DAILY_COMPLETIONS_SQL)
    last = duck(base).sql("SELECT max(completed_at) FROM todo_tasks WHERE status = 'Completed'").fetchall()[0][0]
    closed = f"SELECT * FROM ({completions.DAILY_COMPLETIONS_SQL}) WHERE window_end + INTERVAL 2 HOUR <= TIMESTAMP '{last}'"
    assert_same_rows(completions.daily_completions(spark, out), duck(base), closed)


def test_pick_stream_in_batches(spark, data_root, scratch_dir):
    base = data_root / "odd"
    parts, landing = scratch_dir / "parts", scratch_dir / "landing"
    parts.mkdir()
    landing.mkdir()
    files = _landing(base / "list_picks.parquet", parts, 3)
    _stage(files, landing, 3)
    out, ck = str(scratch_dir / "out"), str(scratch_dir / "ck")
    common.run_until_done(
        picks.start_pick_resolution(
            spark, str(base / "todo_tasks.parquet"), str(landing), out, ck, max_files_per_trigger=1
        )
    )
    assert_same_rows(picks.resolved_picks(spark, out), duck(base), backlog.TASK_AT_RANK_SQL)


def test_bounded_dedup_on_an_arrival_ordered_feed(spark, data_root, scratch_dir):
    base = data_root / "odd"
    ordered = scratch_dir / "ordered.parquet"
    pq.write_table(pq.read_table(base / "task_actions.parquet").sort_by("received_at"), ordered)
    parts, landing = scratch_dir / "parts", scratch_dir / "landing"
    parts.mkdir()
    landing.mkdir()
    files = _landing(ordered, parts, 4)
    _stage(files, landing, 4)
    out, ck = str(scratch_dir / "out"), str(scratch_dir / "ck")
    common.run_until_done(
        clicks.start_action_dedup(spark, str(landing), out, ck, max_files_per_trigger=1, delay="2 days")
    )
    result = spark.read.parquet(out).select(*lifecycle.CLICK_COLUMNS)
    assert_same_rows(result, duck(base), lifecycle.DEDUPE_ACTIONS_SQL)
