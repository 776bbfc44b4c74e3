"""Recurrence and rendered reports against reference SQL, plus hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same_rows, duck

from tasklane.operators import recurrence, reports
from tasklane.plans import catalog
from tasklane.schema import MESSAGE_SCHEMA, TASK_SCHEMA

CASES = [
    ("idle_templates", catalog.run_idle_templates, recurrence.IDLE_TEMPLATES_SQL),
    ("due_templates", catalog.run_due_templates, recurrence.DUE_TEMPLATES_SQL),
    ("respawn_tasks", catalog.run_respawn_tasks, recurrence.RESPAWN_TASKS_SQL),
    ("template_schedule", catalog.run_template_schedule, recurrence.TEMPLATE_SCHEDULE_SQL),
    ("template_anomalies", catalog.run_template_anomalies, recurrence.TEMPLATE_ANOMALIES_SQL),
    ("recurrence_catch_up", catalog.run_recurrence_catch_up, recurrence.RECURRENCE_CATCH_UP_SQL),
    ("stale_template_report", catalog.run_stale_template_report, recurrence.STALE_TEMPLATES_SQL),
    ("summary_lines", catalog.run_summary_lines, reports.SUMMARY_LINES_SQL),
    ("morning_digest", catalog.run_morning_digest, reports.MORNING_DIGEST_SQL),
    ("evening_digest", catalog.run_evening_digest, reports.EVENING_DIGEST_SQL),
    ("evening_digest_backfill", catalog.run_evening_digest_backfill, reports.EVENING_DIGEST_BACKFILL_SQL),
    ("detail_cards", catalog.run_detail_cards, reports.DETAIL_CARDS_SQL),
    ("pick_details", catalog.run_pick_details, reports.PICK_DETAILS_SQL),
    ("completion_receipts", catalog.run_completion_receipts, reports.COMPLETION_RECEIPTS_SQL),
    ("extract_task_names", catalog.run_extract_task_names, reports.EXTRACT_TASK_NAMES_SQL),
    ("resolve_message_tasks", catalog.run_resolve_message_tasks, reports.RESOLVE_MESSAGE_TASKS_SQL),
    ("overdue_digest", catalog.run_overdue_digest, reports.OVERDUE_DIGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = data_root / folder
    assert_same_rows(run(spark, str(base)), duck(base), sql)


T0 = dt.datetime(2024, 7, 8, 7, 45)


def _row(rid, name, status="Not Started", completed_at=None, interval=None, seq=None):
    return (
        1, rid, seq if seq is not None else -(1_700_000_000 + rid), name, dt.datetime(2024, 1, 1), "c",
        None, None, None, interval is not None, interval, None, 1, status, None, None, 0.0,
        False, completed_at,
    )


def test_due_exactly_interval_later_and_second_respawn_adds_nothing(spark):
    tasks = spark.createDataFrame(
        [
            _row(1, "weekly", "Completed", T0 - dt.timedelta(days=7)),
            _row(2, "almost", "Completed", T0 - dt.timedelta(days=7) + dt.timedelta(seconds=1)),
            _row(3, "blocked", "Blocked"),
        ],
        TASK_SCHEMA,
    )
    templates = spark.createDataFrame(
        [_row(11, "weekly", interval=7), _row(12, "almost", interval=7), _row(13, "never", interval=7),
         _row(14, "never", interval=3), _row(15, "blocked", interval=1)],
        TASK_SCHEMA,
    )
    due = {r.request_id for r in recurrence.due_templates(templates, tasks, T0).collect()}
    assert due == {11, 13, 14}
    once = recurrence.respawn_tasks(tasks, templates, T0)
    assert once.count() == 6
    twice = recurrence.respawn_tasks(once, templates, T0)
    assert twice.count() == 6
    new = once.where("seq > 0").collect()
    assert {r.created_at for r in new} == {T0}
    assert all(r.status == "Not Started" and r.logged_hours == 0.0 for r in new)


def test_catch_up_respawns_each_name_once(spark):
    tasks = spark.createDataFrame(
        [_row(1, "daily", "Completed", dt.datetime(2024, 7, 2, 9, 0))], TASK_SCHEMA
    )
    templates = spark.createDataFrame([_row(11, "daily", interval=1)], TASK_SCHEMA)
    out = recurrence.recurrence_catch_up(tasks, templates, "2024-07-01", "2024-07-10")
    new = out.where("seq > 0").collect()
    assert [r.created_at for r in new] == [dt.datetime(2024, 7, 4, 7, 45)]


def test_extract_task_names_rules(spark):
    # Messages below are made up for the test.
    emb = lambda title, names: [(title, [(n, "v") for n in names])]
    rows = [
        (1, 1, None, None, emb("Laundry", [])),
        (2, 1, None, None, emb("Task", [" 12. Laundry"])),
        (3, 1, None, None, emb("To Do List", ["1. 2. x"])),
        (4, 1, None, "x" * 250 + "\nsecond", None),
        (5, 1, None, "\nafter a blank line", []),
        (6, 1, None, "", None),
        (7, 1, None, "first second", emb("", [])),
        (8, 1, None, None, emb("Task", ["٣٤. Arabic digits"])),
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    out = {r.message_id: r.task_name for r in reports.extract_task_names(df).collect()}
    assert out[1] == "Laundry" and out[2] == "Laundry" and out[3] == "2. x"
    assert out[4] == "x" * 200 and out[5] == "" and out[6] is None
    assert out[7] == "first" and out[8] == "Arabic digits"


def test_summary_renders_missing_values(spark):
    rows = [_row(i, f"t{i}") for i in range(4)]
    links = [None, "", "None", "nan"]
    rows = [r[:8] + (links[i],) + r[9:] for i, r in enumerate(rows)]
    out = reports.summary_lines(spark.createDataFrame(rows, TASK_SCHEMA)).collect()
    assert all(r.body == "Priority: 1\nStatus: Not Started\nDue: No due date\nNo link\n" for r in out)


def test_stale_templates_report_long_idle_names(spark):
    as_of = dt.datetime(2024, 6, 30, 23, 0)
    old = dt.datetime(2024, 5, 1)
    tasks = spark.createDataFrame(
        [
            _row(1, "weekly", "Completed", as_of - dt.timedelta(days=9)),
            _row(2, "busy", "In Progress"),
        ],
        TASK_SCHEMA,
    )
    templates = [_row(11, "never", interval=1), _row(12, "weekly", interval=7), _row(13, "busy", interval=1)]
    templates = [r[:4] + (old,) + r[5:] for r in templates]
    out = {
        r.request_id: r
        for r in recurrence.stale_templates(spark.createDataFrame(templates, TASK_SCHEMA), tasks, as_of).collect()
    }
    # "never" has waited since its creation; "weekly" became due only 2 days ago; "busy" is active.
    assert set(out) == {11}
    assert out[11].days_waiting == (as_of.date() - old.date()).days
