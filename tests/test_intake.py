"""Intake operators against reference SQL, plus hand-made commands."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same_rows, duck

from tasklane.operators import intake
from tasklane.plans import catalog
from tasklane.schema import REQUEST_SCHEMA

CASES = [
    ("dedupe_requests", catalog.run_dedupe_requests, intake.DEDUPE_REQUESTS_SQL),
    ("resolve_due_dates", catalog.run_resolve_due_dates, intake.RESOLVE_DUE_DATES_SQL),
    ("validate_requests", catalog.run_validate_requests, intake.VALIDATE_REQUESTS_SQL),
    ("build_tasks", catalog.run_build_tasks, intake.BUILD_TASKS_SQL),
    ("append_tasks", catalog.run_append_tasks, intake.APPEND_TASKS_SQL),
    ("register_templates", catalog.run_register_templates, intake.REGISTER_TEMPLATES_SQL),
    ("reject_summary", catalog.run_reject_summary, intake.REJECT_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = data_root / folder
    assert_same_rows(run(spark, str(base)), duck(base), sql)


def _request(rid, due_text=None, recurring=None, interval_text=None, at=dt.datetime(2024, 2, 28, 9, 30, 15, 500000)):
    return (7, rid, at, f"task {rid}", "home", None, None, None, recurring, interval_text, due_text, None, None)


def test_due_aliases_and_dates(spark):
    rows = [
        _request(1, "td"),
        _request(2, " TMW "),
        _request(3, "Week"),
        _request(4, "20240315"),
        _request(5, None),
        _request(6, "20240230"),
        _request(7, "2024/07/20"),
        _request(8, "   "),
        _request(9, "2024-03-01"),
    ]
    out = {r.request_id: r for r in intake.resolve_due_dates(spark.createDataFrame(rows, REQUEST_SCHEMA)).collect()}
    assert out[1].due_at == dt.datetime(2024, 2, 28)
    assert out[2].due_at == dt.datetime(2024, 2, 29)
    assert out[3].due_at == dt.datetime(2024, 3, 6)
    assert out[4].due_at == dt.datetime(2024, 3, 15)
    assert out[5].due_at is None and out[5].due_ok
    assert out[6].due_at is None and not out[6].due_ok
    assert not out[7].due_ok
    assert out[8].due_ok and out[8].due_at is None
    assert out[9].due_at == dt.datetime(2024, 3, 1)


def test_reject_reasons_first_rule_wins(spark):
    rows = [
        _request(1, recurring=True, interval_text=None),
        _request(2, recurring=False, interval_text="3"),
        _request(3, recurring=True, interval_text="1.5"),
        _request(4, recurring=True, interval_text="0"),
        _request(5, due_text="20240230", recurring=True, interval_text=None),
        _request(6, recurring=True, interval_text=" +7 "),
        _request(7, recurring=True, interval_text="2147483648"),
        _request(8, recurring=None, interval_text=""),
    ]
    df = spark.createDataFrame(rows + rows[:2], REQUEST_SCHEMA)
    out = {r.request_id: r for r in intake.validate_requests(df).collect()}
    assert len(out) == 8
    assert out[1].reject_reason == "missing_interval"
    assert out[2].reject_reason == "unexpected_interval"
    assert out[3].reject_reason == "bad_interval"
    assert out[4].reject_reason is None and out[4].interval_days == 0
    assert out[5].reject_reason == "bad_due_date"
    assert out[6].reject_reason is None and out[6].interval_days == 7
    assert out[7].reject_reason == "bad_interval"
    assert out[8].reject_reason is None and out[8].interval_days is None


def test_built_rows_carry_defaults(spark):
    df = spark.createDataFrame([_request(1, "tmw", True, "3")], REQUEST_SCHEMA)
    (row,) = intake.build_tasks(df).collect()
    assert row.created_at == dt.datetime(2024, 2, 28, 9, 30, 15)
    assert row.seq == -int((dt.datetime(2024, 2, 28, 9, 30, 15) - dt.datetime(1970, 1, 1)).total_seconds())
    assert row.status == "Not Started" and row.priority == 1 and row.logged_hours == 0.0
    assert row.completed is False and row.started_at is None and row.interval_days == 3
