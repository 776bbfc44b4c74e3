"""Backlog operators against reference SQL over the stored tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck

from tasklane.operators import backlog
from tasklane.plans import catalog

CASES = [
    ("top_tasks", catalog.run_top_tasks, backlog.TOP_TASKS_SQL),
    ("rank_tasks", catalog.run_rank_tasks, backlog.RANK_TASKS_SQL),
    ("active_tasks", catalog.run_active_tasks, backlog.ACTIVE_TASKS_SQL),
    ("completed_tasks", catalog.run_completed_tasks, backlog.COMPLETED_TASKS_SQL),
    ("recently_completed", catalog.run_recently_completed, backlog.RECENTLY_COMPLETED_SQL),
    ("task_summary", catalog.run_task_summary, backlog.TASK_SUMMARY_SQL),
    ("match_active", catalog.run_match_active, backlog.MATCH_ACTIVE_SQL),
    ("active_counts", catalog.run_active_counts, backlog.ACTIVE_COUNTS_SQL),
    ("task_at_rank", catalog.run_task_at_rank, backlog.TASK_AT_RANK_SQL),
    ("completion_history", catalog.run_completion_history, backlog.COMPLETION_HISTORY_SQL),
    ("duplicate_active_names", catalog.run_duplicate_active_names, backlog.DUPLICATE_ACTIVE_NAMES_SQL),
    ("overdue_tasks", catalog.run_overdue_tasks, backlog.OVERDUE_TASKS_SQL),
    ("last_completion", catalog.run_last_completion, backlog.LAST_COMPLETION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = data_root / folder
    n = assert_same_rows(run(spark, str(base)), duck(base), sql)
    assert n >= 0

