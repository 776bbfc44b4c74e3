"""The backlog: which tasks are open, how they rank, and lookups into the list.

Each owner's list holds the active tasks (any status but ``Completed``),
most urgent first. The interactive list shows the first nine; digests show
all. A pick names a zero-based position in the list.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklane.functions.order import (
    day_number,
    file_order,
    is_active,
    is_completed,
    list_buckets,
    list_order,
)
from tasklane.functions.time import add_hours, ntz, parse_wall_clock
from tasklane.operators.sequence import number_within, top_within
from tasklane.schema import LIST_SIZE, PAIR, TASK_COLUMNS

DEFAULT_AS_OF = "2024-06-30 23:00:00"

# Columns that decide list order, plus the task name.
_PICK_FIELDS = ["owner_id", "request_id", "seq", "task", "priority", "due_at", "status"]

# Reference SQL pieces (DuckDB dialect) shared by the statements below.
ACTIVE_SQL = "status IS DISTINCT FROM 'Completed'"
LIST_ORDER_SQL = (
    "priority DESC NULLS LAST, due_at ASC NULLS LAST, seq ASC, "
    "CASE WHEN seq < 0 THEN -request_id ELSE request_id END ASC"
)
FILE_ORDER_SQL = "seq ASC, CASE WHEN seq < 0 THEN -request_id ELSE request_id END ASC"
TASK_COLUMNS_SQL = ", ".join(TASK_COLUMNS)


def active_tasks(tasks: DataFrame) -> DataFrame:
    """Rows whose status is not exactly ``Completed``; a null status is active."""
    return tasks.where(is_active())


ACTIVE_TASKS_SQL = f"SELECT * FROM todo_tasks WHERE {ACTIVE_SQL}"


def completed_tasks(tasks: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``Completed``; the completed flag is not consulted."""
    return tasks.where(is_completed())


COMPLETED_TASKS_SQL = "SELECT * FROM todo_tasks WHERE status = 'Completed'"


def recently_completed(
    tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF, hours: float = 24
) -> DataFrame:
    """Completed rows with ``completed_at >= as_of - hours``, no upper bound."""
    t = ntz(parse_wall_clock(as_of))
    return completed_tasks(tasks).where(F.col("completed_at") >= add_hours(t, -float(hours)))


RECENTLY_COMPLETED_SQL = """
SELECT * FROM todo_tasks
WHERE status = 'Completed'
  AND completed_at >= TIMESTAMP '2024-06-30 23:00:00' - INTERVAL 24 HOUR
"""


def task_summary(tasks: DataFrame) -> DataFrame:
    """Name, priority, status, due date and link of every row."""
    return tasks.select(
        "owner_id", "request_id", "seq", "task", "priority", "status", "due_at", "link"
    )


TASK_SUMMARY_SQL = (
    "SELECT owner_id, request_id, seq, task, priority, status, due_at, link FROM todo_tasks"
)


def clicked_pairs(actions: DataFrame) -> DataFrame:
    return actions.select(*PAIR).distinct()


def match_active(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Active rows whose exact (owner, name) pair appears in the click log."""
    active = active_tasks(tasks)
    return active.join(clicked_pairs(actions), PAIR, "left_semi").select(*active.columns)


MATCH_ACTIVE_SQL = f"""
SELECT t.* FROM todo_tasks t
WHERE {ACTIVE_SQL}
  AND EXISTS (SELECT 1 FROM task_actions a WHERE a.owner_id = t.owner_id AND a.task = t.task)
"""


def active_counts(tasks: DataFrame, cap: int = LIST_SIZE) -> DataFrame:
    """Per owner: active rows and how many the list can show (at most ``cap``)."""
    return (
        tasks.groupBy("owner_id")
        .agg(F.count_if(is_active()).alias("n_active"))
        .select(
            "owner_id",
            "n_active",
            F.least(F.col("n_active"), F.lit(cap)).cast("int").alias("n_selectable"),
        )
    )


ACTIVE_COUNTS_SQL = f"""
SELECT owner_id, n_active, CAST(least(n_active, 9) AS INTEGER) AS n_selectable
FROM (SELECT owner_id, count(*) FILTER (WHERE {ACTIVE_SQL}) AS n_active
      FROM todo_tasks GROUP BY owner_id)
"""


def rank_tasks(tasks: DataFrame) -> DataFrame:
    """Every active row with its position 1..n in its owner's list."""
    return number_within(active_tasks(tasks), ["owner_id"], list_order(), list_buckets())


RANK_TASKS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY {LIST_ORDER_SQL}) AS INTEGER) AS rank
FROM todo_tasks WHERE {ACTIVE_SQL}
"""


def top_tasks(tasks: DataFrame, k: int = LIST_SIZE) -> DataFrame:
    """Each owner's first ``k`` active rows in list order: the interactive list."""
    cols = ["owner_id", "request_id", "seq", "task", "priority", "status", "due_at", "link"]
    top = top_within(active_tasks(tasks).select(*cols), ["owner_id"], list_order(), k, "rank")
    return top.select(
        "owner_id", "request_id", "seq", F.col("rank").cast("int").alias("rank"),
        "task", "priority", "status", "due_at", "link",
    )


TOP_TASKS_SQL = f"""
SELECT owner_id, request_id, seq, rank, task, priority, status, due_at, link FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY {LIST_ORDER_SQL}) AS INTEGER) AS rank
  FROM todo_tasks WHERE {ACTIVE_SQL})
WHERE rank <= 9
"""


def ranked_for_picks(tasks: DataFrame, picks: DataFrame) -> DataFrame:
    """Every active row that a pick may mean, with its rank.

    Nearly all picks fall into the short list on screen, whose rows are found
    without ranking whole lists. Only owners with a pick beyond it have the
    rest of their list ranked.
    """
    beyond = picks.where(F.col("idx") >= LIST_SIZE).select("owner_id").distinct()
    listed = top_within(active_tasks(tasks), ["owner_id"], list_order(), LIST_SIZE, "rank")
    rest = rank_tasks(tasks.join(beyond, "owner_id", "left_semi")).where(F.col("rank") > LIST_SIZE)
    return listed.unionByName(rest)


def task_at_rank(tasks: DataFrame, picks: DataFrame) -> DataFrame:
    """Resolve each pick (zero-based ``idx``) to the owner's active task at rank idx + 1.

    Past the end, at a negative index or for an owner with no active rows,
    ``found`` is false and the task columns are null. The nine-row cap of the
    list does not apply.
    """
    ranked = ranked_for_picks(tasks.select(*_PICK_FIELDS), picks).select(
        F.col("owner_id").alias("_owner"),
        F.col("rank").cast("int").alias("_rank"),
        "request_id",
        "seq",
        "task",
    )
    joined = picks.join(
        ranked,
        (picks["owner_id"] == ranked["_owner"]) & ((picks["idx"].cast("bigint") + F.lit(1)) == ranked["_rank"]),
        "left",
    )
    return joined.select(
        picks["pick_id"],
        picks["owner_id"],
        picks["idx"],
        ranked["_rank"].isNotNull().alias("found"),
        ranked["request_id"],
        ranked["seq"],
        ranked["task"],
    )


TASK_AT_RANK_SQL = f"""
WITH ranked AS (
  SELECT owner_id, request_id, seq, task,
         row_number() OVER (PARTITION BY owner_id ORDER BY {LIST_ORDER_SQL}) AS rank
  FROM todo_tasks WHERE {ACTIVE_SQL})
SELECT p.pick_id, p.owner_id, p.idx, r.rank IS NOT NULL AS found, r.request_id, r.seq, r.task
FROM list_picks p LEFT JOIN ranked r ON r.owner_id = p.owner_id AND r.rank = p.idx + 1
"""


def completion_history(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Every row of each name a complete click names, newest completion first."""
    names = actions.where(F.col("action") == F.lit("complete")).select(*PAIR).distinct()
    rows = tasks.join(names, PAIR, "left_semi").select(
        "owner_id", "task", "request_id", "seq", "status", "completed_at"
    )
    # Newest first: days count down, rows without a completion time come last.
    day = F.when(F.col("completed_at").isNull(), F.lit(2**31 - 1)).otherwise(-day_number(F.col("completed_at")))
    numbered = number_within(
        rows, PAIR, [F.col("completed_at").desc_nulls_last(), *file_order()], [day], "position"
    )
    return numbered.select(
        "owner_id", "task", "position", "request_id", "seq", "status", "completed_at"
    )


COMPLETION_HISTORY_SQL = f"""
SELECT owner_id, task,
       CAST(row_number() OVER (PARTITION BY owner_id, task
            ORDER BY completed_at DESC NULLS LAST, {FILE_ORDER_SQL}) AS INTEGER) AS position,
       request_id, seq, status, completed_at
FROM todo_tasks t
WHERE EXISTS (SELECT 1 FROM task_actions a
              WHERE a.action = 'complete' AND a.owner_id = t.owner_id AND a.task = t.task)
"""


def duplicate_active_names(tasks: DataFrame) -> DataFrame:
    """(owner, name) pairs held by two or more active rows; one click changes them all."""
    return (
        active_tasks(tasks)
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("n_active"))
        .where(F.col("n_active") >= F.lit(2))
    )


DUPLICATE_ACTIVE_NAMES_SQL = f"""
SELECT owner_id, task, count(*) AS n_active FROM todo_tasks
WHERE {ACTIVE_SQL} GROUP BY owner_id, task HAVING count(*) >= 2
"""


def overdue_tasks(tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active rows due on a calendar day before the day of ``as_of``."""
    today = ntz(parse_wall_clock(as_of)).cast("date")
    due_day = F.col("due_at").cast("date")
    return active_tasks(tasks).where(due_day < today).select(
        "owner_id",
        "request_id",
        "seq",
        "task",
        "due_at",
        F.datediff(today, due_day).cast("int").alias("days_overdue"),
    )


OVERDUE_TASKS_SQL = f"""
SELECT owner_id, request_id, seq, task, due_at,
       CAST(date_diff('day', CAST(due_at AS DATE), DATE '2024-06-30') AS INTEGER) AS days_overdue
FROM todo_tasks
WHERE {ACTIVE_SQL} AND CAST(due_at AS DATE) < DATE '2024-06-30'
"""


def last_completion(tasks: DataFrame) -> DataFrame:
    """Latest completion time per (owner, name) over rows with status ``Completed``."""
    return (
        completed_tasks(tasks)
        .groupBy(*PAIR)
        .agg(F.max("completed_at").alias("last_completed_at"))
    )


LAST_COMPLETION_SQL = """
SELECT owner_id, task, max(completed_at) AS last_completed_at
FROM todo_tasks WHERE status = 'Completed' GROUP BY owner_id, task
"""
