"""Recurring tasks: templates re-create a task some days after it was last completed.

A template is idle when no active row carries its (owner, name). An idle
template is due at time ``t`` when its name was never completed, or was last
completed at least ``interval_days`` whole days before ``t`` (zero and
negative intervals included). A due template is appended to the task table
as a fresh ``Not Started`` copy created at ``t``; the copy makes the name
active again, so a second run at the same time adds nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.functions.order import day_number, is_active, is_completed
from tasklane.functions.time import (
    add_days,
    cut_to_seconds,
    day_start,
    epoch_seconds,
    ntz,
    parse_day,
    parse_wall_clock,
    seconds_between,
)
from tasklane.operators.backlog import ACTIVE_SQL, DEFAULT_AS_OF, last_completion
from tasklane.operators.sequence import number_within
from tasklane.schema import NOT_STARTED, PAIR, TASK_COLUMNS, TASK_SCHEMA

# The daily recurrence run happens at this wall-clock time.
RUN_TIME = _dt.time(7, 45)


def active_pairs(tasks: DataFrame) -> DataFrame:
    return tasks.where(is_active()).select(*PAIR).distinct()


def idle_templates(templates: DataFrame, tasks: DataFrame) -> DataFrame:
    """Templates whose exact (owner, name) has no active task row."""
    return templates.join(active_pairs(tasks), PAIR, "left_anti").select(*templates.columns)


def _with_last(templates: DataFrame, tasks: DataFrame) -> DataFrame:
    last = last_completion(tasks)
    return templates.join(last, PAIR, "left").select(*templates.columns, "last_completed_at")


# Longer intervals are compared as if they were this long: no two times in use
# are so far apart, and adding them cannot leave the range of timestamps.
LONGEST_INTERVAL = 2_900_000


def _next_due(interval_days: Column) -> Column:
    within = F.greatest(F.least(interval_days, F.lit(LONGEST_INTERVAL)), F.lit(-LONGEST_INTERVAL))
    return add_days(F.col("last_completed_at"), within)


def due_templates(
    templates: DataFrame, tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Idle templates due at ``as_of``, with the last completion of their name."""
    t = ntz(parse_wall_clock(as_of))
    idle = _with_last(idle_templates(templates, tasks), tasks)
    return idle.where(
        F.col("last_completed_at").isNull() | (_next_due(F.col("interval_days")) <= t)
    )


def respawned_rows(due: DataFrame, created_at: Column) -> DataFrame:
    """Fresh task rows copied from due templates, created at ``created_at``."""
    created = cut_to_seconds(created_at)
    out = {c: F.col(c) for c in TASK_COLUMNS}
    out.update(
        {
            "seq": epoch_seconds(created),
            "created_at": created,
            "status": F.lit(NOT_STARTED),
            "started_at": F.lit(None).cast("timestamp_ntz"),
            "logged_hours": F.lit(0.0),
            "completed": F.lit(False),
            "completed_at": F.lit(None).cast("timestamp_ntz"),
        }
    )
    return due.select(*[out[f.name].cast(f.dataType).alias(f.name) for f in TASK_SCHEMA.fields])


def respawn_tasks(
    tasks: DataFrame, templates: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The task table plus a fresh copy of every template due at ``as_of``."""
    t = ntz(parse_wall_clock(as_of))
    due = due_templates(templates, tasks, as_of)
    return tasks.select(*TASK_COLUMNS).unionByName(respawned_rows(due, t))


def run_time(day: str | _dt.date) -> _dt.datetime:
    return _dt.datetime.combine(parse_day(day), RUN_TIME)


def daily_recurrence(
    tasks: DataFrame, templates: DataFrame, day: str | _dt.date
) -> DataFrame:
    """The 07:45 run of ``day``: append every template due then."""
    return respawn_tasks(tasks, templates, run_time(day))


def template_schedule(
    templates: DataFrame, tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """For every template: idle or not, last completion, next due time, due now."""
    t = ntz(parse_wall_clock(as_of))
    flagged = templates.join(
        active_pairs(tasks).withColumn("_busy", F.lit(True)), PAIR, "left"
    )
    withlast = flagged.join(last_completion(tasks), PAIR, "left")
    next_due = _next_due(F.col("interval_days"))
    # A due time outside the years 1 to 9999 cannot be written as a date.
    writable = (F.abs(F.col("interval_days").cast("bigint")) < LONGEST_INTERVAL) & (
        next_due >= ntz("0001-01-01 00:00:00")
    )
    idle = F.col("_busy").isNull()
    return withlast.select(
        "owner_id",
        "request_id",
        "seq",
        "task",
        "interval_days",
        idle.alias("is_idle"),
        "last_completed_at",
        F.when(writable, next_due).alias("next_due_at"),
        (idle & (next_due.isNull() | (next_due <= t))).alias("due_now"),
    )


def template_anomalies(templates: DataFrame, tasks: DataFrame) -> DataFrame:
    """Templates whose recurrence will misbehave, one row per template and issue."""
    key = ["owner_id", "request_id", "seq", "task"]
    non_positive = templates.where(F.col("interval_days") <= 0).select(
        *key, F.lit("non_positive_interval").alias("issue")
    )
    shared = (
        templates.groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    shared_rows = templates.join(shared, PAIR, "left_semi").select(
        *key, F.lit("shared_name").alias("issue")
    )
    made = tasks.select("request_id").distinct()
    orphan = templates.join(made, "request_id", "left_anti").select(
        *key, F.lit("no_task_history").alias("issue")
    )
    return non_positive.unionByName(shared_rows).unionByName(orphan)


def recurrence_catch_up(
    tasks: DataFrame,
    templates: DataFrame,
    first_day: str | _dt.date,
    last_day: str | _dt.date,
) -> DataFrame:
    """Run the 07:45 recurrence for every day of a range, in order, on the previous result.

    With no clicks between runs, completion times never change and a
    respawned name stays active, so each idle name respawns at most once:
    at the first run time when one of its templates is due. That time has a
    closed form per template - the first run at or after the last completion
    plus the interval, clipped to the range - so the whole range is one job
    instead of one job per day.
    """
    first = parse_day(first_day)
    last = parse_day(last_day)
    offset = F.make_dt_interval(F.lit(0), F.lit(RUN_TIME.hour), F.lit(RUN_TIME.minute))
    idle = _with_last(idle_templates(templates, tasks), tasks)
    threshold = _next_due(F.col("interval_days")) - offset
    ceil_day = F.when(threshold == day_start(threshold), threshold.cast("date")).otherwise(
        F.date_add(threshold.cast("date"), 1)
    )
    own_day = F.when(F.col("last_completed_at").isNull(), F.lit(first)).otherwise(
        F.greatest(ceil_day, F.lit(first))
    )
    cand = idle.withColumn("_day", own_day).where(F.col("_day") <= F.lit(last))
    pair_day = cand.groupBy(*PAIR).agg(F.min("_day").alias("_pair_day"))
    chosen = cand.join(pair_day, PAIR, "inner").where(F.col("_day") == F.col("_pair_day"))
    created = chosen.withColumn("_t", F.col("_day").cast("timestamp_ntz") + offset)
    return tasks.select(*TASK_COLUMNS).unionByName(respawned_rows(created, F.col("_t")))


# Reference SQL (DuckDB).
_RECURRENCE_BASE_SQL = f"""
WITH active_pairs AS (
  SELECT DISTINCT owner_id, task FROM todo_tasks WHERE {ACTIVE_SQL}),
last AS (
  SELECT owner_id, task, max(completed_at) AS last_completed_at
  FROM todo_tasks WHERE status = 'Completed' GROUP BY owner_id, task),
idle AS (
  SELECT * FROM todo_templates t
  WHERE NOT EXISTS (SELECT 1 FROM active_pairs a WHERE a.owner_id = t.owner_id AND a.task = t.task)),
idle_last AS (
  SELECT i.*, l.last_completed_at FROM idle i
  LEFT JOIN last l ON l.owner_id = i.owner_id AND l.task = i.task)
"""

IDLE_TEMPLATES_SQL = _RECURRENCE_BASE_SQL + "SELECT * FROM idle"

DUE_TEMPLATES_SQL = _RECURRENCE_BASE_SQL + """
SELECT * FROM idle_last
WHERE last_completed_at IS NULL
   OR last_completed_at + to_days(interval_days) <= TIMESTAMP '2024-06-30 23:00:00'
"""


def _respawn_select(source: str, t: str) -> str:
    return f"""
SELECT owner_id, request_id, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', {t}) AS seq, task,
       {t} AS created_at, category, task_group, subgroup, link, recurring, interval_days, due_at,
       priority, 'Not Started' AS status, CAST(NULL AS TIMESTAMP) AS started_at, estimated_time,
       CAST(0.0 AS DOUBLE) AS logged_hours, false AS completed, CAST(NULL AS TIMESTAMP) AS completed_at
FROM {source}"""


RESPAWN_TASKS_SQL = (
    _RECURRENCE_BASE_SQL
    + """,
due AS (
  SELECT * FROM idle_last
  WHERE last_completed_at IS NULL
     OR last_completed_at + to_days(interval_days) <= TIMESTAMP '2024-06-30 23:00:00')
SELECT * FROM todo_tasks UNION ALL"""
    + _respawn_select("due", "TIMESTAMP '2024-06-30 23:00:00'")
)

DAILY_RECURRENCE_SQL = (
    _RECURRENCE_BASE_SQL
    + """,
due AS (
  SELECT * FROM idle_last
  WHERE last_completed_at IS NULL
     OR last_completed_at + to_days(interval_days) <= TIMESTAMP '2024-07-01 07:45:00')
SELECT * FROM todo_tasks UNION ALL"""
    + _respawn_select("due", "TIMESTAMP '2024-07-01 07:45:00'")
)

TEMPLATE_SCHEDULE_SQL = f"""
WITH active_pairs AS (
  SELECT DISTINCT owner_id, task FROM todo_tasks WHERE {ACTIVE_SQL}),
last AS (
  SELECT owner_id, task, max(completed_at) AS last_completed_at
  FROM todo_tasks WHERE status = 'Completed' GROUP BY owner_id, task),
s AS (
  SELECT t.owner_id, t.request_id, t.seq, t.task, t.interval_days,
         a.owner_id IS NULL AS is_idle, l.last_completed_at,
         l.last_completed_at + to_days(t.interval_days) AS next_due_at
  FROM todo_templates t
  LEFT JOIN active_pairs a ON a.owner_id = t.owner_id AND a.task = t.task
  LEFT JOIN last l ON l.owner_id = t.owner_id AND l.task = t.task)
SELECT *, is_idle AND (next_due_at IS NULL OR next_due_at <= TIMESTAMP '2024-06-30 23:00:00') AS due_now
FROM s
"""

TEMPLATE_ANOMALIES_SQL = """
SELECT owner_id, request_id, seq, task, 'non_positive_interval' AS issue
FROM todo_templates WHERE interval_days <= 0
UNION ALL
SELECT owner_id, request_id, seq, task, 'shared_name' FROM todo_templates t
WHERE (SELECT count(*) FROM todo_templates u WHERE u.owner_id = t.owner_id AND u.task = t.task) > 1
UNION ALL
SELECT owner_id, request_id, seq, task, 'no_task_history' FROM todo_templates t
WHERE NOT EXISTS (SELECT 1 FROM todo_tasks x WHERE x.request_id = t.request_id)
"""

# Brute force over every run time of the range, one row per (template, run).
RECURRENCE_CATCH_UP_SQL = (
    _RECURRENCE_BASE_SQL
    + """,
runs AS (
  SELECT CAST(d AS TIMESTAMP) + INTERVAL '7 hours 45 minutes' AS t
  FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-07-31', INTERVAL 1 DAY) g(d)),
cand AS (
  SELECT i.*, r.t FROM idle_last i JOIN runs r
    ON i.last_completed_at IS NULL OR i.last_completed_at + to_days(i.interval_days) <= r.t),
pair_t AS (SELECT owner_id, task, min(t) AS t FROM cand GROUP BY owner_id, task),
chosen AS (
  SELECT c.* FROM cand c JOIN pair_t p ON p.owner_id = c.owner_id AND p.task = c.task AND p.t = c.t)
SELECT * FROM todo_tasks UNION ALL"""
    + _respawn_select("chosen", "t")
)


def stale_templates(
    templates: DataFrame,
    tasks: DataFrame,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    days: int = 7,
) -> DataFrame:
    """Idle templates that have been due for at least ``days`` days without a new task.

    A template became due at its name's last completion plus its interval,
    or at its own creation when the name was never completed. One that is
    still idle long after that points to a daily run that has stopped.
    """
    t = ntz(parse_wall_clock(as_of))
    idle = _with_last(idle_templates(templates, tasks), tasks)
    since = F.coalesce(_next_due(F.col("interval_days")), F.col("created_at"))
    return (
        idle.withColumn("due_since", since)
        .where(F.col("due_since") <= add_days(t, -days))
        .select(
            "owner_id",
            "request_id",
            "seq",
            "task",
            "due_since",
            F.datediff(t.cast("date"), F.col("due_since").cast("date")).cast("int").alias("days_waiting"),
        )
    )


STALE_TEMPLATES_SQL = (
    _RECURRENCE_BASE_SQL
    + """
SELECT owner_id, request_id, seq, task, due_since,
       CAST(date_diff('day', CAST(due_since AS DATE), DATE '2024-06-30') AS INTEGER) AS days_waiting
FROM (SELECT *, coalesce(last_completed_at + to_days(interval_days), created_at) AS due_since FROM idle_last)
WHERE due_since <= TIMESTAMP '2024-06-30 23:00:00' - INTERVAL 7 DAY
"""
)


def recurrence_adherence(
    templates: DataFrame, tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per template: occurrences kept and missed, and the longest and current streak.

    An occurrence is a task row made from the template. It is kept when it was
    completed within the template's interval after its creation, and missed
    when that time has passed without; others are still open and do not count.
    A streak is a run of kept occurrences with no missed one between them.
    """
    t = ntz(parse_wall_clock(as_of))
    keys = ["owner_id", "request_id", "interval_days"]
    allowed = F.col("interval_days").cast("bigint") * 86400
    kept = is_completed() & (seconds_between(F.col("created_at"), F.col("completed_at")) <= allowed)
    missed = ~F.coalesce(kept, F.lit(False)) & (seconds_between(F.col("created_at"), t) > allowed)
    occurrences = (
        tasks.where(~(is_completed() & F.col("completed_at").isNull()))
        .select("owner_id", "request_id", "seq", "created_at", "status", "completed_at")
        .join(templates.select(*keys).distinct(), ["owner_id", "request_id"])
        .select(*keys, "created_at", "seq", kept.cast("int").alias("kept"), missed.cast("int").alias("missed"))
        .where("kept = 1 OR missed = 1")
    )
    order = [F.col("created_at"), F.col("seq"), F.col("missed").desc()]
    numbered = number_within(occurrences, keys, order, [day_number(F.col("created_at"))], running=["missed"])
    streaks = numbered.groupBy(*keys, "running_missed").agg(F.coalesce(F.sum("kept"), F.lit(0)).alias("streak"))
    totals = streaks.groupBy(*keys).agg(
        F.sum("streak").alias("n_kept"),
        F.max("running_missed").alias("n_missed"),
        F.max("streak").alias("longest_streak"),
        F.max_by("streak", "running_missed").alias("current_streak"),
    )
    counts = ["n_kept", "n_missed", "longest_streak", "current_streak"]
    return templates.join(totals, keys, "left").select(
        "owner_id", "request_id", "task", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


RECURRENCE_ADHERENCE_SQL = """
WITH templates AS (SELECT *, row_number() OVER () AS template FROM todo_templates),
judged AS (
  SELECT p.template, t.created_at, t.seq,
         (t.status = 'Completed' AND date_diff('microsecond', t.created_at, t.completed_at)
            <= p.interval_days::BIGINT * 86400000000) IS TRUE AS kept,
         date_diff('microsecond', t.created_at, TIMESTAMP '2024-06-30 23:00:00')
            > p.interval_days::BIGINT * 86400000000 AS past
  FROM templates p JOIN todo_tasks t ON t.owner_id = p.owner_id AND t.request_id = p.request_id
  WHERE NOT (t.status IS NOT DISTINCT FROM 'Completed' AND t.completed_at IS NULL)),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT kept) OVER (
              PARTITION BY template ORDER BY created_at, seq, kept ROWS UNBOUNDED PRECEDING) AS run
  FROM judged WHERE kept OR past),
streaks AS (SELECT template, run, count(*) FILTER (WHERE kept) AS streak FROM runs GROUP BY template, run)
SELECT owner_id, request_id, task,
       CAST(coalesce(sum(streak), 0) AS BIGINT) AS n_kept, coalesce(max(run), 0) AS n_missed,
       coalesce(max(streak), 0) AS longest_streak, coalesce(arg_max(streak, run), 0) AS current_streak
FROM templates LEFT JOIN streaks USING (template)
GROUP BY template, owner_id, request_id, task
"""
