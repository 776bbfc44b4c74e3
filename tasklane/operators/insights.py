"""Backlog health and time analytics over the task table and the click log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklane.functions.order import is_active
from tasklane.functions.text import parse_hours_text
from tasklane.functions.time import add_hours, milli_hours, ntz, parse_wall_clock
from tasklane.operators.backlog import ACTIVE_SQL, DEFAULT_AS_OF
from tasklane.schema import COMPLETED, HIATUS, IN_PROGRESS, STATUSES


def hours_by_category(tasks: DataFrame) -> DataFrame:
    """Per owner and category as stored: rows, completed rows and hours logged."""
    return tasks.groupBy("owner_id", "category").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count_if(F.col("status") == F.lit(COMPLETED)).alias("n_completed"),
        F.sum("logged_hours").alias("logged_hours"),
    )


HOURS_BY_CATEGORY_SQL = """
SELECT owner_id, category, count(*) AS n_tasks,
       count(*) FILTER (WHERE status = 'Completed') AS n_completed, sum(logged_hours) AS logged_hours
FROM todo_tasks GROUP BY owner_id, category
"""


def stale_timers(
    tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF, hours: float = 24
) -> DataFrame:
    """In Progress rows whose timer started at least ``hours`` before ``as_of``."""
    t = ntz(parse_wall_clock(as_of))
    return tasks.where(
        (F.col("status") == F.lit(IN_PROGRESS))
        & F.col("started_at").isNotNull()
        & (F.col("started_at") <= add_hours(t, -float(hours)))
    ).select(
        "owner_id",
        "request_id",
        "seq",
        "task",
        "started_at",
        milli_hours(F.col("started_at"), t).alias("running_milli_hours"),
    )


STALE_TIMERS_SQL = """
SELECT owner_id, request_id, seq, task, started_at,
       (date_diff('microsecond', started_at, TIMESTAMP '2024-06-30 23:00:00') + 1800000) // 3600000
         AS running_milli_hours
FROM todo_tasks
WHERE status = 'In Progress' AND started_at IS NOT NULL
  AND started_at <= TIMESTAMP '2024-06-30 23:00:00' - INTERVAL 24 HOUR
"""


def estimate_vs_logged(tasks: DataFrame) -> DataFrame:
    """Completed rows with a plain numeric estimate: estimated against logged hours."""
    est = parse_hours_text(F.col("estimated_time"))
    return (
        tasks.where((F.col("status") == F.lit(COMPLETED)) & F.col("logged_hours").isNotNull())
        .withColumn("estimated_hours", est)
        .where(F.col("estimated_hours").isNotNull())
        .select(
            "owner_id",
            "request_id",
            "seq",
            "estimated_hours",
            "logged_hours",
            (F.col("logged_hours") - F.col("estimated_hours")).alias("difference"),
        )
    )


ESTIMATE_VS_LOGGED_SQL = r"""
WITH e AS (
  SELECT *, regexp_replace(estimated_time, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS et
  FROM todo_tasks WHERE status = 'Completed' AND logged_hours IS NOT NULL)
SELECT owner_id, request_id, seq, CAST(et AS DOUBLE) AS estimated_hours, logged_hours,
       logged_hours - CAST(et AS DOUBLE) AS difference
FROM e WHERE regexp_full_match(et, '[0-9]+(\.[0-9]+)?')
"""


def owner_backlog_stats(tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One line per owner: rows by status, overdue active rows and hours logged."""
    today = ntz(parse_wall_clock(as_of)).cast("date")
    active = is_active()
    overdue = active & (F.col("due_at").cast("date") < today)
    return tasks.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(active).alias("n_active"),
        F.count_if(F.col("status") == F.lit(IN_PROGRESS)).alias("n_in_progress"),
        F.count_if(F.col("status") == F.lit(HIATUS)).alias("n_hiatus"),
        F.count_if(F.col("status") == F.lit(COMPLETED)).alias("n_completed"),
        F.count_if(F.coalesce(overdue, F.lit(False))).alias("n_overdue"),
        F.coalesce(F.sum("logged_hours"), F.lit(0.0)).alias("logged_hours"),
    )


OWNER_BACKLOG_STATS_SQL = f"""
SELECT owner_id, count(*) AS n_rows,
       count(*) FILTER (WHERE {ACTIVE_SQL}) AS n_active,
       count(*) FILTER (WHERE status = 'In Progress') AS n_in_progress,
       count(*) FILTER (WHERE status = 'Hiatus') AS n_hiatus,
       count(*) FILTER (WHERE status = 'Completed') AS n_completed,
       count(*) FILTER (WHERE {ACTIVE_SQL} AND CAST(due_at AS DATE) < DATE '2024-06-30') AS n_overdue,
       coalesce(sum(logged_hours), 0.0) AS logged_hours
FROM todo_tasks GROUP BY owner_id
"""

# Rules of the task model, in the order they are reported.
SNAPSHOT_RULES = [
    "bad_status",
    "missing_completion_time",
    "stray_completion_time",
    "completed_before_created",
    "bad_hours",
    "bad_priority",
    "interval_mismatch",
]


def snapshot_violations(tasks: DataFrame) -> DataFrame:
    """The task rows with an array ``broken_rules`` of the model rules each breaks."""
    status = F.col("status")
    checks = {
        "bad_status": status.isNull() | ~status.isin(*STATUSES),
        "missing_completion_time": (status == F.lit(COMPLETED)) & F.col("completed_at").isNull(),
        "stray_completion_time": F.col("completed_at").isNotNull()
        & ~status.eqNullSafe(F.lit(COMPLETED)),
        "completed_before_created": F.col("completed_at") < F.col("created_at"),
        "bad_hours": F.col("logged_hours").isNull() | (F.col("logged_hours") < 0),
        "bad_priority": F.col("priority").isNull() | ~F.col("priority").between(1, 10),
        "interval_mismatch": (
            F.col("recurring").eqNullSafe(F.lit(True))
            & (F.col("interval_days").isNull() | (F.col("interval_days") <= 0))
        )
        | (F.col("recurring").eqNullSafe(F.lit(False)) & F.col("interval_days").isNotNull()),
    }
    broken = F.filter(
        F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in SNAPSHOT_RULES]),
        lambda x: x.isNotNull(),
    )
    return tasks.withColumn("broken_rules", broken)


def validate_task_snapshot(tasks: DataFrame) -> DataFrame:
    """One row per task row and model rule it breaks."""
    return snapshot_violations(tasks).select(
        "owner_id", "request_id", "seq", F.explode("broken_rules").alias("rule")
    )


VALIDATE_TASK_SNAPSHOT_SQL = """
SELECT owner_id, request_id, seq, 'bad_status' AS rule FROM todo_tasks
WHERE status IS NULL OR status NOT IN ('Not Started', 'In Progress', 'Pending', 'Blocked', 'Hiatus', 'Completed')
UNION ALL SELECT owner_id, request_id, seq, 'missing_completion_time' FROM todo_tasks
WHERE status = 'Completed' AND completed_at IS NULL
UNION ALL SELECT owner_id, request_id, seq, 'stray_completion_time' FROM todo_tasks
WHERE completed_at IS NOT NULL AND status IS DISTINCT FROM 'Completed'
UNION ALL SELECT owner_id, request_id, seq, 'completed_before_created' FROM todo_tasks
WHERE completed_at < created_at
UNION ALL SELECT owner_id, request_id, seq, 'bad_hours' FROM todo_tasks
WHERE logged_hours IS NULL OR logged_hours < 0
UNION ALL SELECT owner_id, request_id, seq, 'bad_priority' FROM todo_tasks
WHERE priority IS NULL OR priority NOT BETWEEN 1 AND 10
UNION ALL SELECT owner_id, request_id, seq, 'interval_mismatch' FROM todo_tasks
WHERE (recurring IS TRUE AND (interval_days IS NULL OR interval_days <= 0))
   OR (recurring IS FALSE AND interval_days IS NOT NULL)
"""


def approx_distinct_names(actions: DataFrame) -> DataFrame:
    """Distinct task names each owner clicked on.

    Two partial aggregations: (owner, name) pairs collapse map-side, then
    are counted per owner. The count is exact, which is within any error
    bound, and costs one shuffle of distinct pairs - far fewer than clicks.
    """
    return (
        actions.select("owner_id", "task")
        .distinct()
        .groupBy("owner_id")
        .agg(F.count("task").cast("double").alias("distinct_names"))
    )


def approx_hours_quantiles(tasks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of logged hours on completed rows, per category.

    ``percentile_approx`` keeps a bounded sketch per category, merged across
    partitions, so a huge category never gathers its rows in one place; the
    rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("logged_hours", [0.5, 0.9], accuracy)
    return (
        tasks.where((F.col("status") == F.lit(COMPLETED)) & F.col("logged_hours").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def heavy_click_owners(actions: DataFrame, share: float = 0.01) -> DataFrame:
    """Owners producing at least ``share`` of all distinct clicks, with their counts.

    Distinct clicks are counted with two partial aggregations (per owner and
    click id, then per owner), so repeats collapse map-side. The total is a
    subquery over the same shuffled counts.
    """
    per_owner = (
        actions.select("owner_id", "action_id")
        .distinct()
        .groupBy("owner_id")
        .agg(F.count(F.lit(1)).alias("est_clicks"))
    )
    total = per_owner.agg(F.sum("est_clicks")).scalar()
    return per_owner.where(F.col("est_clicks") >= F.lit(share) * total)


HEAVY_CLICK_OWNERS_SQL = """
WITH c AS (SELECT DISTINCT owner_id, action_id FROM task_actions),
o AS (SELECT owner_id, count(*) AS est_clicks FROM c GROUP BY owner_id)
SELECT owner_id, est_clicks FROM o WHERE est_clicks >= 0.01 * (SELECT count(*) FROM c)
"""

APPROX_DISTINCT_NAMES_SQL = """
SELECT owner_id, CAST(count(DISTINCT task) AS DOUBLE) AS distinct_names
FROM task_actions GROUP BY owner_id
"""


def week_start(d):
    """Monday of the week holding date ``d`` (no time zone involved)."""
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def weekly_review(tasks: DataFrame) -> DataFrame:
    """Per owner and Monday-start week: rows created, completed, hours on completions, rows due.

    Each row contributes up to three events (the weeks of its creation,
    completion and due date); they are exploded and summed in one
    aggregation, which combines map-side before the single shuffle.
    """
    done = F.col("status") == F.lit(COMPLETED)
    events = F.array(
        F.struct(
            week_start(F.col("created_at").cast("date")).alias("week"),
            F.lit(1).alias("created"), F.lit(0).alias("completed"),
            F.lit(None).cast("double").alias("hours"), F.lit(0).alias("due"),
        ),
        F.struct(
            F.when(done, week_start(F.col("completed_at").cast("date"))).alias("week"),
            F.lit(0).alias("created"), F.lit(1).alias("completed"),
            F.col("logged_hours").alias("hours"), F.lit(0).alias("due"),
        ),
        F.struct(
            week_start(F.col("due_at").cast("date")).alias("week"),
            F.lit(0).alias("created"), F.lit(0).alias("completed"),
            F.lit(None).cast("double").alias("hours"), F.lit(1).alias("due"),
        ),
    )
    return (
        tasks.select("owner_id", F.explode(events).alias("e"))
        .where(F.col("e.week").isNotNull())
        .groupBy("owner_id", F.col("e.week").alias("week_start"))
        .agg(
            F.sum("e.created").cast("bigint").alias("n_created"),
            F.sum("e.completed").cast("bigint").alias("n_completed"),
            F.coalesce(F.sum("e.hours"), F.lit(0.0)).alias("completed_hours"),
            F.sum("e.due").cast("bigint").alias("n_due"),
        )
    )


WEEKLY_REVIEW_SQL = """
WITH e AS (
  SELECT owner_id, CAST(date_trunc('week', created_at) AS DATE) AS week, 1 AS created, 0 AS completed,
         CAST(NULL AS DOUBLE) AS hours, 0 AS due FROM todo_tasks
  UNION ALL
  SELECT owner_id, CAST(date_trunc('week', completed_at) AS DATE), 0, 1, logged_hours, 0
  FROM todo_tasks WHERE status = 'Completed' AND completed_at IS NOT NULL
  UNION ALL
  SELECT owner_id, CAST(date_trunc('week', due_at) AS DATE), 0, 0, NULL, 1
  FROM todo_tasks WHERE due_at IS NOT NULL)
SELECT owner_id, week AS week_start, CAST(sum(created) AS BIGINT) AS n_created,
       CAST(sum(completed) AS BIGINT) AS n_completed, coalesce(sum(hours), 0.0) AS completed_hours,
       CAST(sum(due) AS BIGINT) AS n_due
FROM e WHERE week IS NOT NULL GROUP BY owner_id, week
"""


def backlog_history(tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each owner's backlog for every day up to ``as_of``: created, completed, open and overdue.

    Every task adds to the counts on the day it opens or becomes overdue and
    is taken off on the day it ends; running totals over an owner's days give
    the rest. Completed rows without a usable completion time are left out.
    """
    today = ntz(parse_wall_clock(as_of)).cast("date")
    done = F.col("status").eqNullSafe(F.lit("Completed"))
    usable = ~done | F.coalesce(F.col("completed_at") >= F.col("created_at"), F.lit(False))
    created, ended = F.col("created_at").cast("date"), F.when(done, F.col("completed_at").cast("date"))
    late = F.greatest(created, F.date_add(F.col("due_at").cast("date"), 1))
    is_late = F.col("due_at").isNotNull() & (ended.isNull() | (late < ended))

    def change(day: Column, **counts: int) -> Column:
        names = ["n_created", "n_completed", "late"]
        return F.struct(day.alias("day"), *[F.lit(counts.get(n, 0)).alias(n) for n in names])

    changes = F.array(
        change(created, n_created=1),
        F.when(ended.isNotNull(), change(ended, n_completed=1)),
        F.when(is_late, change(late, late=1)),
        F.when(is_late & ended.isNotNull(), change(ended, late=-1)),
    )
    daily = (
        tasks.where(usable)
        .select("owner_id", F.explode(changes).alias("c"))
        .where(F.col("c.day") <= today)
        .groupBy("owner_id", "c.day")
        .agg(*[F.sum(f"c.{n}").alias(n) for n in ("n_created", "n_completed", "late")])
    )
    days = daily.groupBy("owner_id").agg(F.explode(F.sequence(F.min("day"), today)).alias("day"))
    so_far = Window.partitionBy("owner_id").orderBy("day")
    return (
        days.join(daily, ["owner_id", "day"], "left")
        .na.fill(0, ["n_created", "n_completed", "late"])
        .select(
            "owner_id",
            "day",
            "n_created",
            "n_completed",
            F.sum(F.col("n_created") - F.col("n_completed")).over(so_far).alias("n_open"),
            F.sum("late").over(so_far).alias("n_overdue"),
        )
    )


BACKLOG_HISTORY_SQL = """
WITH t AS (
  SELECT owner_id, CAST(created_at AS DATE) AS born, CAST(due_at AS DATE) AS due,
         CASE WHEN status = 'Completed' THEN CAST(completed_at AS DATE) END AS gone
  FROM todo_tasks WHERE status IS DISTINCT FROM 'Completed' OR completed_at >= created_at),
days AS (
  SELECT owner_id, CAST(unnest(generate_series(min(born), DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day
  FROM t GROUP BY owner_id)
SELECT d.owner_id, d.day, count(*) FILTER (WHERE t.born = d.day) AS n_created,
       count(*) FILTER (WHERE t.gone = d.day) AS n_completed,
       count(*) FILTER (WHERE t.gone IS NULL OR t.gone > d.day) AS n_open,
       count(*) FILTER (WHERE (t.gone IS NULL OR t.gone > d.day) AND t.due < d.day) AS n_overdue
FROM days d JOIN t ON t.owner_id = d.owner_id AND t.born <= d.day GROUP BY d.owner_id, d.day
"""
