"""How far along things are: goals level by level, and how long tasks stay open."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklane.functions.order import is_completed
from tasklane.functions.time import micros_between, ntz
from tasklane.operators.backlog import DEFAULT_AS_OF

_LEVELS = ["category", "task_group", "subgroup"]
_DAY_MICROS = 86_400_000_000


def goal_progress(tasks: DataFrame) -> DataFrame:
    """Counts, hours and the next due date at every level of an owner's goals.

    Level 0 is the owner, 1 a category, 2 a group in it, 3 a subgroup in that.
    A task without a group counts in a group of its own, whose name is null.
    """
    completed = is_completed()
    rolled = tasks.rollup("owner_id", *_LEVELS).agg(
        F.grouping_id().alias("_rolled"),
        F.count("*").alias("n_tasks"),
        F.count_if(completed).alias("n_completed"),
        F.coalesce(F.sum("logged_hours"), F.lit(0.0)).alias("logged_hours"),
        F.min(F.when(~completed, F.col("due_at"))).alias("next_due_at"),
    )
    # One bit is set for each column rolled up, and the owner's is never wanted.
    level = (F.lit(len(_LEVELS)) - F.bit_count("_rolled")).cast("int")
    return rolled.where(F.col("_rolled") < 2 ** len(_LEVELS)).select(
        "owner_id", level.alias("level"), *_LEVELS, "n_tasks", "n_completed", "logged_hours", "next_due_at"
    )


GOAL_PROGRESS_SQL = """
SELECT owner_id, CAST(3 - bit_count(GROUPING(category, task_group, subgroup)) AS INTEGER) AS level,
       category, task_group, subgroup, count(*) AS n_tasks,
       count(*) FILTER (WHERE status = 'Completed') AS n_completed,
       coalesce(sum(logged_hours), 0.0) AS logged_hours,
       min(due_at) FILTER (WHERE status IS DISTINCT FROM 'Completed') AS next_due_at
FROM todo_tasks
GROUP BY GROUPING SETS ((owner_id), (owner_id, category), (owner_id, category, task_group),
                        (owner_id, category, task_group, subgroup))
"""


def completion_curve(tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per category, the share of tasks still open after so many days (product-limit estimate).

    Unfinished tasks count for as long as they have been watched, so young
    ones do not make a category look slow. Rows created after ``as_of`` and
    completed ones without a usable completion time are left out. Tasks are
    counted per category and age first; only these counts are put in order.
    """
    now, status = ntz(as_of), is_completed()
    usable = (F.col("created_at") <= now) & (
        ~status | F.coalesce(F.col("completed_at") >= F.col("created_at"), F.lit(False))
    )
    finished = status & (F.col("completed_at") <= now)
    until = F.when(finished, F.col("completed_at")).otherwise(now)
    age = F.floor(micros_between(F.col("created_at"), until) / _DAY_MICROS)
    counts = (
        tasks.where(usable)
        .groupBy("category", age.alias("age_days"))
        .agg(F.count("*").alias("_n"), F.count_if(finished).alias("n_finished"))
    )
    by_age = Window.partitionBy("category").orderBy("age_days")
    older = by_age.rowsBetween(0, Window.unboundedFollowing)
    younger = by_age.rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.withColumn("n_at_risk", F.sum("_n").over(older))
        .withColumn("share_open", F.product(1 - F.col("n_finished") / F.col("n_at_risk")).over(younger))
        .where("n_finished > 0")
        .select("category", "age_days", "n_at_risk", "n_finished", "share_open")
    )


COMPLETION_CURVE_SQL = """
WITH watched AS (
  SELECT category, created_at, completed_at,
         coalesce(status = 'Completed', false) AND completed_at <= TIMESTAMP '2024-06-30 23:00:00' AS finished
  FROM todo_tasks
  WHERE created_at <= TIMESTAMP '2024-06-30 23:00:00'
    AND (status IS DISTINCT FROM 'Completed' OR completed_at >= created_at)),
aged AS (
  SELECT category, coalesce(finished, false) AS finished,
         (epoch_us(CASE WHEN finished THEN completed_at ELSE TIMESTAMP '2024-06-30 23:00:00' END)
          - epoch_us(created_at)) // 86400000000 AS age_days
  FROM watched),
steps AS (
  SELECT category, age_days, count(*) AS n_finished,
         (SELECT count(*) FROM aged b WHERE b.category = a.category AND b.age_days >= a.age_days) AS n_at_risk
  FROM aged a WHERE finished GROUP BY category, age_days)
SELECT category, age_days, n_at_risk, n_finished,
       product(1 - n_finished / n_at_risk) OVER (PARTITION BY category ORDER BY age_days) AS share_open
FROM steps
"""
