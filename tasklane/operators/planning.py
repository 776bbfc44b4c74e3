"""When work gets done: a forecast of each owner's list.

An owner works down the list, a fixed number of hours every day. What is left
of a task is its estimate less the time already logged; the running total of
that over the list gives the day on which each task is finished.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.functions.order import is_active, list_buckets, list_order
from tasklane.functions.text import trim_ws
from tasklane.functions.time import parse_wall_clock
from tasklane.operators.backlog import ACTIVE_SQL, DEFAULT_AS_OF, LIST_ORDER_SQL
from tasklane.operators.sequence import number_within


def estimated_hours(text: Column, default: float) -> Column:
    """Hours of a typed estimate such as ``2`` or ``1.25``; ``default`` if it is anything else."""
    trimmed = trim_ws(text)
    is_number = F.coalesce(trimmed.rlike(r"\A[0-9]{1,4}(\.[0-9]{1,3})?\z"), F.lit(False))
    return F.when(is_number, trimmed.try_cast("decimal(7,3)")).otherwise(F.lit(str(default)).cast("decimal(7,3)"))


def workload_forecast(
    tasks: DataFrame,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    hours_per_day: float = 8,
    default_hours: float = 1,
) -> DataFrame:
    """Per active task: its rank, the work left, the day it is finished, and whether that is too late.

    Work starts the day after ``as_of``. A finish after the year 9999 counts
    as that year's last day; a task without a due date is never late.
    """
    today = parse_wall_clock(as_of).date()
    last_day = (_dt.date.max - today).days
    left = estimated_hours(F.col("estimated_time"), default_hours) - F.coalesce("logged_hours", F.lit(0.0)).cast(
        "decimal(24,9)"
    )
    active = tasks.where(is_active()).select(
        "owner_id", "request_id", "seq", "task", "priority", "due_at",
        F.greatest(F.lit(0), F.floor(left * 1000 + F.lit("0.5").cast("decimal(2,1)"))).cast("bigint").alias("left"),
    )
    ranked = number_within(active, ["owner_id"], list_order(), list_buckets(), running=["left"])
    days = F.ceil(F.col("running_left") / F.lit(hours_per_day * 1000))
    days = F.least(F.greatest(days, F.lit(1)), F.lit(last_day)).cast("int")
    finish = F.date_add(F.lit(today), days)
    return ranked.select(
        "owner_id",
        "request_id",
        "seq",
        "task",
        "rank",
        F.col("left").alias("remaining_milli_hours"),
        finish.alias("finish_date"),
        F.coalesce(finish > F.col("due_at").cast("date"), F.lit(False)).alias("misses_due"),
    )


WORKLOAD_FORECAST_SQL = f"""
WITH hours AS (
  SELECT *, trim(estimated_time, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS estimate
  FROM todo_tasks WHERE {ACTIVE_SQL}),
remaining AS (
  SELECT *, CAST(greatest(0, floor(round(
           (CASE WHEN regexp_full_match(estimate, '[0-9]{{1,4}}([.][0-9]{{1,3}})?') THEN TRY_CAST(estimate AS DOUBLE)
                 ELSE 1 END - coalesce(logged_hours, 0)) * 1000, 6) + 0.5)) AS BIGINT) AS milli
  FROM hours),
ranked AS (
  SELECT *, CAST(row_number() OVER list AS INTEGER) AS rank,
         DATE '2024-06-30' + CAST(greatest(1, ceil(sum(milli) OVER list / 8000.0)) AS INTEGER) AS finish_date
  FROM remaining
  WINDOW list AS (PARTITION BY owner_id ORDER BY {LIST_ORDER_SQL} ROWS UNBOUNDED PRECEDING))
SELECT owner_id, request_id, seq, task, rank, milli AS remaining_milli_hours, finish_date,
       coalesce(finish_date > CAST(due_at AS DATE), false) AS misses_due
FROM ranked
"""
