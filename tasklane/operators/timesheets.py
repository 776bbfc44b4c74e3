"""Timesheets as they stood at midnight, against what late clicks made of them.

A day's timesheet is published at its end from the clicks received by then.
A click that arrives later can add an interval, move one, or - a late
complete - take one away. Replaying the whole log once per day would cost the
log's length times its days. Instead, each pair carries one line per day: the
last click before that day, and whether the task was complete, as known at
the day's end. Only the day's own clicks are then replayed on top of it.

A complete received on its own day was known to every timesheet from then on,
so whatever was clicked after it is dropped before anything is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklane.functions.order import click_order, day_number
from tasklane.functions.time import cut_to_seconds, micros_between, milli_hours
from tasklane.operators.lifecycle import SEEDS_SQL, WORK_SESSIONS_SQL, pair_cutoffs, standing_clicks, work_sessions
from tasklane.schema import ACTIONS, COMPLETE, PAIR, PAUSE, START


def published_sessions(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Work intervals as known at the end of the day they end on: owner_id, work_date, milli_hours."""
    seen = day_number(F.col("received_at"))
    punctual = actions.where(F.col("ts").isNotNull() & (seen <= day_number(F.col("ts"))))
    # Late clicks and those without a time are left in, though they close no interval here: all
    # that reads the log, work_sessions too, then starts from the same rows and shares their shuffle.
    clicks = standing_clicks(actions.where(F.col("action").isin(*ACTIONS)), pair_cutoffs(tasks, punctual)).select(
        *PAIR, "action_id", "ts", "action", "day", seen.alias("seen"), (seen <= F.col("day")).alias("in_time"),
        "seed_running", "seed_started_at",
    )
    # A click is history from the day after it, or from the day it was received if that is later; without a time, never.
    history = F.when(
        F.col("ts").isNotNull(),
        F.struct(
            F.greatest(F.col("day") + 1, F.col("seen")).alias("day"),
            F.struct("ts", "action_id", "action").alias("last"),
            (F.col("action") == COMPLETE).alias("done"),
        ),
    )
    asked = F.when(F.col("in_time"), F.struct("day", F.lit(None).alias("last"), F.lit(False).alias("done")))
    lines = clicks.select(*PAIR, F.explode(F.array_compact(F.array(history, asked))).alias("x"))
    up_to_day = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = (
        lines.groupBy(*PAIR, F.col("x.day").alias("day"))
        .agg(F.max("x.last").alias("last"), F.max("x.done").alias("done"))
        .select(*PAIR, "day", F.max("last").over(up_to_day).alias("last"), F.max("done").over(up_to_day).alias("done"))
        .where(~F.col("done"))
    )
    in_day = Window.partitionBy(*PAIR, "day", "in_time").orderBy(*click_order())
    earlier = in_day.rowsBetween(Window.unboundedPreceding, -1)
    replayed = clicks.join(known, [*PAIR, "day"]).select(
        "*",
        F.coalesce(F.lag(F.struct("ts", "action_id", "action")).over(in_day), "last").alias("before"),
        F.coalesce(F.max(F.col("action") == COMPLETE).over(earlier), F.lit(False)).alias("over"),
    )
    running = F.when(F.col("before").isNull() & F.col("seed_running"), F.col("seed_started_at")).when(
        F.col("before.action") == START, cut_to_seconds(F.col("before.ts"))
    )
    timer = F.when(F.col("in_time"), running)
    return (
        replayed.where(~F.col("over") & F.col("action").isin(PAUSE, COMPLETE))
        .select("owner_id", F.col("ts").cast("date").alias("work_date"), milli_hours(timer, F.col("ts")).alias("milli_hours"))
        .where("milli_hours IS NOT NULL")
    )


def timesheet_corrections(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Owners' days whose published total differs from the final one."""
    final = work_sessions(tasks, actions).select(
        "owner_id", F.col("end_at").cast("date").alias("work_date"), F.lit(0).alias("published"), F.col("milli_hours").alias("final")
    )
    published = published_sessions(tasks, actions).select(
        "owner_id", "work_date", F.col("milli_hours").alias("published"), F.lit(0).alias("final")
    )
    return (
        final.unionByName(published)
        .groupBy("owner_id", "work_date")
        .agg(F.sum("published").alias("published_milli_hours"), F.sum("final").alias("final_milli_hours"))
        .where("published_milli_hours <> final_milli_hours")
    )


# One replay per day, over the clicks received by its end, and a last one over all clicks.
TIMESHEET_CORRECTIONS_SQL = f"""
WITH {SEEDS_SQL},
versions AS (SELECT DISTINCT CAST(ts AS DATE) AS version FROM task_actions UNION ALL SELECT NULL),
known AS (
  SELECT v.version, c.*, s.seed_running, s.seed_started_at
  FROM clicks c JOIN seeds s ON s.owner_id = c.owner_id AND s.task = c.task
  JOIN versions v ON v.version IS NULL OR c.received_at < v.version + INTERVAL 1 DAY
  WHERE c.action IN ('start', 'pause', 'complete')),
ordered AS (
  SELECT *, lag(action) OVER w AS prev_action, lag(ts) OVER w AS prev_ts, row_number() OVER w AS n,
         coalesce(bool_or(action = 'complete') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS done
  FROM known WINDOW w AS (PARTITION BY version, owner_id, task ORDER BY ts, action_id)),
timers AS (
  SELECT *, CAST(ts AS DATE) AS work_date,
         CASE WHEN n = 1 AND seed_running THEN seed_started_at
              WHEN prev_action = 'start' THEN date_trunc('second', prev_ts) END AS timer
  FROM ordered WHERE NOT done AND action <> 'start'),
totals AS (
  SELECT owner_id, work_date,
         coalesce(sum(milli) FILTER (WHERE version = work_date), 0) AS published_milli_hours,
         coalesce(sum(milli) FILTER (WHERE version IS NULL), 0) AS final_milli_hours
  FROM (SELECT *, greatest(0, (date_diff('microsecond', timer, ts) + 1800000) // 3600000) AS milli
        FROM timers WHERE timer IS NOT NULL)
  GROUP BY owner_id, work_date)
SELECT * FROM totals WHERE published_milli_hours <> final_milli_hours
"""


def overlapping_timers(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Days on which an owner's timers ran on several names at once.

    Work intervals are split at midnight. A sweep over their ends, with +1 for
    a start and -1 for an end, gives how many names are timed between any two.
    """
    start, end = F.col("start_at"), F.col("end_at")
    days = F.explode(F.sequence(start.cast("date"), end.cast("date"))).alias("work_date")
    midnight, next_midnight = (F.date_add("work_date", k).cast("timestamp_ntz") for k in (0, 1))
    parts = (
        work_sessions(tasks, actions)
        .where(start < end)
        .select(*PAIR, start, end, days)
        .select(*PAIR, "work_date", F.greatest(start, midnight).alias("start_at"), F.least(end, next_midnight).alias("end_at"))
    )
    # A timer starts on a whole second, so it may reach back into the last interval of its own name.
    name = Window.partitionBy(*PAIR, "work_date").orderBy("start_at", "end_at")
    before = F.max("end_at").over(name.rowsBetween(Window.unboundedPreceding, -1))
    apart = parts.withColumn("_before", before).withColumn("start_at", F.greatest("start_at", "_before")).where(start < end)

    ends = F.array(F.struct(start.alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step")))
    day = Window.partitionBy("owner_id", "work_date").orderBy("at")
    swept = (
        apart.select("owner_id", "work_date", F.inline(ends))
        .groupBy("owner_id", "work_date", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("names", F.sum("step").over(day))
        .withColumn("micros", micros_between(F.col("at"), F.lead("at").over(day)))
    )
    return (
        swept.groupBy("owner_id", "work_date")
        .agg(
            F.sum(F.when(F.col("names") > 0, F.col("micros"))).alias("worked_micros"),
            F.sum(F.when(F.col("names") > 1, F.col("micros"))).alias("overlap_micros"),
            F.max("names").alias("max_names"),
        )
        .where("max_names > 1")
    )


# Counts the names timed in each stretch between two neighbouring ends, one stretch at a time.
OVERLAPPING_TIMERS_SQL = f"""
WITH sessions AS ({WORK_SESSIONS_SQL}),
parts AS (
  SELECT owner_id, task, CAST(d AS DATE) AS work_date, greatest(start_at, d) AS s, least(end_at, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', start_at), end_at, INTERVAL 1 DAY)) AS d
        FROM sessions WHERE start_at < end_at)),
ends AS (SELECT owner_id, work_date, s AS t FROM parts UNION SELECT owner_id, work_date, e FROM parts),
stretches AS (SELECT *, lead(t) OVER (PARTITION BY owner_id, work_date ORDER BY t) AS u FROM ends),
timed AS (
  SELECT x.owner_id, x.work_date, t, epoch_us(u) - epoch_us(t) AS micros, count(DISTINCT task) AS names
  FROM stretches x JOIN parts p ON p.owner_id = x.owner_id AND p.work_date = x.work_date AND s <= t AND e >= u
  GROUP BY ALL)
SELECT owner_id, work_date, CAST(sum(micros) AS BIGINT) AS worked_micros,
       CAST(sum(micros) FILTER (WHERE names > 1) AS BIGINT) AS overlap_micros, max(names) AS max_names
FROM timed GROUP BY owner_id, work_date HAVING max(names) > 1
"""
