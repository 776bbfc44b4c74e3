"""Time tracking: start, pause and complete clicks applied to the task table.

A click names a task by (owner, name) and changes every active row of that
pair together. Logged time comes from the timer of the pair's first active
row in file order (the seed): a pause, or a complete with ``accrue``, closes
the running interval and adds its length, rounded half up to thousandths of
an hour, to every active row of the pair. A start resets the timer, losing
any running time. Nothing after a pair's first complete applies.

The replay of a whole click log never sends a whole pair to one task: clicks
are numbered per pair and day, and each is handed the one before it (see :mod:`tasklane.operators.sequence`), and the
per-pair results are plain aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklane.functions.order import click_order, click_order_key, day_number, file_order_key, is_active
from tasklane.functions.time import add_milli_hours, cut_to_seconds, milli_hours
from tasklane.operators.backlog import ACTIVE_SQL, FILE_ORDER_SQL
from tasklane.operators.sequence import number_within
from tasklane.schema import (
    ACTIONS,
    COMPLETE,
    COMPLETED,
    HIATUS,
    IN_PROGRESS,
    PAIR,
    PAUSE,
    ROW_KEY,
    START,
    TASK_COLUMNS,
)

CLICK_COLUMNS = ["action_id", "owner_id", "ts", "task", "action", "received_at"]


def dedupe_actions(actions: DataFrame, *more: str) -> DataFrame:
    """One row per ``action_id``, with the click's columns and any ``more`` that its copies agree on.

    A click delivered twice is an identical row, so whole-row ``distinct``
    gives one row per id; it plans as a hash aggregate with a map-side
    partial step, where ``dropDuplicates`` on the id would sort the wide
    rows to pick a first value per column.
    """
    return actions.select(*CLICK_COLUMNS, *more).distinct()


DEDUPE_ACTIONS_SQL = (
    "SELECT DISTINCT action_id, owner_id, ts, task, action, received_at FROM task_actions"
)


def pair_seeds(tasks: DataFrame) -> DataFrame:
    """Per pair with active rows: whether its first active row's timer runs, and since when."""
    seed = F.min_by(F.struct("status", "started_at"), file_order_key())
    return (
        tasks.where(is_active())
        .groupBy(*PAIR)
        .agg(seed.alias("_seed"))
        .select(
            *PAIR,
            (
                F.col("_seed.status").eqNullSafe(F.lit(IN_PROGRESS))
                & F.col("_seed.started_at").isNotNull()
            ).alias("seed_running"),
            F.col("_seed.started_at").alias("seed_started_at"),
        )
    )


# The columns a click can change; every other column passes through.
MUTABLE = ["status", "started_at", "logged_hours", "completed", "completed_at"]


def apply_pair_updates(tasks: DataFrame, updates: DataFrame, flag_changes: bool = False) -> DataFrame:
    """Apply per-pair updates to the active rows of each pair; other rows pass unchanged.

    ``updates`` holds one row per pair with ``new_status``, ``new_started_at``
    (null keeps the row's own), ``set_completed``, ``new_completed_at``,
    ``add_hours`` (whether to recompute hours) and ``added`` thousandths.
    With ``flag_changes``, a boolean ``changed`` tells whether any column of
    the row differs from its stored value (nulls equal to nulls).
    """
    u = updates.select(
        F.col("owner_id").alias("_u_owner"),
        F.col("task").alias("_u_task"),
        "new_status",
        "new_started_at",
        "set_completed",
        "new_completed_at",
        "add_hours",
        "added",
    )
    j = tasks.join(
        u, (tasks["owner_id"] == u["_u_owner"]) & (tasks["task"] == u["_u_task"]), "left"
    )
    hit = F.col("_u_owner").isNotNull() & is_active()
    done = hit & F.col("set_completed")
    out = {c: F.col(c) for c in TASK_COLUMNS}
    out["status"] = F.when(hit, F.col("new_status")).otherwise(F.col("status"))
    out["started_at"] = F.when(hit & F.col("new_started_at").isNotNull(), F.col("new_started_at")).otherwise(
        F.col("started_at")
    )
    out["completed"] = F.when(done, F.lit(True)).otherwise(F.col("completed"))
    out["completed_at"] = F.when(done, F.col("new_completed_at")).otherwise(F.col("completed_at"))
    out["logged_hours"] = F.when(
        hit & F.col("add_hours"), add_milli_hours(F.col("logged_hours"), F.col("added"))
    ).otherwise(F.col("logged_hours"))
    cols = [out[c].alias(c) for c in TASK_COLUMNS]
    if not flag_changes:
        return j.select(*cols)
    staged = j.select(*cols, *[F.col(c).alias(f"_old_{c}") for c in MUTABLE])
    changed = F.lit(False)
    for c in MUTABLE:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return staged.select(*TASK_COLUMNS, changed.alias("changed"))


def _first_click(actions: DataFrame, kind: str) -> DataFrame:
    """The earliest click of one kind per pair, by (ts, action_id). Repeats do not matter."""
    return (
        actions.where(F.col("action") == F.lit(kind))
        .groupBy(*PAIR)
        .agg(F.min(click_order_key()).alias("_first"))
        .select(*PAIR, F.col("_first.ts").alias("click_ts"))
    )


def start_tasks(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply each pair's earliest start: active rows go In Progress with a fresh timer."""
    clicks = _first_click(actions, START)
    updates = clicks.select(
        *PAIR,
        F.lit(IN_PROGRESS).alias("new_status"),
        cut_to_seconds(F.col("click_ts")).alias("new_started_at"),
        F.lit(False).alias("set_completed"),
        F.lit(None).cast("timestamp_ntz").alias("new_completed_at"),
        F.lit(False).alias("add_hours"),
        F.lit(0).cast("bigint").alias("added"),
    )
    return apply_pair_updates(tasks, updates)


def _stop_tasks(tasks: DataFrame, actions: DataFrame, kind: str, accrue: bool) -> DataFrame:
    clicks = _first_click(actions, kind).join(pair_seeds(tasks), PAIR, "inner")
    counts = F.col("seed_running") & F.lit(accrue or kind == PAUSE)
    updates = clicks.select(
        *PAIR,
        F.lit(HIATUS if kind == PAUSE else COMPLETED).alias("new_status"),
        F.lit(None).cast("timestamp_ntz").alias("new_started_at"),
        F.lit(kind == COMPLETE).alias("set_completed"),
        cut_to_seconds(F.col("click_ts")).alias("new_completed_at"),
        counts.alias("add_hours"),
        F.when(counts, milli_hours(F.col("seed_started_at"), F.col("click_ts"))).alias("added"),
    )
    return apply_pair_updates(tasks, updates)


def pause_tasks(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply each pair's earliest pause: active rows go to Hiatus and gain the running time."""
    return _stop_tasks(tasks, actions, PAUSE, True)


def complete_tasks(tasks: DataFrame, actions: DataFrame, accrue: bool = True) -> DataFrame:
    """Apply each pair's earliest complete: active rows become Completed."""
    return _stop_tasks(tasks, actions, COMPLETE, accrue)


def pair_cutoffs(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Per pair with active rows: the seed timer and the first complete click, if any."""
    first_complete = (
        actions.where(F.col("action") == F.lit(COMPLETE))
        .groupBy(*PAIR)
        .agg(F.min(click_order_key()).alias("cutoff"))
    )
    return pair_seeds(tasks).join(first_complete, PAIR, "left")


def standing_clicks(actions: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Distinct clicks of pairs in ``cutoffs``, up to each pair's cutoff, with their ``day`` and the pair's seed.

    Clicks that cannot count are dropped before repeats are merged, so they are
    moved once at most. The rest are dealt out by pair and day: all that reads
    them shares that one shuffle, and a much clicked name is spread over its days.
    """
    known = actions.select(*CLICK_COLUMNS).join(cutoffs, PAIR)
    standing = known.where(F.col("cutoff").isNull() | (click_order_key() <= F.col("cutoff")))
    dealt = standing.withColumn("day", day_number(F.col("ts"))).repartition(*PAIR, "day")
    return dedupe_actions(dealt, "day", "seed_running", "seed_started_at")


def applied_clicks(tasks: DataFrame, actions: DataFrame, accrue: bool = True) -> DataFrame:
    """Every click that takes effect, numbered per pair, with the time it logs.

    Only start, pause and complete clicks take part; any other action is
    not a step of the sequence and is skipped.

    Columns: the click, ``n`` (1.. per pair in (ts, action_id) order),
    ``timer`` (start of the interval a pause or complete closes, else null)
    and ``milli`` (thousandths of an hour it adds, else null).
    """
    clicks = standing_clicks(actions.where(F.col("action").isin(*ACTIONS)), pair_cutoffs(tasks, actions))
    with_prev = number_within(
        clicks.select("owner_id", "task", "action_id", "ts", "action", "day", "seed_running", "seed_started_at"),
        PAIR,
        click_order(),
        [F.col("day")],
        "n",
        previous=["action", "ts"],
        order_key=click_order_key(),
    )
    closes = F.col("action").isin(PAUSE, COMPLETE)
    counts = closes & (F.lit(accrue) | (F.col("action") == F.lit(PAUSE)))
    timer = (
        F.when((F.col("n") == 1) & F.col("seed_running"), F.col("seed_started_at"))
        .when(F.col("prev_action") == F.lit(START), cut_to_seconds(F.col("prev_ts")))
    )
    return (
        with_prev.select(
            "owner_id", "task", "action_id", "ts", "action", "n", F.when(counts, timer).alias("timer")
        )
        .withColumn("milli", F.when(F.col("timer").isNotNull(), milli_hours(F.col("timer"), F.col("ts"))))
    )


def replay_updates(tasks: DataFrame, actions: DataFrame, accrue: bool = True) -> DataFrame:
    """Per clicked pair: final status, last timer, completion and total time added."""
    applied = applied_clicks(tasks, actions, accrue)
    is_start = F.col("action") == F.lit(START)
    is_complete = F.col("action") == F.lit(COMPLETE)
    # Fixed-width values only, so Spark can aggregate with a hash table.
    code = F.when(is_start, F.lit(0)).when(F.col("action") == F.lit(PAUSE), F.lit(1)).otherwise(F.lit(2))
    agg = applied.groupBy(*PAIR).agg(
        F.max_by(code, F.col("n")).alias("_last_code"),
        F.max_by(F.when(is_start, cut_to_seconds(F.col("ts"))), F.when(is_start, F.col("n"))).alias(
            "new_started_at"
        ),
        F.max(F.when(is_complete, cut_to_seconds(F.col("ts")))).alias("new_completed_at"),
        F.coalesce(F.sum("milli"), F.lit(0)).cast("bigint").alias("added"),
    ).withColumn(
        "last_action",
        F.when(F.col("_last_code") == 0, F.lit(START))
        .when(F.col("_last_code") == 1, F.lit(PAUSE))
        .otherwise(F.lit(COMPLETE)),
    )
    return agg.select(
        *PAIR,
        F.when(F.col("last_action") == F.lit(START), F.lit(IN_PROGRESS))
        .when(F.col("last_action") == F.lit(PAUSE), F.lit(HIATUS))
        .otherwise(F.lit(COMPLETED))
        .alias("new_status"),
        "new_started_at",
        (F.col("last_action") == F.lit(COMPLETE)).alias("set_completed"),
        "new_completed_at",
        F.lit(True).alias("add_hours"),
        "added",
    )


def replay_actions(tasks: DataFrame, actions: DataFrame, accrue: bool = True) -> DataFrame:
    """The task table after applying a whole click log in time order."""
    return apply_pair_updates(tasks, replay_updates(tasks, actions, accrue))


def work_sessions(tasks: DataFrame, actions: DataFrame, accrue: bool = True) -> DataFrame:
    """Each closed work interval: from its timer to the pause or complete that ends it."""
    applied = applied_clicks(tasks, actions, accrue)
    return applied.where(F.col("milli").isNotNull()).select(
        F.col("action_id").alias("end_action_id"),
        "owner_id",
        "task",
        F.col("timer").alias("start_at"),
        F.col("ts").alias("end_at"),
        F.col("action").alias("end_action"),
        F.col("milli").alias("milli_hours"),
    )


def daily_timesheet(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Thousandths of an hour worked per owner and calendar day of the closing click."""
    return (
        work_sessions(tasks, actions)
        .groupBy("owner_id", F.col("end_at").cast("date").alias("work_date"))
        .agg(
            F.sum("milli_hours").cast("bigint").alias("milli_hours"),
            F.count(F.lit(1)).alias("n_intervals"),
        )
    )


def timesheet_by_category(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """The daily timesheet split by category, that of the row whose timer counts."""
    category = F.min_by(F.col("category"), file_order_key()).alias("category")
    categories = tasks.where(is_active()).groupBy(*PAIR).agg(category)
    return (
        work_sessions(tasks, actions)
        .join(categories, PAIR)
        .groupBy("owner_id", "category", F.col("end_at").cast("date").alias("work_date"))
        .agg(
            F.sum("milli_hours").cast("bigint").alias("milli_hours"),
            F.count(F.lit(1)).alias("n_intervals"),
        )
    )


def unmatched_actions(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Clicks that change nothing: no active row of their pair, or after its first complete."""
    clicks = dedupe_actions(actions)
    cut = pair_cutoffs(tasks, actions).select(*PAIR, F.lit(True).alias("_has_active"), "cutoff")
    j = clicks.join(cut, PAIR, "left")
    reason = F.when(F.col("_has_active").isNull(), F.lit("no_active_task")).when(
        F.col("cutoff").isNotNull() & (click_order_key() > F.col("cutoff")), F.lit("after_complete")
    )
    return j.select("action_id", "owner_id", "task", "action", "ts", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def validate_actions(actions: DataFrame) -> DataFrame:
    """Distinct clicks that cannot be applied, with the first rule they break."""
    rule = (
        F.when(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), F.lit("bad_action"))
        .when(
            F.col("owner_id").isNull() | F.col("task").isNull() | F.col("ts").isNull(),
            F.lit("missing_field"),
        )
        .when(F.col("received_at") < F.col("ts"), F.lit("received_before_event"))
    )
    return (
        dedupe_actions(actions)
        .select("action_id", "owner_id", rule.alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def valid_actions(actions: DataFrame) -> DataFrame:
    """Distinct clicks that pass every rule of :func:`validate_actions`."""
    bad = validate_actions(actions).select("action_id")
    return dedupe_actions(actions).join(bad, "action_id", "left_anti").select(*CLICK_COLUMNS)


def changed_task_rows(tasks: DataFrame, actions: DataFrame) -> DataFrame:
    """Rows whose replayed form differs from the stored one: the change set of an upsert."""
    flagged = apply_pair_updates(tasks, replay_updates(tasks, actions), flag_changes=True)
    return flagged.where(F.col("changed")).select(*TASK_COLUMNS)


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace each stored row whose (owner, request, seq) has a changed version."""
    ch = changes.select(*[F.col(c).alias(f"_new_{c}") for c in TASK_COLUMNS])
    j = stored.join(ch, [stored[k].eqNullSafe(ch[f"_new_{k}"]) for k in ROW_KEY], "left")
    hit = F.col("_new_owner_id").isNotNull()
    return j.select(
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in TASK_COLUMNS]
    )


# Reference SQL (DuckDB): the same rules written with per-pair windows.
SEEDS_SQL = f"""
clicks AS (SELECT DISTINCT * FROM task_actions),
seeds AS (
  SELECT owner_id, task,
         (status = 'In Progress' AND started_at IS NOT NULL) IS TRUE AS seed_running,
         started_at AS seed_started_at
  FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, task ORDER BY {FILE_ORDER_SQL}) AS rn
        FROM todo_tasks WHERE {ACTIVE_SQL})
  WHERE rn = 1)
"""


def _timeline_sql(accrue: bool) -> str:
    acc = "true" if accrue else "false"
    return f"""
WITH {SEEDS_SQL},
c1 AS (
  SELECT c.*, s.seed_running, s.seed_started_at,
         row_number() OVER (PARTITION BY c.owner_id, c.task ORDER BY c.ts, c.action_id) AS n
  FROM clicks c JOIN seeds s ON s.owner_id = c.owner_id AND s.task = c.task
  WHERE c.action IN ('start', 'pause', 'complete')),
c2 AS (
  SELECT *, min(CASE WHEN action = 'complete' THEN n END)
              OVER (PARTITION BY owner_id, task) AS first_complete
  FROM c1),
c3 AS (
  SELECT *, lag(action) OVER (PARTITION BY owner_id, task ORDER BY n) AS prev_action,
            lag(ts) OVER (PARTITION BY owner_id, task ORDER BY n) AS prev_ts
  FROM c2 WHERE first_complete IS NULL OR n <= first_complete),
c4 AS (
  SELECT *,
    CASE WHEN action IN ('pause', 'complete') AND (action = 'pause' OR {acc}) THEN
      CASE WHEN n = 1 AND seed_running THEN seed_started_at
           WHEN prev_action = 'start' THEN date_trunc('second', prev_ts) END
    END AS timer
  FROM c3),
timeline AS (
  SELECT *, CASE WHEN timer IS NOT NULL THEN
              greatest(0, (date_diff('microsecond', timer, ts) + 1800000) // 3600000) END AS milli
  FROM c4)
"""


def _replay_sql(accrue: bool) -> str:
    return _timeline_sql(accrue) + f""",
agg AS (
  SELECT owner_id, task,
         arg_max(action, n) AS last_action,
         arg_max(date_trunc('second', ts), n) FILTER (WHERE action = 'start') AS new_started_at,
         max(date_trunc('second', ts)) FILTER (WHERE action = 'complete') AS new_completed_at,
         CAST(coalesce(sum(milli), 0) AS BIGINT) AS added
  FROM timeline GROUP BY owner_id, task),
replayed AS (
  SELECT owner_id, request_id, seq, task, created_at, category, task_group, subgroup,
         link, recurring, interval_days, due_at, priority,
         CASE WHEN hit THEN CASE last_action WHEN 'start' THEN 'In Progress' WHEN 'pause' THEN 'Hiatus'
                                 ELSE 'Completed' END ELSE status END AS status,
         CASE WHEN hit AND new_started_at IS NOT NULL THEN new_started_at ELSE started_at END AS started_at,
         estimated_time,
         CASE WHEN hit THEN (round(logged_hours * 1000) + added) / 1000 ELSE logged_hours END AS logged_hours,
         CASE WHEN hit AND last_action = 'complete' THEN true ELSE completed END AS completed,
         CASE WHEN hit AND last_action = 'complete' THEN new_completed_at ELSE completed_at END AS completed_at
  FROM (SELECT t.*, a.owner_id IS NOT NULL AND t.{ACTIVE_SQL} AS hit, a.last_action, a.new_started_at,
               a.new_completed_at, a.added
        FROM todo_tasks t LEFT JOIN agg a ON a.owner_id = t.owner_id AND a.task = t.task))
"""


REPLAY_ACTIONS_SQL = _replay_sql(True) + "SELECT * FROM replayed"

WORK_SESSIONS_SQL = _timeline_sql(True) + """
SELECT action_id AS end_action_id, owner_id, task, timer AS start_at, ts AS end_at,
       action AS end_action, CAST(milli AS BIGINT) AS milli_hours
FROM timeline WHERE milli IS NOT NULL
"""

DAILY_TIMESHEET_SQL = _timeline_sql(True) + """
SELECT owner_id, CAST(ts AS DATE) AS work_date, CAST(sum(milli) AS BIGINT) AS milli_hours,
       count(*) AS n_intervals
FROM timeline WHERE milli IS NOT NULL GROUP BY owner_id, CAST(ts AS DATE)
"""

TIMESHEET_BY_CATEGORY_SQL = _timeline_sql(True) + f""", first_rows AS (
  SELECT owner_id, task, category FROM todo_tasks WHERE {ACTIVE_SQL}
  QUALIFY row_number() OVER (PARTITION BY owner_id, task ORDER BY {FILE_ORDER_SQL}) = 1)
SELECT t.owner_id, f.category, CAST(t.ts AS DATE) AS work_date, CAST(sum(t.milli) AS BIGINT) AS milli_hours,
       count(*) AS n_intervals
FROM timeline t JOIN first_rows f ON f.owner_id = t.owner_id AND f.task = t.task
WHERE t.milli IS NOT NULL GROUP BY t.owner_id, f.category, CAST(t.ts AS DATE)
"""

CHANGED_TASK_ROWS_SQL = _replay_sql(True) + """
SELECT n.* FROM replayed n JOIN todo_tasks o
  ON n.owner_id = o.owner_id AND n.request_id = o.request_id AND n.seq = o.seq
WHERE n.status IS DISTINCT FROM o.status OR n.started_at IS DISTINCT FROM o.started_at
   OR n.logged_hours IS DISTINCT FROM o.logged_hours OR n.completed IS DISTINCT FROM o.completed
   OR n.completed_at IS DISTINCT FROM o.completed_at
"""

UNMATCHED_ACTIONS_SQL = f"""
WITH {SEEDS_SQL},
cut AS (
  SELECT owner_id, task, min((ts, action_id)) AS cutoff FROM task_actions
  WHERE action = 'complete' GROUP BY owner_id, task)
SELECT * FROM (
  SELECT c.action_id, c.owner_id, c.task, c.action, c.ts,
         CASE WHEN s.owner_id IS NULL THEN 'no_active_task'
              WHEN k.cutoff IS NOT NULL AND (c.ts, c.action_id) > k.cutoff THEN 'after_complete' END AS reason
  FROM clicks c
  LEFT JOIN seeds s ON s.owner_id = c.owner_id AND s.task = c.task
  LEFT JOIN cut k ON k.owner_id = c.owner_id AND k.task = c.task)
WHERE reason IS NOT NULL
"""

VALIDATE_ACTIONS_SQL = """
SELECT * FROM (
  SELECT action_id, owner_id,
         CASE WHEN action IS NULL OR action NOT IN ('start', 'pause', 'complete') THEN 'bad_action'
              WHEN owner_id IS NULL OR task IS NULL OR ts IS NULL THEN 'missing_field'
              WHEN received_at < ts THEN 'received_before_event' END AS rule
  FROM (SELECT DISTINCT * FROM task_actions))
WHERE rule IS NOT NULL
"""


def _single_sql(kind: str, accrue: bool = True) -> str:
    first = f"""
first AS (
  SELECT owner_id, task, ts AS click_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_id, task ORDER BY ts, action_id) AS rn
    FROM task_actions WHERE action = '{kind}') WHERE rn = 1)"""
    if kind == "start":
        return f"""
WITH {first.strip()}
SELECT t.owner_id, t.request_id, t.seq, t.task, t.created_at, t.category, t.task_group, t.subgroup,
       t.link, t.recurring, t.interval_days, t.due_at, t.priority,
       CASE WHEN hit THEN 'In Progress' ELSE t.status END AS status,
       CASE WHEN hit THEN date_trunc('second', t.click_ts) ELSE t.started_at END AS started_at,
       t.estimated_time, t.logged_hours, t.completed, t.completed_at
FROM (SELECT t.*, f.owner_id IS NOT NULL AND t.{ACTIVE_SQL} AS hit, f.click_ts FROM todo_tasks t
      LEFT JOIN first f ON f.owner_id = t.owner_id AND f.task = t.task) t
"""
    new_status = "Hiatus" if kind == "pause" else "Completed"
    counts = "s.seed_running" if (kind == "pause" or accrue) else "false"
    done = "true" if kind == "complete" else "false"
    return f"""
WITH {SEEDS_SQL},{first}
SELECT t.owner_id, t.request_id, t.seq, t.task, t.created_at, t.category, t.task_group, t.subgroup,
       t.link, t.recurring, t.interval_days, t.due_at, t.priority,
       CASE WHEN hit THEN '{new_status}' ELSE t.status END AS status,
       t.started_at, t.estimated_time,
       CASE WHEN hit AND counting THEN (round(t.logged_hours * 1000)
            + greatest(0, (date_diff('microsecond', seed_started_at, click_ts) + 1800000) // 3600000)) / 1000
            ELSE t.logged_hours END AS logged_hours,
       CASE WHEN hit AND {done} THEN true ELSE t.completed END AS completed,
       CASE WHEN hit AND {done} THEN date_trunc('second', click_ts) ELSE t.completed_at END AS completed_at
FROM (SELECT t.*, s.owner_id IS NOT NULL AND t.{ACTIVE_SQL} AS hit, {counts} AS counting,
             s.seed_started_at, f.click_ts
      FROM todo_tasks t
      LEFT JOIN first f ON f.owner_id = t.owner_id AND f.task = t.task
      LEFT JOIN seeds s ON s.owner_id = f.owner_id AND s.task = f.task) t
"""


START_TASKS_SQL = _single_sql("start")
PAUSE_TASKS_SQL = _single_sql("pause")
COMPLETE_TASKS_SQL = _single_sql("complete")
