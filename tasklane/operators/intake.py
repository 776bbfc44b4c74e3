"""Intake: create commands become task rows.

A command carries a name and a category, plus optional group, sub-group,
link, estimate, priority, due text and recurrence. Repeated deliveries of a
command count once. A command is rejected with the first failing reason:

1. ``bad_due_date``: the due text is neither blank, an alias (today/td,
   tomorrow/tmw, week/wk, any case, outer spaces ignored) nor a real date
   written ``yyyyMMdd`` or ``yyyy-MM-dd``;
2. ``missing_interval``: recurring, with no interval text;
3. ``unexpected_interval``: an interval without recurring;
4. ``bad_interval``: recurring, with an interval that is not a 32-bit integer.

Duplicate names, past dates and any priority are accepted. Accepted commands
become ``Not Started`` rows; recurring ones also become templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.functions.text import parse_int_text, with_due_date
from tasklane.functions.time import cut_to_seconds, epoch_seconds
from tasklane.schema import NOT_STARTED, TASK_COLUMNS, TASK_SCHEMA

ACCEPTED = "accepted"
REJECT_REASONS = ["bad_due_date", "missing_interval", "unexpected_interval", "bad_interval"]


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``.

    A command delivered twice is an identical row, so whole-row ``distinct``
    gives one row per id, as a hash aggregate with a map-side partial step.
    """
    return requests.distinct()


DEDUPE_REQUESTS_SQL = "SELECT DISTINCT * FROM task_requests"


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def _with_due(requests: DataFrame) -> DataFrame:
    """Deduplicated commands with ``due_at`` and ``due_ok``."""
    return with_due_date(dedupe_requests(requests))


def check_requests(requests: DataFrame) -> DataFrame:
    """Deduplicated commands with ``due_at``, ``due_ok``, ``interval_days`` and ``reject_reason``."""
    recurring = F.coalesce(F.col("recurring"), F.lit(False))
    staged = _with_due(requests).withColumn("_interval", parse_int_text(F.col("interval_text")))
    reason = (
        F.when(~F.col("due_ok"), F.lit("bad_due_date"))
        .when(recurring & ~_non_empty(F.col("interval_text")), F.lit("missing_interval"))
        .when(~recurring & _non_empty(F.col("interval_text")), F.lit("unexpected_interval"))
        .when(recurring & F.col("_interval").isNull(), F.lit("bad_interval"))
    )
    return (
        staged.withColumn("reject_reason", reason)
        .withColumn(
            "interval_days",
            F.when(F.col("reject_reason").isNull() & recurring, F.col("_interval")).cast("int"),
        )
        .drop("_interval")
    )


def resolve_due_dates(requests: DataFrame) -> DataFrame:
    """The due timestamp each command asks for; ``due_ok`` is false for unreadable text."""
    return _with_due(requests).select("request_id", "owner_id", "due_text", "due_at", "due_ok")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Each command with its first failing reason (null when accepted)."""
    return check_requests(requests).select(
        "request_id", "owner_id", "reject_reason", "due_at", "interval_days"
    )


def build_tasks(requests: DataFrame, *keep: str) -> DataFrame:
    """Task rows for the accepted commands, with the creation defaults, and the commands' columns ``keep``."""
    created = cut_to_seconds(F.col("requested_at"))
    accepted = check_requests(requests).where(F.col("reject_reason").isNull())
    return accepted.select(
        "owner_id",
        "request_id",
        (-epoch_seconds(created)).alias("seq"),
        "task",
        created.alias("created_at"),
        "category",
        "task_group",
        "subgroup",
        "link",
        F.coalesce(F.col("recurring"), F.lit(False)).alias("recurring"),
        "interval_days",
        "due_at",
        F.coalesce(F.col("priority"), F.lit(1)).alias("priority"),
        F.lit(NOT_STARTED).alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("started_at"),
        "estimated_time",
        F.lit(0.0).alias("logged_hours"),
        F.lit(False).alias("completed"),
        F.lit(None).cast("timestamp_ntz").alias("completed_at"),
        *keep,
    ).select(*[F.col(f.name).cast(f.dataType) for f in TASK_SCHEMA.fields], *keep)


def append_tasks(tasks: DataFrame, requests: DataFrame) -> DataFrame:
    """The task table plus one new row per accepted command; nothing is merged."""
    return tasks.select(*TASK_COLUMNS).unionByName(build_tasks(requests))


def register_templates(templates: DataFrame, requests: DataFrame) -> DataFrame:
    """The templates plus the first row of each accepted recurring command."""
    new = build_tasks(requests).where(F.col("recurring"))
    return templates.select(*TASK_COLUMNS).unionByName(new)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """The rejected commands with their reason, for a quarantine table."""
    return check_requests(requests).where(F.col("reject_reason").isNotNull()).drop(
        "due_at", "due_ok", "interval_days"
    )


def reject_summary(requests: DataFrame) -> DataFrame:
    """Per owner and outcome (a reason or ``accepted``), the number of distinct commands."""
    return (
        check_requests(requests)
        .groupBy(
            "owner_id", F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED)).alias("outcome")
        )
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


# Reference SQL (DuckDB). The checked CTE states the rules once.
_WS = r"[ \t\n\x0B\f\r]"
CHECKED_REQUESTS_SQL = rf"""
WITH r AS (SELECT DISTINCT * FROM task_requests),
t AS (
  SELECT *,
         regexp_replace(due_text, '^{_WS}+|{_WS}+$', '', 'g') AS dt,
         regexp_replace(interval_text, '^{_WS}+|{_WS}+$', '', 'g') AS it,
         coalesce(recurring, false) AS rec
  FROM r),
d AS (
  SELECT *,
    CASE WHEN lower(dt) IN ('today', 'td') THEN CAST(requested_at AS DATE)
         WHEN lower(dt) IN ('tomorrow', 'tmw') THEN CAST(requested_at AS DATE) + 1
         WHEN lower(dt) IN ('week', 'wk') THEN CAST(requested_at AS DATE) + 7
         WHEN regexp_full_match(dt, '[0-9]{{8}}') THEN CAST(try_strptime(dt, '%Y%m%d') AS DATE)
         WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE)
    END AS due_day,
    CASE WHEN regexp_full_match(it, '[+-]?[0-9]+') THEN TRY_CAST(it AS INTEGER) END AS parsed
  FROM t),
e AS (
  SELECT *, (due_text IS NULL OR dt = '' OR due_day IS NOT NULL) AS due_ok FROM d),
checked AS (
  SELECT *,
    CASE WHEN NOT due_ok THEN 'bad_due_date'
         WHEN rec AND (interval_text IS NULL OR interval_text = '') THEN 'missing_interval'
         WHEN NOT rec AND interval_text IS NOT NULL AND interval_text <> '' THEN 'unexpected_interval'
         WHEN rec AND parsed IS NULL THEN 'bad_interval'
    END AS reject_reason,
    CASE WHEN due_ok AND NOT (due_text IS NULL OR dt = '') THEN CAST(due_day AS TIMESTAMP) END AS due_at
  FROM e)
"""

RESOLVE_DUE_DATES_SQL = CHECKED_REQUESTS_SQL + """
SELECT request_id, owner_id, due_text, due_at, due_ok FROM checked
"""

VALIDATE_REQUESTS_SQL = CHECKED_REQUESTS_SQL + """
SELECT request_id, owner_id, reject_reason, due_at,
       CASE WHEN reject_reason IS NULL AND rec THEN parsed END AS interval_days
FROM checked
"""

BUILT_TASKS_SQL = CHECKED_REQUESTS_SQL + """,
built AS (
  SELECT owner_id, request_id,
         -date_diff('second', TIMESTAMP '1970-01-01 00:00:00', date_trunc('second', requested_at)) AS seq,
         task, date_trunc('second', requested_at) AS created_at, category, task_group, subgroup, link,
         rec AS recurring, CASE WHEN rec THEN parsed END AS interval_days, due_at,
         CAST(coalesce(priority, 1) AS INTEGER) AS priority, 'Not Started' AS status,
         CAST(NULL AS TIMESTAMP) AS started_at, estimated_time, CAST(0.0 AS DOUBLE) AS logged_hours,
         false AS completed, CAST(NULL AS TIMESTAMP) AS completed_at
  FROM checked WHERE reject_reason IS NULL)
"""

BUILD_TASKS_SQL = BUILT_TASKS_SQL + "SELECT * FROM built"

APPEND_TASKS_SQL = BUILT_TASKS_SQL + "SELECT * FROM todo_tasks UNION ALL SELECT * FROM built"

REGISTER_TEMPLATES_SQL = (
    BUILT_TASKS_SQL + "SELECT * FROM todo_templates UNION ALL SELECT * FROM built WHERE recurring"
)

REJECT_SUMMARY_SQL = CHECKED_REQUESTS_SQL + """
SELECT owner_id, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS n_requests
FROM checked GROUP BY owner_id, coalesce(reject_reason, 'accepted')
"""
