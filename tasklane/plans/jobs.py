"""Jobs that read stored tables, compute, and write new tables.

Every job takes its input and output locations as arguments, writes to
locations other than its inputs, takes times as arguments (it never reads
the clock) and gives the same tables when re-run on the same inputs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.functions.time import parse_day
from tasklane.operators import archive, history, insights, intake, lifecycle, recovery, recurrence, reports, timeline
from tasklane.schema import ACTION_SCHEMA, TASK_COLUMNS, TASK_SCHEMA
from tasklane.sources import fs, versioned
from tasklane.sources import tables as tb


def keep_apart(path: str, *inputs: str) -> None:
    """Refuse an output location that holds, or lies in, a table the job reads."""
    for source in inputs:
        if tb.same_location(source, path):
            raise ValueError(f"refusing to write {path}: the job reads {source}")


def write_table(df: DataFrame, path: str, *inputs: str) -> None:
    """Write a whole output table, replacing a previous run's output at ``path``.

    ``inputs`` are the locations the job reads; writing into one of them is
    refused, since Spark would delete the input before reading it.
    """
    keep_apart(path, *inputs)
    df.write.mode("overwrite").parquet(path)


def save_table_job(spark: SparkSession, tasks_path: str, out_path: str) -> DataFrame:
    """Persist the whole task table to a new location and return what was written."""
    return tb.save_and_reload(spark, tb.load_tasks(spark, tasks_path), out_path)


def intake_job(
    spark: SparkSession,
    tasks_path: str,
    templates_path: str,
    requests_path: str,
    out_root: str,
) -> DataFrame:
    """Whole intake: dedupe commands, quarantine rejects, append tasks and templates.

    Writes ``rejected_requests``, ``tasks`` and ``templates`` under
    ``out_root``. No write depends on another: all are tried, then what failed
    is raised. Returns the new task table.
    """
    requests = tb.load_requests(spark, requests_path)
    inputs = (tasks_path, templates_path, requests_path)
    outputs = {
        "rejected_requests": lambda: intake.rejected_requests(requests),
        "tasks": lambda: intake.append_tasks(tb.load_tasks(spark, tasks_path), requests),
        "templates": lambda: intake.register_templates(tb.load_templates(spark, templates_path), requests),
    }
    failed = []
    for name, build in outputs.items():
        try:
            write_table(build(), f"{out_root}/{name}", *inputs)
        except Exception as exc:
            failed.append(exc)
    if failed:
        raise failed[0] if len(failed) == 1 else ExceptionGroup("intake writes failed", failed)
    return spark.read.schema(TASK_SCHEMA).parquet(f"{out_root}/tasks")


def apply_actions_job(
    spark: SparkSession, tasks_path: str, actions_path: str, out_root: str
) -> DataFrame:
    """Replay a click log onto a snapshot; quarantine clicks that change nothing.

    Writes ``unmatched_actions`` and the new snapshot ``tasks`` under
    ``out_root`` and returns the new snapshot.
    """
    tasks = tb.load_tasks(spark, tasks_path)
    actions = spark.read.schema(ACTION_SCHEMA).parquet(actions_path)
    write_table(lifecycle.unmatched_actions(tasks, actions), f"{out_root}/unmatched_actions", tasks_path, actions_path)
    write_table(lifecycle.replay_actions(tasks, actions), f"{out_root}/tasks", tasks_path, actions_path)
    return spark.read.schema(TASK_SCHEMA).parquet(f"{out_root}/tasks")


def task_list_job(spark: SparkSession, tasks_path: str, out_path: str) -> DataFrame:
    """Render each owner's first nine active tasks into the list table."""
    write_table(reports.task_list(tb.load_tasks(spark, tasks_path)), out_path, tasks_path)
    return spark.read.parquet(out_path)


def _write_day(spark: SparkSession, digest: DataFrame, root: str, day: _dt.date, tasks_path: str) -> DataFrame:
    """Replace one day's folder of a digest table, also by an empty digest, and return it."""
    path = f"{root}/digest_date={day.isoformat()}"
    write_table(digest, path, tasks_path)
    return spark.read.schema(digest.schema).parquet(path).withColumn("digest_date", F.lit(day))


def morning_digest_job(
    spark: SparkSession, tasks_path: str, digest_root: str, day: str | _dt.date
) -> DataFrame:
    """The 08:00 digest of ``day``: one folder of the digest table per day."""
    digest = reports.morning_digest(tb.load_tasks(spark, tasks_path))
    return _write_day(spark, digest, digest_root, parse_day(day), tasks_path)


def evening_digest_job(
    spark: SparkSession, tasks_path: str, digest_root: str, day: str | _dt.date
) -> DataFrame:
    """The 23:00 digest of ``day``: completions of the 24 hours before, one folder per day."""
    d = parse_day(day)
    digest = reports.evening_digest(tb.load_tasks(spark, tasks_path), _dt.datetime.combine(d, _dt.time(23, 0)))
    return _write_day(spark, digest, digest_root, d, tasks_path)


def daily_recurrence_job(
    spark: SparkSession,
    tasks_path: str,
    templates_path: str,
    out_path: str,
    day: str | _dt.date,
) -> DataFrame:
    """The 07:45 run of ``day``: append due templates and write the new task table."""
    tasks = tb.load_tasks(spark, tasks_path)
    templates = tb.load_templates(spark, templates_path)
    write_table(recurrence.daily_recurrence(tasks, templates, day), out_path, tasks_path, templates_path)
    return spark.read.schema(TASK_SCHEMA).parquet(out_path)


def daily_cycle_job(
    spark: SparkSession,
    tasks_path: str,
    templates_path: str,
    out_root: str,
    day: str | _dt.date,
) -> DataFrame:
    """One morning: the 07:45 recurrence, then the 08:00 digest of the resulting table.

    Writes ``tasks`` and the day's partition of ``morning_digest`` under
    ``out_root`` and returns that digest.
    """
    daily_recurrence_job(spark, tasks_path, templates_path, f"{out_root}/tasks", day)
    digest = morning_digest_job(spark, f"{out_root}/tasks", f"{out_root}/morning_digest", day)
    return digest.drop("digest_date")


def archive_tasks_job(
    spark: SparkSession,
    tasks_path: str,
    archive_path: str,
    out_path: str,
    as_of: str | _dt.datetime,
    days: int = 90,
) -> DataFrame:
    """Move long-completed tasks to a monthly archive; write the others to ``out_path``.

    The archive only grows, and is written first: a run that fails leaves every
    row in the old table. Running it again adds only what the archive lacks, for
    which it reads the months that it adds to.
    Returns the archive.
    """
    keep_apart(archive_path, tasks_path, out_path)
    keep_apart(out_path, tasks_path)
    dated = archive.with_archive_month(tb.load_tasks(spark, tasks_path), as_of, days)
    archived = dated.where("archive_month IS NOT NULL")
    if fs.exists(spark, archive_path):
        months = [r["archive_month"] for r in archived.select("archive_month").distinct().collect()]
        kept = spark.read.schema(dated.schema).parquet(archive_path)
        archived = archived.exceptAll(kept.where(F.col("archive_month").isin(months)))
    archived.hint("rebalance", "archive_month").write.mode("append").partitionBy("archive_month").parquet(archive_path)
    write_table(dated.where("archive_month IS NULL").drop("archive_month"), out_path, tasks_path)
    return spark.read.schema(dated.schema).parquet(archive_path)


def snapshot_check_job(spark: SparkSession, tasks_path: str, out_root: str) -> DataFrame:
    """Split a snapshot into ``validated`` rows and ``quarantine`` rows with their rules."""
    checked = insights.snapshot_violations(tb.load_tasks(spark, tasks_path))
    bad = F.size("broken_rules") > 0
    write_table(checked.where(bad), f"{out_root}/quarantine", tasks_path)
    write_table(checked.where(~bad).drop("broken_rules"), f"{out_root}/validated", tasks_path)
    q = spark.read.parquet(f"{out_root}/quarantine")
    return q.select("owner_id", "request_id", "seq", F.explode("broken_rules").alias("rule"))


def click_check_job(spark: SparkSession, actions_path: str, out_root: str) -> DataFrame:
    """Split clicks into ``valid_actions`` and ``quarantine`` (with the first broken rule)."""
    actions = spark.read.schema(ACTION_SCHEMA).parquet(actions_path)
    write_table(lifecycle.validate_actions(actions), f"{out_root}/quarantine", actions_path)
    write_table(lifecycle.valid_actions(actions), f"{out_root}/valid_actions", actions_path)
    return spark.read.parquet(f"{out_root}/quarantine")


def upsert_task_state(spark: SparkSession, table_root: str, actions_path: str) -> DataFrame:
    """Merge the rows a click replay changes into a versioned task table.

    The change set is computed against the live version, merged by
    (owner_id, request_id, seq) and published as the next version; readers
    switch from the old to the new table at once.
    """
    stored = versioned.read_current(spark, table_root)
    actions = spark.read.schema(ACTION_SCHEMA).parquet(actions_path)
    changes = lifecycle.changed_task_rows(stored, actions)
    versioned.publish(spark, table_root, lifecycle.merge_changes(stored, changes))
    return versioned.read_current(spark, table_root)


def _replay(
    spark: SparkSession,
    tasks_path: str,
    templates_path: str,
    requests_path: str,
    actions_path: str,
    first_day: str | _dt.date,
    last_day: str | _dt.date,
) -> DataFrame:
    """The task table after all commands, clicks and daily runs, with the times each row was active."""
    tasks = tb.load_tasks(spark, tasks_path)
    templates = tb.load_templates(spark, templates_path)
    built = intake.build_tasks(tb.load_requests(spark, requests_path), "requested_at")
    first, last = parse_day(first_day), parse_day(last_day)
    runs = [recurrence.run_time(first + _dt.timedelta(days=i)) for i in range((last - first).days + 1)]
    return history.replay_lives(tasks, templates, built, tb.load_actions(spark, actions_path), runs)


def history_rebuild(
    spark: SparkSession,
    tasks_path: str,
    templates_path: str,
    requests_path: str,
    actions_path: str,
    out_path: str,
    first_day: str | _dt.date,
    last_day: str | _dt.date,
) -> DataFrame:
    """Rebuild the task table by applying commands, clicks and daily runs in time order.

    The daily runs are those of every day from ``first_day`` to ``last_day``.
    A click changes only rows that existed when it was made, and recurring
    commands are templates from their creation on.
    """
    inputs = (tasks_path, templates_path, requests_path, actions_path)
    write_table(_replay(spark, *inputs, first_day, last_day).select(*TASK_COLUMNS), out_path, *inputs)
    return spark.read.schema(TASK_SCHEMA).parquet(out_path)


def picks_at_click_time(
    spark: SparkSession,
    tasks_path: str,
    templates_path: str,
    requests_path: str,
    actions_path: str,
    picks_path: str,
    out_root: str,
    first_day: str | _dt.date,
    last_day: str | _dt.date,
) -> DataFrame:
    """Resolve each list pick against its owner's list as it stood when the pick was made.

    Rebuilds the task table as :func:`history_rebuild` does, into ``tasks``
    under ``out_root``, with two more columns: from when until when each task
    was on the list.
    """
    inputs = (tasks_path, templates_path, requests_path, actions_path)
    write_table(_replay(spark, *inputs, first_day, last_day), f"{out_root}/tasks", *inputs, picks_path)
    rows = spark.read.schema(history.LIFE_SCHEMA).parquet(f"{out_root}/tasks").where("alive_from IS NOT NULL")
    return timeline.tasks_at_times(spark, rows, tb.load_picks(spark, picks_path))


def recover_tasks_job(spark: SparkSession, messages_path: str, out_root: str) -> DataFrame:
    """Recover the task table from messages: ``tasks`` as last shown, and ``quarantine``.

    The quarantine holds every message field that shows no readable task, with the reason.
    """
    fields = recovery.shown_fields(tb.load_messages(spark, messages_path))
    unread = fields.where("problem IS NOT NULL")
    unread = unread.select("message_id", "owner_id", "sent_at", "embed", "field", "title", "name", "value", "problem")
    write_table(unread, f"{out_root}/quarantine", messages_path)
    tasks = recovery.latest_showings(fields)
    write_table(tasks, f"{out_root}/tasks", messages_path)
    return spark.read.schema(tasks.schema).parquet(f"{out_root}/tasks")


# Reference SQL (DuckDB) for the results the jobs return with their default days.
MORNING_DIGEST_JOB_SQL = (
    "SELECT *, DATE '2024-07-01' AS digest_date FROM (" + reports.MORNING_DIGEST_SQL + ")"
)
EVENING_DIGEST_JOB_SQL = (
    "SELECT *, DATE '2024-06-30' AS digest_date FROM (" + reports.EVENING_DIGEST_SQL + ")"
)
DAILY_CYCLE_SQL = (
    "WITH todo_tasks AS (" + recurrence.DAILY_RECURRENCE_SQL + ")\n"
    + "SELECT * FROM (" + reports.MORNING_DIGEST_SQL + ")"
)
