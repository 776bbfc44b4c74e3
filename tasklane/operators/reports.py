"""Rendered reports: list entries, task cards, receipts and the daily digests.

The morning digest is every owner's full active list; the evening digest
lists what was completed in the trailing 24 hours, ranked like the list
(priority, then due date), not by completion time. Owners with nothing to
report have no rows. Full lists are numbered bucket by bucket (see
:mod:`tasklane.operators.sequence`), so a huge owner is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklane.functions import render
from tasklane.functions.order import is_active, list_buckets, list_order
from tasklane.functions.text import task_name_from_message
from tasklane.functions.time import add_hours, date_label, ntz, parse_day, parse_wall_clock
from tasklane.operators.backlog import (
    ACTIVE_SQL,
    DEFAULT_AS_OF,
    LIST_ORDER_SQL,
    ranked_for_picks,
    recently_completed,
    top_tasks,
)
from tasklane.operators.sequence import number_within
from tasklane.schema import COMPLETE, LIST_SIZE, PAIR

_LIST_FIELDS = ["owner_id", "request_id", "seq", "task", "priority", "status", "due_at", "link"]


def _rendered(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("heading", render.heading(F.col("rank"), F.col("task"))).withColumn(
        "body", render.summary_body()
    )


def summary_lines(tasks: DataFrame) -> DataFrame:
    """Every active row as a numbered heading and a four-line body."""
    ranked = number_within(
        tasks.where(is_active()).select(*_LIST_FIELDS), ["owner_id"], list_order(), list_buckets()
    )
    return _rendered(ranked).select("owner_id", "request_id", "seq", "rank", "heading", "body")


def morning_digest(tasks: DataFrame) -> DataFrame:
    """Each owner's full active list, ranked and rendered, without the nine-row cap."""
    ranked = number_within(
        tasks.where(is_active()).select(*_LIST_FIELDS), ["owner_id"], list_order(), list_buckets()
    )
    return _rendered(ranked).select("owner_id", "rank", "request_id", "seq", "heading", "body")


def task_list(tasks: DataFrame, k: int = LIST_SIZE) -> DataFrame:
    """The interactive list: each owner's first nine active rows, rendered."""
    return _rendered(top_tasks(tasks, k)).select(
        "owner_id", "rank", "request_id", "seq", "heading", "body"
    )


def evening_digest(tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows completed in the 24 hours before ``as_of``, ranked like the list, with the day's label."""
    t = parse_wall_clock(as_of)
    done = recently_completed(tasks, t).select(*_LIST_FIELDS)
    ranked = number_within(done, ["owner_id"], list_order(), list_buckets())
    return _rendered(ranked).select(
        "owner_id",
        "rank",
        "request_id",
        "seq",
        "heading",
        "body",
        date_label(ntz(t).cast("date")).alias("date_label"),
    )


def digest_day(completed_at) -> F.Column:
    """The evening digest a completion belongs to: [D-1 23:00, D 23:00) is day D."""
    return add_hours(completed_at, 1.0).cast("date")


def evening_digest_backfill(
    tasks: DataFrame, first_day: str | _dt.date, last_day: str | _dt.date
) -> DataFrame:
    """Every evening digest of a date range, as each would have been sent at 23:00."""
    first, last = parse_day(first_day), parse_day(last_day)
    done = (
        tasks.where(F.col("status") == F.lit("Completed"))
        .where(F.col("completed_at").isNotNull())
        .withColumn("digest_date", digest_day(F.col("completed_at")))
        .where(F.col("digest_date").between(F.lit(first), F.lit(last)))
        .select(*_LIST_FIELDS, "digest_date")
    )
    ranked = number_within(done, ["owner_id", "digest_date"], list_order(), list_buckets())
    return _rendered(ranked).select(
        "owner_id",
        "rank",
        "request_id",
        "seq",
        "heading",
        "body",
        "digest_date",
        date_label(F.col("digest_date")).alias("date_label"),
    )


def detail_cards(tasks: DataFrame) -> DataFrame:
    """Every row as a card: name, status and an eight-line body."""
    return tasks.select(
        "owner_id",
        "request_id",
        "seq",
        F.col("task").alias("title"),
        render.text(F.col("status")).alias("status_line"),
        render.detail_body().alias("body"),
    )


def pick_details(tasks: DataFrame, picks: DataFrame) -> DataFrame:
    """For each pick, the card of the active task at that position, or a not-found row."""
    ranked = ranked_for_picks(tasks, picks)
    cards = ranked.select(
        F.col("owner_id").alias("_owner"),
        F.col("rank").cast("int").alias("_rank"),
        F.col("task").alias("title"),
        F.col("status").alias("status"),
        render.detail_body().alias("body"),
    )
    j = picks.join(
        cards,
        (picks["owner_id"] == cards["_owner"])
        & ((picks["idx"].cast("bigint") + F.lit(1)) == cards["_rank"]),
        "left",
    )
    return j.select(
        "pick_id",
        "owner_id",
        F.col("_rank").isNotNull().alias("found"),
        "title",
        "status",
        "body",
    )


def completion_receipts(tasks: DataFrame, actions: DataFrame, pick: str = "newest") -> DataFrame:
    """One receipt per name a complete click names: its newest completed row.

    ``pick="oldest"`` takes the other end of the same newest-first list
    instead: the last row shown when the whole history is listed.
    """
    names = actions.where(F.col("action") == F.lit(COMPLETE)).select(*PAIR).distinct()
    done = tasks.where(F.col("status") == F.lit("Completed")).join(names, PAIR, "left_semi")
    # Newest completion first, undated last; then seq and request_id ascending.
    order = F.struct(
        F.col("completed_at").isNotNull(),
        F.col("completed_at"),
        F.bitwise_not(F.col("seq")),
        F.bitwise_not(F.col("request_id")),
    )
    whole = F.struct(*[F.col(c) for c in done.columns])
    row = F.max_by(whole, order) if pick == "newest" else F.min_by(whole, order)
    best = done.groupBy(*PAIR).agg(row.alias("_r")).select("_r.*")
    return best.select(
        "owner_id",
        "task",
        "request_id",
        "seq",
        F.lit("Completed").alias("status_line"),
        render.receipt_body().alias("body"),
    )


def extract_task_names(messages: DataFrame) -> DataFrame:
    """The task each chat message refers to, from its first embed or its first line."""
    return messages.select(
        "message_id",
        "owner_id",
        task_name_from_message(F.col("embeds"), F.col("content")).alias("task_name"),
    )


def resolve_message_tasks(messages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each message with the number of its owner's active rows carrying the named task."""
    names = extract_task_names(messages)
    counts = (
        tasks.where(is_active())
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("n_active"))
        .select(F.col("owner_id").alias("_o"), F.col("task").alias("_t"), "n_active")
    )
    j = names.join(
        counts, (names["owner_id"] == counts["_o"]) & (names["task_name"] == counts["_t"]), "left"
    )
    return j.select(
        "message_id", "owner_id", "task_name", F.coalesce(F.col("n_active"), F.lit(0)).alias("n_active")
    )


# Reference SQL (DuckDB).
def _text_sql(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), 'None')"


_DUE_SQL = "coalesce(strftime(due_at, '%Y-%m-%d'), 'No due date')"
_LINK_SQL = (
    "CASE WHEN link IS NULL OR link IN ('', 'None', 'nan') THEN 'No link' "
    "ELSE '[LINK](' || link || ')' END"
)


def _when_sql(c: str) -> str:
    return f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S'), 'None')"


_HOURS_SQL = "coalesce(printf('%.3f', logged_hours), 'None')"


def _body_sql(lines: list[tuple[str, str]]) -> str:
    parts = []
    for label, value in lines:
        parts += [f"'{label}: '", value, "chr(10)"]
    parts += [_LINK_SQL, "chr(10)"]
    return "(" + " || ".join(parts) + ")"


SUMMARY_BODY_SQL = _body_sql(
    [("Priority", _text_sql("priority")), ("Status", _text_sql("status")), ("Due", _DUE_SQL)]
)
DETAIL_BODY_SQL = _body_sql(
    [
        ("Priority", _text_sql("priority")),
        ("Due", _DUE_SQL),
        ("Subgroup", _text_sql("subgroup")),
        ("Start Time", _when_sql("started_at")),
        ("Estimated Time", _text_sql("estimated_time")),
        ("Logged Hours", _HOURS_SQL),
        ("Task Created", _when_sql("created_at")),
    ]
)
RECEIPT_BODY_SQL = _body_sql(
    [
        ("Priority", _text_sql("priority")),
        ("Due", _DUE_SQL),
        ("Category", _text_sql("category")),
        ("Group", _text_sql("task_group")),
        ("Subgroup", _text_sql("subgroup")),
        ("Start Time", _when_sql("started_at")),
        ("Estimated Time", _text_sql("estimated_time")),
        ("Logged Hours", _HOURS_SQL),
        ("Task Created", _when_sql("created_at")),
        ("Task Completed", _when_sql("completed_at")),
    ]
)
_RANKED_ACTIVE_SQL = f"""
WITH ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY {LIST_ORDER_SQL}) AS INTEGER) AS rank
  FROM todo_tasks WHERE {ACTIVE_SQL})
"""

SUMMARY_LINES_SQL = _RANKED_ACTIVE_SQL + f"""
SELECT owner_id, request_id, seq, rank, CAST(rank AS VARCHAR) || '. ' || {_text_sql('task')} AS heading,
       {SUMMARY_BODY_SQL} AS body
FROM ranked
"""

MORNING_DIGEST_SQL = _RANKED_ACTIVE_SQL + f"""
SELECT owner_id, rank, request_id, seq, CAST(rank AS VARCHAR) || '. ' || {_text_sql('task')} AS heading,
       {SUMMARY_BODY_SQL} AS body
FROM ranked
"""

TASK_LIST_SQL = MORNING_DIGEST_SQL + " WHERE rank <= 9"

EVENING_DIGEST_SQL = f"""
WITH ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY {LIST_ORDER_SQL}) AS INTEGER) AS rank
  FROM todo_tasks
  WHERE status = 'Completed' AND completed_at >= TIMESTAMP '2024-06-30 23:00:00' - INTERVAL 24 HOUR)
SELECT owner_id, rank, request_id, seq, CAST(rank AS VARCHAR) || '. ' || {_text_sql('task')} AS heading,
       {SUMMARY_BODY_SQL} AS body, '06/30/2024' AS date_label
FROM ranked
"""

EVENING_DIGEST_BACKFILL_SQL = f"""
WITH days AS (
  SELECT *, CAST(completed_at + INTERVAL 1 HOUR AS DATE) AS digest_date
  FROM todo_tasks WHERE status = 'Completed' AND completed_at IS NOT NULL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY owner_id, digest_date ORDER BY {LIST_ORDER_SQL}) AS INTEGER) AS rank
  FROM days WHERE digest_date BETWEEN DATE '2024-06-01' AND DATE '2024-07-01')
SELECT owner_id, rank, request_id, seq, CAST(rank AS VARCHAR) || '. ' || {_text_sql('task')} AS heading,
       {SUMMARY_BODY_SQL} AS body, digest_date, strftime(digest_date, '%m/%d/%Y') AS date_label
FROM ranked
"""

DETAIL_CARDS_SQL = f"""
SELECT owner_id, request_id, seq, task AS title, {_text_sql('status')} AS status_line,
       {DETAIL_BODY_SQL} AS body
FROM todo_tasks
"""

PICK_DETAILS_SQL = _RANKED_ACTIVE_SQL + f""",
cards AS (SELECT owner_id, rank, task AS title, status, {DETAIL_BODY_SQL} AS body FROM ranked)
SELECT p.pick_id, p.owner_id, c.rank IS NOT NULL AS found, c.title, c.status, c.body
FROM list_picks p LEFT JOIN cards c ON c.owner_id = p.owner_id AND c.rank = p.idx + 1
"""

COMPLETION_RECEIPTS_SQL = f"""
WITH names AS (SELECT DISTINCT owner_id, task FROM task_actions WHERE action = 'complete'),
done AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.owner_id, t.task
         ORDER BY t.completed_at DESC NULLS LAST, t.seq ASC, t.request_id ASC) AS rn
  FROM todo_tasks t JOIN names n ON n.owner_id = t.owner_id AND n.task = t.task
  WHERE t.status = 'Completed')
SELECT owner_id, task, request_id, seq, 'Completed' AS status_line, {RECEIPT_BODY_SQL} AS body
FROM done WHERE rn = 1
"""

# Python's str.isspace() set, and the characters that end a line in str.splitlines().
_SPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}"
)
_BREAK_CLASS = r"\n\x0B\f\r\x1C\x1D\x1E\x{85}\x{2028}\x{2029}"

TASK_NAMES_SQL = rf"""
WITH m AS (SELECT *, embeds[1] AS e FROM chat_messages)
SELECT message_id, owner_id,
  CASE WHEN e IS NOT NULL AND e.title IS NOT NULL AND e.title <> '' AND e.title NOT IN ('To Do List', 'Task')
         THEN e.title
       WHEN e IS NOT NULL AND len(e.fields) > 0
         THEN regexp_replace(e.fields[1].name, '^[{_SPACE_CLASS}]*\p{{Nd}}+\.[{_SPACE_CLASS}]*', '')
       WHEN content IS NOT NULL AND content <> ''
         THEN substr(regexp_extract(content, '^[^{_BREAK_CLASS}]*'), 1, 200)
  END AS task_name
FROM m
"""

EXTRACT_TASK_NAMES_SQL = TASK_NAMES_SQL

RESOLVE_MESSAGE_TASKS_SQL = f"""
WITH names AS ({TASK_NAMES_SQL}),
counts AS (SELECT owner_id, task, count(*) AS n FROM todo_tasks WHERE {ACTIVE_SQL} GROUP BY owner_id, task)
SELECT n.message_id, n.owner_id, n.task_name, coalesce(c.n, 0) AS n_active
FROM names n LEFT JOIN counts c ON c.owner_id = n.owner_id AND c.task = n.task_name
"""


def overdue_digest(tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each owner's overdue active tasks, most overdue first, then in list order, rendered."""
    today = ntz(parse_wall_clock(as_of)).cast("date")
    late = (
        tasks.where(is_active())
        .where(F.col("due_at").cast("date") < today)
        .select(*_LIST_FIELDS, F.datediff(today, F.col("due_at").cast("date")).alias("days_overdue"))
    )
    order = [F.col("days_overdue").desc(), *list_order()]
    ranked = number_within(late, ["owner_id"], order, [-F.col("days_overdue"), *list_buckets()])
    return _rendered(ranked).select(
        "owner_id", "rank", "request_id", "seq", "days_overdue", "heading", "body"
    )


OVERDUE_DIGEST_SQL = f"""
WITH late AS (
  SELECT *, CAST(date_diff('day', CAST(due_at AS DATE), DATE '2024-06-30') AS INTEGER) AS days_overdue
  FROM todo_tasks WHERE {ACTIVE_SQL} AND CAST(due_at AS DATE) < DATE '2024-06-30'),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY days_overdue DESC, {LIST_ORDER_SQL}) AS INTEGER) AS rank
  FROM late)
SELECT owner_id, rank, request_id, seq, days_overdue,
       CAST(rank AS VARCHAR) || '. ' || {_text_sql('task')} AS heading, {SUMMARY_BODY_SQL} AS body
FROM ranked
"""
