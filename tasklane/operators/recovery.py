"""Recover task rows from the messages that showed them.

Lists, digests and detail cards print each task's name, status, priority, due
date and link. If the task table is lost, the latest showing of each name is
what is still known of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.functions.text import GENERIC_TITLES, LIST_NUMBER
from tasklane.schema import PAIR

# Titles of messages that show several tasks, or one without naming it.
SHARED_TITLES = [*GENERIC_TITLES, "Tasks Completed Today"]


def _line(text: Column, label: str) -> Column:
    """The rest of the first line that starts with ``label``; null if there is none or it says None."""
    pattern = rf"(?:^|\n){label}([^\n]*)"
    rest = F.regexp_extract(text, pattern, 1)
    return F.when(text.rlike(pattern) & (rest != "None"), rest)


def shown_fields(messages: DataFrame) -> DataFrame:
    """Every field of every embed with the task it shows.

    ``problem`` says why a field shows none: ``no_priority`` without a line for
    the priority, ``no_name`` with a null or empty name; else it is null.
    """
    embeds = messages.select("message_id", "owner_id", "sent_at", F.posexplode("embeds").alias("embed", "e"))
    fields = embeds.select("*", F.posexplode("e.fields").alias("field", "f")).select(
        "message_id", "owner_id", "sent_at", "embed", "field", "e.title", "f.name", "f.value"
    )
    title, name, value = F.col("title"), F.col("name"), F.col("value")
    shared = title.isNull() | title.isin("", *SHARED_TITLES)
    link = r"(?:^|\n)\[LINK\]\(([^\n]*)\)(?:\n|\z)"
    address = F.regexp_extract(value, link, 1)
    priority = _line(value, "Priority: ")
    task = F.when(shared, F.regexp_replace(name, LIST_NUMBER, "")).otherwise(title)
    has_priority = F.coalesce(value.rlike(r"(?:^|\n)Priority: "), F.lit(False))
    return fields.select(
        "*",
        task.alias("task"),
        F.when(shared, _line(value, "Status: ")).otherwise(F.nullif(name, F.lit("None"))).alias("status"),
        F.when(priority.rlike(r"^[+-]?[0-9]+\z"), priority.try_cast("int")).alias("priority"),
        F.try_to_date(
            F.regexp_extract(_line(value, "Due: "), r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd"
        ).alias("due_date"),
        F.when(value.rlike(link) & (address != "None"), address).alias("link"),
        F.when(~has_priority, "no_priority").when(F.coalesce(task, F.lit("")) == "", "no_name").alias("problem"),
    )


def latest_showings(fields: DataFrame) -> DataFrame:
    """One row per owner and exact task name, taken whole from where it was shown last.

    Of one message the first embed and field count.
    """
    known = ["status", "priority", "due_date", "link", "message_id", "sent_at"]
    order = F.struct("sent_at", "message_id", -F.col("embed"), -F.col("field"))
    latest = fields.where("problem IS NULL").groupBy(*PAIR).agg(F.max_by(F.struct(*known), order).alias("latest"))
    return latest.select(*PAIR, "latest.*")


# Reference SQL (DuckDB).
RECOVERED_TASKS_SQL = r"""
WITH embeds AS (
  SELECT message_id, owner_id, sent_at, i, embeds[i] AS e
  FROM (SELECT *, unnest(range(1, len(embeds) + 1)) AS i FROM chat_messages)),
fields AS (
  SELECT message_id, owner_id, sent_at, i, j, e.title AS title, e.fields[j].name AS name, e.fields[j].value AS value,
         e.title IS NULL OR e.title IN ('', 'Task', 'To Do List', 'Tasks Completed Today') AS shared
  FROM (SELECT *, unnest(range(1, len(e.fields) + 1)) AS j FROM embeds)),
lines AS (
  SELECT *, string_split(value, chr(10)) AS parts FROM fields),
read AS (
  SELECT *,
    list_filter(parts, lambda x: starts_with(x, 'Priority: '))[1][11:] AS priority_text,
    list_filter(parts, lambda x: starts_with(x, 'Status: '))[1][9:] AS status_text,
    list_filter(parts, lambda x: starts_with(x, 'Due: '))[1][6:15] AS due_text,
    list_filter(parts, lambda x: starts_with(x, '[LINK](') AND ends_with(x, ')'))[1] AS link_text,
    CASE WHEN shared THEN regexp_replace(name,
      '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\p{Nd}+\.[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*',
      '') ELSE title END AS task
  FROM lines)
SELECT owner_id, task,
  nullif(CASE WHEN shared THEN status_text ELSE name END, 'None') AS status,
  CASE WHEN regexp_full_match(priority_text, '[+-]?[0-9]+') THEN TRY_CAST(priority_text AS INTEGER) END AS priority,
  CASE WHEN regexp_full_match(due_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(due_text AS DATE) END AS due_date,
  nullif(link_text[8:-2], 'None') AS link, message_id, sent_at
FROM read WHERE priority_text IS NOT NULL AND task <> ''
QUALIFY row_number() OVER (PARTITION BY owner_id, task ORDER BY sent_at DESC, message_id DESC, i, j) = 1
"""
