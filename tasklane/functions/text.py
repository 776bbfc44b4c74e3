"""Text rules: due-date aliases, interval and estimate parsing, task names in messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space trimmed around user-typed values.
_WS = r"[ \t\n\x0B\f\r]"

# Due-date aliases and the days they add to the request's calendar date.
DUE_ALIASES = {"today": 0, "td": 0, "tomorrow": 1, "tmw": 1, "week": 7, "wk": 7}

# Titles that label a list or a card rather than name a task.
GENERIC_TITLES = ["To Do List", "Task"]

# Characters that end a line: LF, VT, FF, CR, U+001C-U+001E, U+0085, U+2028, U+2029.
LINE_BREAKS = r"\n\x0B\f\r\x1C\x1D\x1E\x{85}\x{2028}\x{2029}"

# One leading list number: white space, decimal digits of any script, a dot, white space.
LIST_NUMBER = r"(?U)^[\s\x1C-\x1F]*\d+\.[\s\x1C-\x1F]*"

FIRST_LINE_CHARS = 200


def trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def with_due_date(df: DataFrame, due_text: str = "due_text", requested_at: str = "requested_at") -> DataFrame:
    """Add ``due_at`` and ``due_ok`` for the due text typed with each request.

    Null or blank text means no due date and is fine. Otherwise, ignoring
    case and surrounding white space, an alias adds 0, 1 or 7 days to the
    calendar date of the request; anything else must be a real date written
    ``yyyyMMdd`` or ``yyyy-MM-dd``, else ``due_ok`` is false. The due time is
    midnight. The trimmed text is computed once, as its own column, so the
    alias and date tests all read it instead of re-deriving it.
    """
    t = F.col("_due_trimmed")
    alias_days = F.lit(None).cast("int")
    for days in sorted(set(DUE_ALIASES.values()), reverse=True):
        words = "|".join(a for a, d in DUE_ALIASES.items() if d == days)
        # Case-insensitive regex rather than lower(): the aliases are ASCII.
        alias_days = F.when(t.rlike(f"(?i)^({words})$"), F.lit(days)).otherwise(alias_days)
    parsed = F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd")).when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")
    )
    blank = F.col(due_text).isNull() | (t == F.lit(""))
    return (
        df.withColumn("_due_trimmed", trim_ws(F.col(due_text)))
        .withColumn(
            "_due_day", F.coalesce(F.date_add(F.col(requested_at).cast("date"), alias_days), parsed)
        )
        .withColumn("due_at", F.when(~blank, F.col("_due_day")).cast("timestamp_ntz"))
        .withColumn("due_ok", blank | F.col("_due_day").isNotNull())
        .drop("_due_trimmed", "_due_day")
    )


def parse_int_text(text: Column) -> Column:
    """An optionally signed ASCII integer with outer white space, in 32 bits; else null."""
    t = trim_ws(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def parse_hours_text(text: Column) -> Column:
    """Plain decimal hours such as ``2``, ``0.5`` or `` 2 ``; anything else is null."""
    t = trim_ws(text)
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))


def first_line(content: Column) -> Column:
    """The text before the first line break, cut to 200 characters."""
    head = F.regexp_extract(content, rf"^([^{LINE_BREAKS}]*)", 1)
    return F.substring(head, 1, FIRST_LINE_CHARS)


def task_name_from_message(embeds: Column, content: Column) -> Column:
    """The task a chat message refers to.

    The first rule that applies wins: the first embed's title unless it is
    empty or a generic list/card title; else that embed's first field name
    without one leading list number; else the first line of non-empty
    content; else null.
    """
    first = F.try_element_at(embeds, F.lit(1))
    title = first.getField("title")
    fields = first.getField("fields")
    field_name = F.try_element_at(fields, F.lit(1)).getField("name")
    title_ok = title.isNotNull() & (title != F.lit("")) & ~title.isin(*GENERIC_TITLES)
    has_fields = F.coalesce(F.size(fields) > 0, F.lit(False)) & first.isNotNull()
    has_content = content.isNotNull() & (content != F.lit(""))
    return (
        F.when(first.isNotNull() & title_ok, title)
        .when(has_fields, F.regexp_replace(field_name, LIST_NUMBER, ""))
        .when(has_content, first_line(content))
    )
