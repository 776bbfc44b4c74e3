"""Rendering of task rows into list entries, detail cards and receipts.

Values render as plain text: due dates as ``yyyy-MM-dd`` (``No due date``
when missing), other times as ``yyyy-MM-dd HH:mm:ss``, logged hours with
three decimals, integers in decimal, text as stored, and any other null as
``None``. The link line is ``No link`` for a missing, empty, ``None`` or
``nan`` link and a Markdown link otherwise. Every body line ends in a newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE = "None"
NO_DUE_DATE = "No due date"
NO_LINK = "No link"
# Link values that mean "no link".
EMPTY_LINKS = ["", "None", "nan"]


def text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NONE))


def due(c: Column) -> Column:
    return F.coalesce(c.cast("date").cast("string"), F.lit(NO_DUE_DATE))


def when_text(c: Column) -> Column:
    return F.coalesce(F.substring(c.cast("string"), 1, 19), F.lit(NONE))


def hours(c: Column) -> Column:
    # format_string renders a null argument as the text "null", so test first.
    return F.when(c.isNull(), F.lit(NONE)).otherwise(F.format_string("%.3f", c))


def link_line(c: Column) -> Column:
    return F.when(c.isNull() | c.isin(*EMPTY_LINKS), F.lit(NO_LINK)).otherwise(
        F.concat(F.lit("[LINK]("), c, F.lit(")"))
    )


def _body(lines: list[tuple[str, Column]], link: Column) -> Column:
    parts: list[Column] = []
    for label, value in lines:
        parts += [F.lit(f"{label}: "), value, F.lit("\n")]
    parts += [link_line(link), F.lit("\n")]
    return F.concat(*parts)


def heading(rank: Column, task: Column) -> Column:
    return F.concat(rank.cast("string"), F.lit(". "), text(task))


def summary_body() -> Column:
    """Four lines: priority, status, due date, link."""
    return _body(
        [
            ("Priority", text(F.col("priority"))),
            ("Status", text(F.col("status"))),
            ("Due", due(F.col("due_at"))),
        ],
        F.col("link"),
    )


def detail_body() -> Column:
    """Eight lines of a task card opened from the list."""
    return _body(
        [
            ("Priority", text(F.col("priority"))),
            ("Due", due(F.col("due_at"))),
            ("Subgroup", text(F.col("subgroup"))),
            ("Start Time", when_text(F.col("started_at"))),
            ("Estimated Time", text(F.col("estimated_time"))),
            ("Logged Hours", hours(F.col("logged_hours"))),
            ("Task Created", when_text(F.col("created_at"))),
        ],
        F.col("link"),
    )


def receipt_body() -> Column:
    """Eleven lines of the card sent when a task is completed."""
    return _body(
        [
            ("Priority", text(F.col("priority"))),
            ("Due", due(F.col("due_at"))),
            ("Category", text(F.col("category"))),
            ("Group", text(F.col("task_group"))),
            ("Subgroup", text(F.col("subgroup"))),
            ("Start Time", when_text(F.col("started_at"))),
            ("Estimated Time", text(F.col("estimated_time"))),
            ("Logged Hours", hours(F.col("logged_hours"))),
            ("Task Created", when_text(F.col("created_at"))),
            ("Task Completed", when_text(F.col("completed_at"))),
        ],
        F.col("link"),
    )
