"""Predicates and sort orders of the task model.

Active means any status but exactly ``Completed``; a null status is active.
List order puts the most urgent first: priority descending, then the earliest
due date, undated last. Ties keep file order: hand-made tasks (negative
``seq``) newest first, then re-created ones oldest first; ``request_id``
breaks what is left so the order is total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasklane.schema import COMPLETED


def is_active(status: Column | None = None) -> Column:
    s = F.col("status") if status is None else status
    return ~s.eqNullSafe(F.lit(COMPLETED))


def is_completed(status: Column | None = None) -> Column:
    s = F.col("status") if status is None else status
    return s.eqNullSafe(F.lit(COMPLETED))


def tie_break(seq: Column | None = None, request_id: Column | None = None) -> Column:
    """``request_id`` descending when ``seq`` is negative, else ascending.

    ``~request_id`` reverses the order without the overflow of negation.
    """
    s = F.col("seq") if seq is None else seq
    r = F.col("request_id") if request_id is None else request_id
    return F.when(s < 0, F.bitwise_not(r)).otherwise(r)


def file_order() -> list[Column]:
    return [F.col("seq").asc_nulls_last(), tie_break().asc_nulls_last()]


def file_order_key() -> Column:
    """A struct that sorts like :func:`file_order`, for ``min_by``."""
    return F.struct(F.col("seq"), tie_break())


def list_order() -> list[Column]:
    return [
        F.col("priority").desc_nulls_last(),
        F.col("due_at").asc_nulls_last(),
        *file_order(),
    ]


def day_number(t: Column) -> Column:
    """Days from 1970-01-01 to a wall-clock time; a time never given comes last."""
    return F.coalesce(F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")), F.lit(2**31 - 1))


def list_buckets() -> list[Column]:
    """Values that cut a list into runs of its order: priority, due day, and creation day if undated."""
    priority = F.coalesce(-F.col("priority").cast("bigint"), F.lit(2**40))
    undated = F.when(F.col("due_at").isNull(), F.floor(F.col("seq") / 86400)).otherwise(F.lit(0))
    return [priority, day_number(F.col("due_at")), F.coalesce(undated, F.lit(2**40))]


def click_order() -> list[Column]:
    return [F.col("ts").asc(), F.col("action_id").asc()]


def click_order_key() -> Column:
    return F.struct(F.col("ts"), F.col("action_id"))
