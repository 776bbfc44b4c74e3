"""Which completed tasks can leave the task table without anyone noticing.

Lists and digests look at active and recently completed rows; recurrence looks
at the latest completion of a name. A completion long past, with a later one of
the same name, is read by neither.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklane.functions.order import is_completed
from tasklane.functions.time import add_days, ntz, parse_wall_clock
from tasklane.operators.backlog import DEFAULT_AS_OF, last_completion
from tasklane.schema import PAIR, TASK_COLUMNS


def with_archive_month(tasks: DataFrame, as_of: str | _dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Add ``archive_month``, the first day of the month of completion; null for rows that stay.

    A row can go when it was completed more than ``days`` days before
    ``as_of`` and its owner completed a task of the same name later.
    """
    until = add_days(ntz(parse_wall_clock(as_of)), -days)
    done = F.col("completed_at")
    goes = is_completed() & (done < until) & (done < F.col("last_completed_at"))
    return tasks.join(last_completion(tasks), PAIR, "left").select(
        *TASK_COLUMNS, F.when(goes, F.trunc(done.cast("date"), "month")).alias("archive_month")
    )


ARCHIVED_TASKS_SQL = """
SELECT t.*, CAST(date_trunc('month', completed_at) AS DATE) AS archive_month
FROM todo_tasks t
WHERE status = 'Completed' AND completed_at < TIMESTAMP '2024-06-30 23:00:00' - INTERVAL 90 DAY
  AND EXISTS (SELECT 1 FROM todo_tasks u
              WHERE u.owner_id = t.owner_id AND u.task = t.task
                AND u.status = 'Completed' AND u.completed_at > t.completed_at)
"""
