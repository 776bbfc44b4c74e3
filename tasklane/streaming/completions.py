"""Daily completions by 23:00-to-23:00 windows, shown as each window closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tasklane.functions.order import list_order
from tasklane.functions.time import add_hours, epoch, event_time
from tasklane.schema import COMPLETED, TASK_SCHEMA
from tasklane.streaming.common import BATCH, read_batches, read_file_stream, start, write_batch

_TASK = ["request_id", "seq", "task", "priority", "due_at", "completed_at"]
OUT_COLUMNS = ["owner_id", "window_end", "rank", *_TASK]
OUT_SCHEMA = (
    "owner_id bigint, window_end timestamp_ntz, rank int, request_id bigint, seq bigint, "
    "task string, priority int, due_at timestamp_ntz, completed_at timestamp_ntz"
)


def day_window(completed_at: Column) -> Column:
    """The window [D-1 23:00, D 23:00) of a completion, in wall-clock time."""
    return F.window(event_time(completed_at), "24 hours", startTime="23 hours")


def start_daily_completions(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    keep: str | None = None,
) -> StreamingQuery:
    """Stream completed task rows into ranked lists, one for each owner and window.

    The rows of every window are kept as state of the stream. A micro-batch
    gets back just the windows it adds rows to, whole, and writes them ranked;
    :func:`daily_completions` shows the latest version of those that have
    closed. So a late row still takes its place, and no batch reads what
    earlier ones wrote. With ``keep`` set, the state of a window is dropped once
    completions that much later have been seen, and so are rows that come later.
    """
    rows = (
        read_file_stream(spark, source, TASK_SCHEMA, max_files_per_trigger)
        .where((F.col("status") == F.lit(COMPLETED)) & F.col("completed_at").isNotNull())
        .select("owner_id", *_TASK)
    )
    window = day_window(F.col("completed_at"))
    if keep is not None:
        rows = rows.withColumn("_event", event_time(F.col("completed_at"))).withWatermark("_event", keep)
        window = F.window("_event", "24 hours", startTime="23 hours")
    held = rows.groupBy("owner_id", window.alias("window")).agg(F.collect_list(F.struct(*_TASK)).alias("tasks"))

    def write(batch: DataFrame, batch_id: int) -> None:
        end = epoch() + F.make_dt_interval(secs=F.unix_seconds(F.col("window.end")).cast("decimal(18,6)"))
        order = Window.partitionBy("owner_id", "window_end").orderBy(*list_order())
        listed = batch.select("owner_id", end.alias("window_end"), F.inline("tasks"))
        write_batch(listed.withColumn("rank", F.row_number().over(order)).select(*OUT_COLUMNS), out_root, batch_id)

    return start(held, checkpoint, trigger, foreach_batch=write, output_mode="update")


def daily_completions(
    spark: SparkSession, out_root: str, delay_hours: float = 2.0, input_ended: bool = False
) -> DataFrame:
    """The ranked completions of every closed window.

    A window closes once a completion ``delay_hours`` past its end has been
    seen, or when the input is known to have ended.
    """
    listed = read_batches(spark, out_root, spark.createDataFrame([], OUT_SCHEMA).schema)
    if listed is None:
        return spark.createDataFrame([], OUT_SCHEMA)
    latest = listed.groupBy("owner_id", "window_end").agg(F.max(BATCH).alias(BATCH))
    if not input_ended:
        seen = listed.agg(F.max("completed_at").alias("seen"))
        latest = latest.join(F.broadcast(seen), add_hours(F.col("window_end"), delay_hours) <= F.col("seen")).drop("seen")
    return listed.join(latest, ["owner_id", "window_end", BATCH], "left_semi").select(*OUT_COLUMNS)


# Reference SQL (DuckDB) for the final result.
DAILY_COMPLETIONS_SQL = """
WITH w AS (
  SELECT *, CAST(CAST(completed_at + INTERVAL 1 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR AS window_end
  FROM todo_tasks WHERE status = 'Completed' AND completed_at IS NOT NULL)
SELECT owner_id, window_end,
       CAST(row_number() OVER (PARTITION BY owner_id, window_end ORDER BY priority DESC NULLS LAST,
            due_at ASC NULLS LAST, seq ASC, CASE WHEN seq < 0 THEN -request_id ELSE request_id END) AS INTEGER) AS rank,
       request_id, seq, task, priority, due_at, completed_at
FROM w
"""
