"""Streaming intake: create commands become task rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tasklane.functions.time import event_time
from tasklane.operators import intake
from tasklane.schema import REQUEST_SCHEMA, TASK_COLUMNS, TASK_SCHEMA
from tasklane.streaming.common import read_batches, read_file_stream, start, write_batch


def start_intake(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    delay: str | None = None,
) -> StreamingQuery:
    """Validate and build arriving commands; accepted rows to ``tasks``, rejects to ``rejected``.

    Repeated deliveries are dropped across micro-batches. By default every
    ``request_id`` seen stays in the dedup state, so late commands and late
    repeats are both handled whatever the arrival order. With ``delay``
    set, the watermark follows ``requested_at`` (identical in every copy)
    and ids are forgotten ``delay`` after it; commands arriving more than
    ``delay`` behind the newest one seen are then dropped as late, so use it
    only for feeds that arrive roughly in ``requested_at`` order.
    """
    reqs = read_file_stream(spark, source, REQUEST_SCHEMA, max_files_per_trigger)
    if delay is None:
        reqs = reqs.dropDuplicates(["request_id"])
    else:
        reqs = (
            reqs.withColumn("_requested", event_time(F.col("requested_at")))
            .withWatermark("_requested", delay)
            .dropDuplicatesWithinWatermark(["request_id"])
            .drop("_requested")
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(intake.build_tasks(batch), f"{out_root}/tasks", batch_id)
            write_batch(intake.rejected_requests(batch), f"{out_root}/rejected", batch_id)
        finally:
            batch.unpersist()

    return start(reqs, checkpoint, trigger, foreach_batch=write)


def intake_tasks(spark: SparkSession, out_root: str) -> DataFrame:
    rows = read_batches(spark, f"{out_root}/tasks")
    if rows is None:
        return spark.createDataFrame([], TASK_SCHEMA)
    return rows.select(*TASK_COLUMNS)
