"""Click streams: first deliveries, hourly activity and live task state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tasklane.functions.time import event_time
from tasklane.operators import lifecycle
from tasklane.schema import ACTION_SCHEMA, COMPLETE, PAIR, PAUSE, START, TASK_COLUMNS
from tasklane.sources import fs
from tasklane.sources.tables import load_tasks
from tasklane.streaming.common import (
    BATCH,
    read_batches,
    read_file_stream,
    start,
    write_batch,
)

CLICK_COLUMNS = lifecycle.CLICK_COLUMNS
STATE_SCHEMA = StructType(
    [
        StructField("owner_id", LongType()),
        StructField("task", StringType()),
        StructField("new_status", StringType()),
        StructField("new_started_at", TimestampNTZType()),
        StructField("set_completed", BooleanType()),
        StructField("new_completed_at", TimestampNTZType()),
        StructField("add_hours", BooleanType()),
        StructField("added", LongType()),
    ]
)


def first_deliveries(clicks: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop repeated deliveries of a click from a click stream.

    By default every ``action_id`` seen is kept in the dedup state, so a
    repeat is dropped however late it comes and in whatever order the
    clicks arrive; the state grows with the number of distinct clicks (use
    the RocksDB state store at scale). With ``delay`` set, the watermark
    follows ``received_at`` - identical in every copy of a click - and state
    lives only ``delay`` past each click: a repeat more than ``delay`` late
    is dropped as late, but so is a first delivery arriving more than
    ``delay`` behind clicks already seen, so use it only for feeds that
    arrive in ``received_at`` order.
    """
    if delay is None:
        return clicks.dropDuplicates(["action_id"]).select(*CLICK_COLUMNS)
    return (
        clicks.withColumn("_arrival", event_time(F.col("received_at")))
        .withWatermark("_arrival", delay)
        .dropDuplicatesWithinWatermark(["action_id"])
        .select(*CLICK_COLUMNS)
    )


def start_action_dedup(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    delay: str | None = None,
) -> StreamingQuery:
    """Stream first deliveries of clicks into an append-only Parquet sink."""
    clicks = read_file_stream(spark, source, ACTION_SCHEMA, max_files_per_trigger)
    return start(first_deliveries(clicks, delay), checkpoint, trigger, path=out_path)


def hour_start(ts: Column) -> Column:
    """The wall-clock hour containing ``ts``."""
    return ts - F.make_dt_interval(
        F.lit(0), F.lit(0), F.extract(F.lit("MINUTE"), ts), F.extract(F.lit("SECOND"), ts)
    )


def _hourly_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("owner_id", hour_start(F.col("ts")).alias("window_start")).agg(
        F.count_if(F.col("action") == F.lit(START)).alias("n_start"),
        F.count_if(F.col("action") == F.lit(PAUSE)).alias("n_pause"),
        F.count_if(F.col("action") == F.lit(COMPLETE)).alias("n_complete"),
    )


def start_owner_activity(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    delay: str | None = None,
) -> StreamingQuery:
    """Hourly click counts per owner, kept as per-batch increments.

    Each micro-batch adds its counts per (owner, hour) under its own batch
    folder; a late click simply adds to its hour in a later batch.
    :func:`owner_activity` sums the increments.
    """
    clicks = first_deliveries(read_file_stream(spark, source, ACTION_SCHEMA, max_files_per_trigger), delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(_hourly_counts(batch), out_root, batch_id)

    return start(clicks, checkpoint, trigger, foreach_batch=write)


def owner_activity(spark: SparkSession, out_root: str) -> DataFrame:
    inc = read_batches(spark, out_root)
    if inc is None:
        return spark.createDataFrame(
            [], "owner_id bigint, window_start timestamp_ntz, n_start bigint, n_pause bigint, n_complete bigint"
        )
    return inc.groupBy("owner_id", "window_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["n_start", "n_pause", "n_complete"]]
    )


def start_task_state(
    spark: SparkSession,
    snapshot_path: str,
    source: str,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep task state current as clicks stream in against a fixed snapshot.

    The clicks of every pair are kept as state of the stream, repeats merged.
    A micro-batch gets them back for just the pairs it touches and replays
    them, so a click that arrives after later-stamped clicks of its pair still
    takes its place in (ts, action_id) order, and no batch reads what earlier
    ones wrote. The new per-pair state and the updated task rows are written
    per batch. State grows with the number of distinct clicks: use the RocksDB
    state store at scale.

    The state belongs to one snapshot and one output folder, named in a file
    beside the checkpoint; a checkpoint that has seen another is refused,
    since its clicks would be missing.
    """
    marker = f"{checkpoint.rstrip('/')}-state"
    identity = f"{snapshot_path} {out_root} {fs.listing(spark, snapshot_path)}"
    seen = fs.read_text(spark, marker)
    if seen is None and fs.exists(spark, checkpoint):
        raise ValueError("this checkpoint belongs to another query; use a new one")
    if seen is not None and seen.strip() != identity:
        raise ValueError("this checkpoint belongs to another snapshot or output; use a new one")
    if seen is None:
        fs.write_text(spark, marker, identity)
    snapshot = load_tasks(spark, snapshot_path)
    clicks = read_file_stream(spark, source, ACTION_SCHEMA, max_files_per_trigger)
    click = F.struct(*[c for c in CLICK_COLUMNS if c not in PAIR])
    held = clicks.groupBy(*PAIR).agg(F.collect_set(click).alias("clicks"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The state and the snapshot are read once, however often the replay looks at them.
        batch = batch.repartition(*PAIR).persist()
        batch.count()  # with its size known, the pairs of a small batch are broadcast and the snapshot stays in place
        own = snapshot.join(batch.select(*PAIR), PAIR, "left_semi").persist()
        write_batch(lifecycle.replay_updates(own, batch.select(*PAIR, F.inline("clicks"))), f"{out_root}/pair_state", batch_id)
        updates = spark.read.schema(STATE_SCHEMA).parquet(f"{out_root}/pair_state/{BATCH}={batch_id}")
        write_batch(lifecycle.apply_pair_updates(own, updates), f"{out_root}/rows", batch_id)
        own.unpersist()
        batch.unpersist()

    return start(held, checkpoint, trigger, foreach_batch=write, output_mode="update")


def task_state(spark: SparkSession, snapshot_path: str, out_root: str) -> DataFrame:
    """The snapshot with the latest state of every pair the stream has seen."""
    snapshot = load_tasks(spark, snapshot_path)
    states = read_batches(spark, f"{out_root}/pair_state", STATE_SCHEMA)
    if states is None:
        return snapshot.select(*TASK_COLUMNS)
    cols = [c for c in states.columns if c not in (BATCH,)]
    latest = (
        states.groupBy(*PAIR)
        .agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_s"))
        .select("_s.*")
    )
    return lifecycle.apply_pair_updates(snapshot, latest)


# Reference SQL (DuckDB) for the final results of the click streams.
OWNER_ACTIVITY_SQL = """
SELECT owner_id, date_trunc('hour', ts) AS window_start,
       count(*) FILTER (WHERE action = 'start') AS n_start,
       count(*) FILTER (WHERE action = 'pause') AS n_pause,
       count(*) FILTER (WHERE action = 'complete') AS n_complete
FROM (SELECT DISTINCT * FROM task_actions) GROUP BY owner_id, date_trunc('hour', ts)
"""
