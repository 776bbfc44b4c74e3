"""Streaming pick resolution against a fixed task snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tasklane.operators.backlog import rank_tasks
from tasklane.schema import PICK_SCHEMA
from tasklane.sources.tables import load_tasks
from tasklane.streaming.common import read_file_stream, start


def start_pick_resolution(
    spark: SparkSession,
    snapshot_path: str,
    source: str,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Resolve each arriving pick to the active task at its position.

    The ranked list is computed once from the snapshot and checkpointed to
    the shared checkpoint folder; each micro-batch of picks joins it on
    (owner, rank) - a stateless stream-static join.
    """
    ranked = (
        rank_tasks(load_tasks(spark, snapshot_path))
        .select(F.col("owner_id").alias("_owner"), F.col("rank").alias("_rank"), "request_id", "seq", "task")
        .checkpoint()
    )
    picks = read_file_stream(spark, source, PICK_SCHEMA, max_files_per_trigger)
    j = picks.join(
        ranked,
        (picks["owner_id"] == ranked["_owner"])
        & ((picks["idx"].cast("bigint") + F.lit(1)) == ranked["_rank"]),
        "left",
    )
    out = j.select(
        "pick_id", "owner_id", "idx", F.col("_rank").isNotNull().alias("found"), "request_id", "seq", "task"
    )
    return start(out, checkpoint, trigger, path=out_path)


def resolved_picks(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path)
