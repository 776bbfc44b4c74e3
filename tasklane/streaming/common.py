"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tasklane.sources import fs

BATCH = "batch_id"


def read_file_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over a landing folder, or over one stored file."""
    source = path
    if fs.is_file(spark, path):
        # A file stream lists a folder or a glob; a one-file glob streams that file.
        source = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the output of one micro-batch: re-running a batch never duplicates rows."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema=None, upto: int | None = None) -> DataFrame | None:
    """All micro-batch outputs under ``root`` (with ``batch_id``), or None if there are none."""
    if not any(n.startswith(f"{BATCH}=") for n in fs.list_children(spark, root)):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(BATCH, LongType())]))
    df = reader.parquet(root)
    if upto is not None:
        df = df.where(F.col(BATCH) <= F.lit(upto))
    return df


def start(
    writer_df: DataFrame,
    checkpoint: str,
    trigger: dict | None,
    *,
    path: str | None = None,
    foreach_batch=None,
    output_mode: str = "append",
) -> StreamingQuery:
    w = writer_df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    return w.format("parquet").option("path", path).start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
