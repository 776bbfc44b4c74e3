"""Load and save the task tables with their declared schemas.

Reads always pass the declared schema, so nothing is inferred and wall-clock
times stay ``TIMESTAMP_NTZ``. Writes go to a new location: a job never
overwrites the table it is reading.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tasklane.schema import (
    ACTION_SCHEMA,
    MESSAGE_SCHEMA,
    PICK_SCHEMA,
    REQUEST_SCHEMA,
    TASK_SCHEMA,
)

# Table names as stored under a data folder.
TASKS = "todo_tasks"
TEMPLATES = "todo_templates"
REQUESTS = "task_requests"
ACTIONS = "task_actions"
PICKS = "list_picks"
MESSAGES = "chat_messages"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def load_tasks(spark: SparkSession, path: str) -> DataFrame:
    """The whole task table. A missing table is an error, never an empty result."""
    df = _read(spark, path, TASK_SCHEMA)
    df.schema  # resolve now so a missing path fails here
    return df


def load_templates(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """The recurring templates; a table that does not exist is an empty one."""
    try:
        df = _read(spark, path, TASK_SCHEMA)
        df.schema
        return df
    except AnalysisException as exc:
        if missing_ok and exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], TASK_SCHEMA)
        raise


def load_requests(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, REQUEST_SCHEMA)


def load_actions(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, ACTION_SCHEMA)


def load_picks(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, PICK_SCHEMA)


def load_messages(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, MESSAGE_SCHEMA)


def same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return re.sub(r"^file:/*", "/", p.rstrip("/"))

    na, nb = norm(a), norm(b)
    return na == nb or na.startswith(nb + "/") or nb.startswith(na + "/")


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a whole table as Parquet to a location that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_and_reload(spark: SparkSession, df: DataFrame, path: str, schema=TASK_SCHEMA) -> DataFrame:
    """Persist a table to a new location and return what was written."""
    save_table(df, path)
    return _read(spark, path, schema)
