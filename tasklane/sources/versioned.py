"""A task table stored as numbered versions.

Each version is a complete Parquet table in its own folder. Spark marks a
folder with a ``_SUCCESS`` file once the whole table is written; readers take
the highest version that has one, so they see the old table or the new one
and never a partial write, and a failed write leaves the old table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasklane.schema import TASK_SCHEMA
from tasklane.sources import fs
from tasklane.sources.tables import save_table

PREFIX = "v-"


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders, complete or not, newest first."""
    names = [n for n in fs.list_children(spark, root) if n.startswith(PREFIX) and n[len(PREFIX) :].isdigit()]
    return sorted(names, key=lambda n: int(n[len(PREFIX) :]), reverse=True)


def current_version(spark: SparkSession, root: str) -> str | None:
    return next((n for n in _versions(spark, root) if fs.exists(spark, f"{root}/{n}/_SUCCESS")), None)


def read_current(spark: SparkSession, root: str, schema=TASK_SCHEMA) -> DataFrame:
    name = current_version(spark, root)
    if name is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.schema(schema).parquet(f"{root}/{name}")


def publish(spark: SparkSession, root: str, df: DataFrame) -> str:
    """Write ``df`` as the next version, which readers see once it is complete."""
    newest = next(iter(_versions(spark, root)), f"{PREFIX}0")
    name = f"{PREFIX}{int(newest[len(PREFIX) :]) + 1:06d}"
    save_table(df, f"{root}/{name}")
    return name
