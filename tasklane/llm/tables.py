"""Reading the corpus tables and treating their columns alike in every operator.

Every operator selects the columns it needs under its own names first, so
extra columns, whatever they are called, never reach its work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.sources import fs

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_of(df: DataFrame, column: str = "text") -> Column:
    """The column with null as the empty text."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    before them is computed twice.
    """
    path = fs.fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose id is not among ``dropped``, with all their columns."""
    gone = dropped.select(dropped[key].alias("_dropped_id")).distinct()
    return docs.join(gone, docs[key] == gone["_dropped_id"], "left_anti")
