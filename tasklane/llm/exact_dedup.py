"""Exact deduplication of documents with stateful streaming, on built-in functions only.

Two texts are equal when they are the same after all ASCII white space is
deleted. Documents pass through a stream whose keyed state lives on disk
(RocksDB, saved to the shared folder) and never expires. For each digest the
state retains how many documents had it and, of the best one so far, its id
and a locator: the file that holds its text. Where a digest was hit more than
once, the full texts are compared; texts that share a digest but differ are
told apart there.

The kept document of a group is the one with most characters before white
space was deleted, then the smallest id. Null texts are empty texts. A null
id loses to any other. Rows repeated under one id are copies of each other
and share the verdict. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.tables import stored, text_of, without
from tasklane.sources import fs
from tasklane.streaming.common import run_until_done

# State on disk; all partitions of an executor share a small memory, and files
# are not preallocated, since many partitions hold little each.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}


def sha256_hex(content: Column) -> Column:
    return F.sha2(content, 256)


def content_of(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    for code in (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D):
        text = F.replace(text, F.lit(chr(code)), F.lit(""))
    return text


def _best() -> Column:
    """The document to keep: most characters, then the smallest id."""
    return F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("order"), "doc_id", "locator"))


def digest_state(spark: SparkSession, feed: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream stored digests through the keyed state and return what it retains."""
    checkpoint = fs.fresh_location(spark, "dedup-state")
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        seen = reader.parquet(feed).groupBy("digest").agg(F.count("*").alias("group_size"), _best().alias("best"))
        query = (
            seen.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        run_until_done(query)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    state = spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")
    return state.toDF("digest", "group_size", "best")


def deduplicate(
    spark: SparkSession,
    docs: DataFrame,
    digest: Callable[[Column], Column] = sha256_hex,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest."""
    rows = docs.select("doc_id", text_of(docs).alias("text"), F.input_file_name().alias("locator"))
    keyed = rows.select(
        "doc_id",
        F.length("text").alias("n_chars"),
        "locator",
        digest(content_of(F.col("text"))).alias("digest"),
    )
    path = fs.fresh_location(spark, "dedup-feed")
    keyed.write.parquet(path)
    feed = spark.read.schema(keyed.schema).parquet(path)
    state = digest_state(spark, path, feed.schema, files_per_batch)
    grouped = feed.join(state, "digest").select("doc_id", "best.doc_id", "group_size", "digest")
    verdict = grouped.toDF("doc_id", "keep_id", "group_size", "digest")

    # Full texts are read and moved only for documents whose digest was hit.
    hits = verdict.where("group_size > 1").select(F.col("doc_id").alias("hit_id")).hint("shuffle_hash")
    texts = rows.join(hits, rows["doc_id"].eqNullSafe(hits["hit_id"]), "left_semi").select(
        "doc_id", "locator", F.length("text").alias("n_chars"), content_of(F.col("text")).alias("content")
    )
    texts = texts.withColumn("digest", digest(F.col("content")))
    distinct = texts.groupBy("digest", "content").agg(F.count("*").alias("group_size"))
    mixed = distinct.groupBy("digest").count().where("count > 1").select("digest")
    mixed = stored(spark, mixed, "dedup-mixed")
    if not mixed.isEmpty():
        own = texts.join(mixed, "digest")
        best = own.groupBy("digest", "content").agg(F.count("*").alias("group_size"), _best().alias("best"))
        told_apart = own.join(best, ["digest", "content"]).select(
            "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", "digest"
        )
        verdict = verdict.join(mixed, "digest", "left_anti").select(told_apart.columns).union(told_apart)
    return verdict.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def keep_distinct(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The kept document of each group, with all its columns."""
    return without(docs, deduplicate(spark, docs).where("NOT kept"))
