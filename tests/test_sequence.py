"""Skew-safe numbering against a plain window, with one group holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tasklane.operators.sequence import number_within, top_within


def _frame(spark):
    # One hot group (g = 0) with most rows, many small ones, ties broken by id.
    return spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 97).alias("g"),
        (F.col("id") * 7919 % 1000).alias("score"),
        F.col("id"),
        (F.col("id") % 3).cast("string").alias("tag"),
    )


def test_numbering_matches_window_under_skew_and_coalescing(spark):
    conf = spark.conf
    saved = {k: conf.get(k) for k in ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]}
    conf.set("spark.sql.shuffle.partitions", "24")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        df = _frame(spark)
        order = [F.col("score").desc(), F.col("id").asc()]
        got = number_within(
            df, ["g"], order, [-F.floor(F.col("score") / 10)], "n", previous=["id", "tag"], order_key=F.struct(-F.col("score"), "id")
        )
        w = Window.partitionBy("g").orderBy(*order)
        want = df.select(
            "*",
            F.row_number().over(w).alias("n"),
            F.lag("id").over(w).alias("prev_id"),
            F.lag("tag").over(w).alias("prev_tag"),
        )
        assert got.count() == 20000
        assert sorted(got.collect()) == sorted(want.collect())
        # A caller keeping only some columns prunes the plan differently.
        assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())
    finally:
        for k, v in saved.items():
            conf.set(k, v)


def test_top_within_keeps_k_per_group(spark):
    df = _frame(spark)
    top = top_within(df, ["g"], [F.col("score").desc(), F.col("id")], 3, "r")
    counts = {r.g: r["count"] for r in top.groupBy("g").count().collect()}
    assert set(counts.values()) == {3}
    assert top.where("r > 3").count() == 0
