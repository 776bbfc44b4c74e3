"""Learned estimates: hours a completed task will log, and a category for a new command.

Both learners are grouped statistics computed by Spark aggregations, so
training scales with the data and no group is gathered in one place:
medians use ``percentile_approx`` sketches merged across partitions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklane.functions.text import parse_hours_text
from tasklane.operators.intake import dedupe_requests
from tasklane.schema import COMPLETED
from tasklane.sources import fs

LABEL = "logged_hours"

# Back-off chains tried by the hours model: the first group with enough
# training rows gives the prediction; the last level is the category.
CHAINS = {
    "category": [["category"]],
    "owner_category": [["owner_id", "category"], ["category"]],
    "category_estimate": [["category", "_est"], ["category"]],
    "owner_category_name": [["owner_id", "category", "_name"], ["owner_id", "category"], ["category"]],
}
MIN_SUPPORT = 3


@F.pandas_udf(T.StringType())
def normalize_name(s: pd.Series) -> pd.Series:
    """Task names compared loosely: NFC, case-folded, runs of white space collapsed.

    Spark has no built-in Unicode composition, which some stored names differ in.
    """

    def one(v):
        if v is None:
            return None
        return " ".join(unicodedata.normalize("NFC", v).casefold().split())

    return s.map(one)


def hours_examples(tasks: DataFrame) -> DataFrame:
    """Completed rows with logged hours, with the derived features."""
    return (
        tasks.where((F.col("status") == F.lit(COMPLETED)) & F.col(LABEL).isNotNull())
        .withColumn("_est", F.round(parse_hours_text(F.col("estimated_time")), 1))
        .withColumn("_name", normalize_name(F.col("task")))
    )


def is_test_row() -> Column:
    """Examples held out for testing: those whose request_id has an odd thousands digit.

    Rows that share a request_id stay on one side.
    """
    return F.floor(F.abs(F.col("request_id")) / 1000) % 2 == 1


def _median(c: str) -> Column:
    return F.percentile_approx(c, 0.5, 10000)


def _fit(train: DataFrame, chain: list[list[str]]) -> list[tuple[list[str], DataFrame]]:
    levels = []
    for i, keys in enumerate(chain):
        stats = (
            train.groupBy(*keys)
            .agg(_median(LABEL).alias(f"_m{i}"), F.count(F.lit(1)).alias(f"_n{i}"))
        )
        levels.append((keys, stats))
    return levels


def _predict(rows: DataFrame, levels, fallback: float) -> DataFrame:
    pred = F.lit(None).cast("double")
    out = rows
    for i, (keys, stats) in enumerate(levels):
        renamed = stats.select(
            *[F.col(k).alias(f"_k{i}_{k}") for k in keys], f"_m{i}", f"_n{i}"
        )
        cond = [F.col(k).eqNullSafe(F.col(f"_k{i}_{k}")) for k in keys]
        out = out.join(renamed, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
    # Most specific level with enough support wins; the last level needs one row.
    for i in reversed(range(len(levels))):
        need = 1 if i == len(levels) - 1 else MIN_SUPPORT
        pred = F.when(F.col(f"_n{i}") >= F.lit(need), F.col(f"_m{i}")).otherwise(pred)
    return out.withColumn(
        "predicted_hours", F.greatest(F.lit(0.0), F.coalesce(pred, F.lit(fallback)))
    )


def _mae(pred: DataFrame) -> float:
    return pred.agg(F.avg(F.abs(F.col("predicted_hours") - F.col(LABEL)))).first()[0] or 0.0


def predict_task_hours(tasks: DataFrame) -> DataFrame:
    """Predict logged hours of held-out completed tasks from the others (see :func:`is_test_row`).

    Candidate back-off chains are compared on a held-out fifth of the
    training rows; the best is refit on all training rows. The plain
    category median is one candidate, so the choice is never worse on the
    held-out rows than that baseline.
    """
    columns = ["owner_id", "request_id", "seq", "category", "_est", "_name", LABEL]
    path = fs.fresh_location(tasks.sparkSession, "hours-examples")
    hours_examples(tasks).select(*columns).write.parquet(path)
    ex = tasks.sparkSession.read.parquet(path)  # read by every candidate below
    train = ex.where(~is_test_row())
    test = ex.where(is_test_row())
    holdout = F.abs(F.xxhash64("owner_id", "request_id", "seq")) % 5 == 0
    fit_part, val_part = train.where(~holdout), train.where(holdout)
    fallback_fit = fit_part.agg(_median(LABEL)).first()[0] or 0.0
    best_name, best_mae = "category", None
    for name, chain in CHAINS.items():
        mae = _mae(_predict(val_part, _fit(fit_part, chain), fallback_fit))
        if best_mae is None or mae < best_mae - 1e-12:
            best_name, best_mae = name, mae
    fallback = train.agg(_median(LABEL)).first()[0] or 0.0
    pred = _predict(test, _fit(train, CHAINS[best_name]), fallback)
    return pred.select("owner_id", "request_id", "seq", "predicted_hours")


def category_baseline(tasks: DataFrame) -> DataFrame:
    """The category-median predictor on the same split, for comparison."""
    ex = hours_examples(tasks)
    train = ex.where(~is_test_row())
    test = ex.where(is_test_row())
    fallback = train.agg(_median(LABEL)).first()[0] or 0.0
    return _predict(test, _fit(train, CHAINS["category"]), fallback).select(
        "owner_id", "request_id", "seq", "predicted_hours", LABEL
    )


def suggest_category(requests: DataFrame, tasks: DataFrame) -> DataFrame:
    """Suggest a category for each create command from the owner's past tasks.

    The suggestion is the owner's most used category among past tasks with
    the same name (compared loosely), else the owner's most used category,
    else the category the command gives. ``basis`` says which rule applied
    and ``support`` how many past rows back it.
    """
    past = tasks.select("owner_id", normalize_name(F.col("task")).alias("_name"), "category")
    by_name = (
        past.groupBy("owner_id", "_name", "category")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("owner_id", "_name")
        .agg(F.max(F.struct("_n", "category")).alias("_top"))
        .select("owner_id", "_name", F.col("_top.category").alias("_by_name"), F.col("_top._n").alias("_name_n"))
    )
    by_owner = (
        past.groupBy("owner_id", "category")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("owner_id")
        .agg(F.max(F.struct("_n", "category")).alias("_top"))
        .select("owner_id", F.col("_top.category").alias("_by_owner"), F.col("_top._n").alias("_owner_n"))
    )
    req = dedupe_requests(requests).withColumn("_name", normalize_name(F.col("task")))
    j = req.join(by_name, ["owner_id", "_name"], "left").join(by_owner, "owner_id", "left")
    return j.select(
        "request_id",
        "owner_id",
        "task",
        F.col("category").alias("given_category"),
        F.coalesce("_by_name", "_by_owner", "category").alias("suggested_category"),
        F.when(F.col("_by_name").isNotNull(), F.lit("same_name"))
        .when(F.col("_by_owner").isNotNull(), F.lit("owner_history"))
        .otherwise(F.lit("given"))
        .alias("basis"),
        F.coalesce("_name_n", "_owner_n", F.lit(0)).cast("bigint").alias("support"),
    )
