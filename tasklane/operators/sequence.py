"""Numbering rows within groups without putting a whole group in one task.

``row_number().over(Window.partitionBy(g))`` sends every row of a group to
one task, and one owner may hold a large share of all rows. Here each group is
cut into buckets by values its sort order starts with - a priority, a day - so
that buckets follow one another in that order:

1. rows are counted per bucket, with partial counts in every task;
2. a running total over each group's buckets says how many rows come before;
3. a row's number is that total plus its place within its bucket.

Buckets are values, not samples, so every re-run and every branch of a plan
agrees on them and nothing needs a checkpoint. Numbering within a bucket and
the join with the totals use the same keys: the rows are shuffled once. A
group has as many buckets as it has distinct days and priorities, however many
rows it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    buckets: Sequence[Column],
    name: str = "rank",
    previous: Sequence[str] = (),
    order_key: Column | None = None,
    prefix: str = "prev_",
    running: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` (1..n within each group, following ``order``).

    ``buckets`` are non-null values that, ascending, sort rows the way
    ``order`` does, leaving ties. Group columns are never null. For each
    column in ``previous``, also add ``prefix + column``: its value on the
    previous row of the group (null on the first row); ``order_key`` is then
    the order as one ascending value. For each column in ``running``, add
    ``running_ + column``: its sum over the group's rows up to this one.
    """
    names = [f"_bucket_{k}" for k in range(len(buckets))]
    keys = [*group_cols, *names]
    dealt = df.select("*", *[b.alias(n) for b, n in zip(buckets, names)])
    totals = [F.count(F.lit(1)).alias("_n")]
    if previous:
        totals.append(F.max_by(F.struct(*previous), order_key).alias("_last"))
    totals += [F.sum(c).alias(f"_sum_{c}") for c in running]
    in_group = Window.partitionBy(*group_cols).orderBy(*names)
    earlier = in_group.rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*keys).agg(*totals)
    sums = sums.select(
        *keys,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        *([F.lag("_last").over(in_group).alias("_last_before")] if previous else []),
        *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_sum_before_{c}") for c in running],
    )
    in_bucket = Window.partitionBy(*keys).orderBy(*order)
    numbered = dealt.select(
        "*",
        F.row_number().over(in_bucket).alias("_place"),
        *[F.lag(c).over(in_bucket).alias(f"_lag_{c}") for c in previous],
        *[F.sum(c).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_sum_{c}") for c in running],
    )
    return numbered.join(sums, keys).select(
        *df.columns,
        (F.col("_before") + F.col("_place")).cast("int").alias(name),
        *[
            F.when(F.col("_place") == 1, F.col("_last_before").getField(c)).otherwise(F.col(f"_lag_{c}")).alias(prefix + c)
            for c in previous
        ],
        *[(F.col(f"_sum_before_{c}") + F.coalesce(f"_sum_{c}", F.lit(0))).alias(f"running_{c}") for c in running],
    )


def top_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k, for a small fixed ``k``.

    A filter on ``row_number() <= k`` plans as a ``WindowGroupLimit`` that
    keeps at most ``k`` rows per group in every map task before the shuffle,
    so a huge group sends only ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))
