"""Positions in lists as they stood at a given time.

A task holds a place in its owner's list from its creation to its completion,
and tasks never change places with each other, since priority, due date and
creation stay as they are. The task at a position at some time is therefore
the one with that many tasks before it alive at that time.

It is found digit by digit. All tasks an owner ever had are numbered in list
order; for each digit of that number, from the highest, running counts of the
tasks alive below each of its values tell which value holds the position. Each
step reads tasks and picks once, in order of time; no pick is compared with
every task. Only long lists have high digits: the others skip those steps, so
one very long list does not make every list cost more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.functions.order import day_number, list_buckets, list_order
from tasklane.operators.sequence import number_within
from tasklane.schema import ROW_KEY
from tasklane.sources import fs

# The places of an owner's tasks are read in digits of so many bits.
DIGIT_BITS = 4
# Steps that every list takes: enough for 256 tasks.
COMMON_DIGITS = 2


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = fs.fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tasks_at_times(spark: SparkSession, rows: DataFrame, picks: DataFrame) -> DataFrame:
    """Each pick with the task at its zero-based position when it was made.

    ``rows`` are task rows with the times alive_from and alive_until. A pick sees what happened up to and
    at its own time. Where its list was shorter, or the position is negative
    or null, ``found`` is false and the task columns are null.
    """
    numbered = number_within(rows, ["owner_id"], list_order(), list_buckets(), "place")
    numbered = _stored(spark, numbered.select(*ROW_KEY, "task", "place", "alive_from", "alive_until"), "lifetimes")
    highest = numbered.agg(F.max("place")).first()[0] or 0
    digits = -(-max(1, int(highest).bit_length()) // DIGIT_BITS)
    values = range(2**DIGIT_BITS)
    counts = [f"n{v}" for v in values]

    place = F.col("place")
    born = numbered.select("owner_id", "place", F.col("alive_from").alias("at"), F.lit(1).alias("change"))
    gone = numbered.where("alive_until IS NOT NULL").select("owner_id", "place", "alive_until", F.lit(-1))
    changes = born.union(gone)
    found = picks.where("idx >= 0").select(
        "owner_id", "pick_id", F.col("ts").alias("at"), F.lit(0).alias("node"), F.col("idx").cast("long").alias("left")
    )
    first_day = picks.agg(F.min(day_number(F.col("ts")))).first()[0] or 0
    for digit in reversed(range(digits)):
        low = digit * DIGIT_BITS
        day = day_number(F.col("at"))
        if digit < COMMON_DIGITS:  # so few tasks together that all days up to the first pick can be one
            day = F.greatest(day, F.lit(first_day))
        value = F.shiftright(place, low).bitwiseAND(2**DIGIT_BITS - 1)
        # A shift by all 32 bits of an integer would leave it as it is.
        node = F.shiftright(place.cast("long"), low + DIGIT_BITS).cast("int")
        here, waiting = changes, None
        if digit >= COMMON_DIGITS:
            long_lists = F.broadcast(numbered.where(place >= 2**low).select("owner_id").distinct())
            here = changes.join(long_lists, "owner_id", "left_semi")
            waiting = found.join(long_lists, "owner_id", "left_anti")
            found = found.join(long_lists, "owner_id", "left_semi")
        here = here.withColumn("node", node)
        if digit == 0:  # most of the tasks lie where no pick points
            here = here.join(found.select("owner_id", "node").distinct(), ["owner_id", "node"], "left_semi")
        steps = here.select(
            "owner_id",
            "node",
            "at",
            *[F.when(value <= v, F.col("change")).otherwise(0).alias(c) for v, c in zip(values, counts)],
        )
        both = steps.unionByName(found, allowMissingColumns=True)
        is_pick = F.col("pick_id").isNotNull()
        summed = number_within(
            both, ["owner_id", "node"], [F.col("at"), is_pick], [day], "_", running=counts
        ).where(is_pick)
        up_to = [F.col(f"running_{c}") for c in counts]  # alive tasks up to each value of the digit
        left = F.col("left")
        passed = F.size(F.filter(F.array(*up_to), lambda n: n <= left))
        found = summed.where(up_to[-1] > left).select(
            "owner_id",
            "pick_id",
            "at",
            (F.col("node") * 2**DIGIT_BITS + passed).cast("int").alias("node"),
            (left - F.greatest(F.lit(0), *[F.when(n <= left, n) for n in up_to])).alias("left"),
        )
        found = _stored(spark, found if waiting is None else found.unionByName(waiting), "picked")
    hits = found.select("owner_id", "pick_id", F.col("node").alias("place")).join(numbered, ["owner_id", "place"])
    tasks = hits.select("pick_id", F.lit(True).alias("hit"), "request_id", "seq", "task")
    return picks.join(tasks, "pick_id", "left").select(
        "pick_id", "owner_id", "idx", "ts", F.coalesce("hit", F.lit(False)).alias("found"), "request_id", "seq", "task"
    )
