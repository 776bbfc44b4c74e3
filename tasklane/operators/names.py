"""Task names of one owner that nearly agree.

Clicks, history and recurrence go by exact names, so one task under two names
falls apart. Names are compared by the three-letter parts they have in common.
Comparing every two names of an owner would not scale. But two names that
agree well enough must share one of the rarest parts of each: only those that
do are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PART_LETTERS = 3


@F.pandas_udf(StringType())
def composed(s: pd.Series) -> pd.Series:
    """Names in lower case and composed form, with single spaces between words."""
    return s.map(lambda v: " ".join(unicodedata.normalize("NFC", v.lower()).split()))


def similar_names(tasks: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of an owner's stored names whose parts agree to at least ``min_similarity``.

    Similarity is the number of parts both names have over the number either
    has; names that differ in case, spacing or composition only have 1.
    """
    names = tasks.select("owner_id", "task").distinct().withColumn("name", composed("task")).where("name <> ''")
    size = F.length("name")
    starts = F.sequence(F.lit(1), F.greatest(size - (PART_LETTERS - 1), F.lit(1)))
    parts = F.array_distinct(F.transform(starts, lambda k: F.substr("name", k, F.lit(PART_LETTERS))))

    # Sort the parts that a name has in common with others by how many names of the owner have them, and
    # keep the first few: so many that those left out are too few to agree on. Parts of one name only
    # would come first; they find no other name and stay behind.
    each = names.select("owner_id", "name").distinct().select("owner_id", "name", F.explode(parts).alias("part"))
    common = each.groupBy("owner_id", "part").agg(F.count("*").alias("n")).where("n > 1")
    n_parts = F.size("parts")
    must_share = F.ceil(n_parts * min_similarity - 1e-9)
    ranked = each.join(common, ["owner_id", "part"]).groupBy("owner_id", "name").agg(
        F.sort_array(F.collect_list(F.struct("n", "part"))).alias("ranked")
    )
    few = F.greatest(F.size("ranked") - must_share + 1, F.lit(0)).cast("int")
    rare = (
        ranked.withColumn("parts", parts)
        .select("owner_id", "name", "parts", F.explode(F.slice("ranked", F.lit(1), few)).alias("r"))
        .select("owner_id", "name", "parts", F.col("r.part").alias("part"))
    )
    other = rare.select("owner_id", F.col("name").alias("name_b"), F.col("parts").alias("parts_b"), "part")
    shared = F.size(F.array_intersect("parts", "parts_b"))
    similarity = shared / (n_parts + F.size("parts_b") - shared)
    alike = (
        rare.join(other, ["owner_id", "part"])
        .where(F.col("name") < F.col("name_b"))
        .where(F.least(n_parts, F.size("parts_b")) >= min_similarity * F.greatest(n_parts, F.size("parts_b")) - 1e-9)
        .select("owner_id", "name", "name_b", similarity.alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
        .distinct()
    )

    first = names.select("owner_id", "name", F.col("task").alias("a"))
    second = names.select("owner_id", F.col("name").alias("name_b"), F.col("task").alias("b"))
    same = first.join(second.withColumnRenamed("name_b", "name"), ["owner_id", "name"]).where("a < b")
    pairs = alike.join(first, ["owner_id", "name"]).join(second, ["owner_id", "name_b"])
    return pairs.select(
        "owner_id", F.least("a", "b").alias("task_a"), F.greatest("a", "b").alias("task_b"), "similarity"
    ).union(same.select("owner_id", "a", "b", F.lit(1.0)))
