"""How the vocabulary of each source differs from that of its language.

Per language, the terms that stand in enough documents are kept, and every
source gives each of them a smoothed share, in billionths. Two sources are as
far apart as their shares differ, summed over all kept terms; a source's own
terms are those it uses more than its language does.

Most terms are missing from most sources, so a column of counts is mostly
runs. The vocabulary is put in an order that brings terms with equal counts
together, and each source's column becomes a list of runs. To compare two
sources, their run boundaries are merged, and each stretch between boundaries
adds the difference of the two shares times its length. Ranges of the
vocabulary are compared in different tasks; their sums are exact whole numbers.

Null texts, languages and sources count as empty ones. A source without terms
still takes part, with equal shares for all terms; a language without kept
terms has distances of zero. Repeated rows count once each; an empty table
gives an empty result; other columns are never read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasklane.llm.tables import stored, text_of
from tasklane.llm.words import letter_words

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
# Added to every count, so that a missing term is rare but not impossible.
SMOOTHING = 5
UNITS = 1_000_000_000
# Distinct terms counted before they leave a Python worker.
HELD_TERMS = 400_000


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with the term)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (places, docs_with) in held.items():
                terms = pa.array(list(places), pa.binary()).cast(pa.string())
                columns = [
                    pa.array([lang] * len(places), pa.string()),
                    pa.array([source] * len(places), pa.string()),
                    terms,
                    pa.array(list(places.values()), pa.int64()),
                    pa.array([docs_with[t] for t in places], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            held.clear()

        for b in batches:
            for text, lang, source in zip(b["text"], b["lang"].to_pylist(), b["source"].to_pylist()):
                words = letter_words(text.as_py())
                places, docs_with = held[lang, source]
                places.update(words)
                docs_with.update(set(words))
            if sum(len(places) for places, _ in held.values()) > HELD_TERMS:
                yield from flush()
        yield from flush()

    rows = docs.select(*(text_of(docs, c).alias(c) for c in ("text", "lang", "source")))
    parts = rows.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share in units, rounded down, plus one; exact at any size."""
    return F.lit(1) + F.call_function(
        "div", (n + SMOOTHING).cast("decimal(19,0)") * F.lit(UNITS), total + F.lit(SMOOTHING) * terms
    )


def shares(n: np.ndarray, weight: int) -> np.ndarray:
    """The same for an array of counts; ``weight`` is the smoothed total."""
    rest, out = n + SMOOTHING, np.zeros(len(n), "i8")
    for _ in range(3):  # three decimal digits at a time stay within 64 bits
        rest = rest * 1000
        out = out * 1000 + rest // weight
        rest %= weight
    return out + 1


Runs = tuple[np.ndarray, np.ndarray]  # where each run starts, and the value it has


def encode_runs(places: np.ndarray, counts: np.ndarray, terms: int) -> Runs:
    """The runs of a column of ``terms`` counts that is zero except at ``places``."""
    column = np.zeros(terms, "i8")
    column[places] = counts
    starts = np.flatnonzero(np.diff(column, prepend=-1))
    return starts, column[starts]


def distance(a: Runs, b: Runs, terms: int) -> int:
    """Sum over all terms of the difference of two columns."""
    starts = np.union1d(a[0], b[0])
    values = [runs[1][np.searchsorted(runs[0], starts, "right") - 1] for runs in (a, b)]
    return int((np.abs(values[0] - values[1]) * np.diff(starts, append=terms)).sum())


def source_distances(vocabulary: DataFrame, weights: dict[str, dict[str, int]]) -> DataFrame:
    """lang, a, b (a before b) and value, for all sources of each language with terms."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, Counter] = defaultdict(Counter)
        for b in batches:
            langs = np.array(b["lang"].to_pylist(), object)
            for lang in dict.fromkeys(langs.tolist()):
                block = b.filter(pa.array(langs == lang))
                cells, terms = block["cells"], len(block)
                sizes = np.diff(cells.offsets.to_numpy())
                place = np.repeat(np.arange(terms), sizes)
                flat = cells.flatten()
                source, n = flat.field("source").dictionary_encode(), flat.field("n").to_numpy()
                code = source.indices.to_numpy()
                code_of = {s: k for k, s in enumerate(source.dictionary.to_pylist())}
                runs = {}
                for name, weight in weights[lang].items():
                    here = code == code_of.get(name, -1)
                    starts, counts = encode_runs(place[here], n[here], terms)
                    runs[name] = starts, shares(counts, weight)
                for x, y in combinations(runs, 2):
                    sums[lang][x, y] += distance(runs[x], runs[y], terms)
        for lang, found in sums.items():
            a, b = zip(*found) if found else ((), ())
            columns = [pa.array(c, pa.string()) for c in ([lang] * len(found), a, b)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(list(found.values()), pa.int64())], ["lang", "a", "b", "value"]
            )

    # Terms with equal counts everywhere have the same hash, so they end up side by side.
    ordered = (
        vocabulary.select("lang", "total", F.xxhash64("cells").alias("alike"), "cells")
        .repartitionByRange("lang", "total", "alike")
        .sortWithinPartitions("lang", "total", "alike")
    )
    parts = ordered.select("lang", "cells").mapInArrow(compare, "lang string, a string, b string, value bigint")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(spark: SparkSession, docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far apart the sources of each language are, and the terms that mark each one.

    Returns lang, source, part, item, value and rank. In part ``pair`` item is
    another source of the language and value their distance; in part ``term``
    item is one of the ``top`` terms the source uses more than its language
    does, and value is by how much.
    """
    # One row per term, with its count in each source that has it.
    vocabulary = stored(
        spark,
        count_terms(docs)
        .groupBy("lang", "term")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("n").alias("total"),
            F.sort_array(F.collect_list(F.struct("source", "n"))).alias("cells"),
        )
        .where(F.col("docs") >= least)
        .drop("docs"),
        "vocabulary",
    )
    cells = vocabulary.select("lang", "term", "total", F.inline("cells"))
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    sources = (
        docs.select(text_of(docs, "lang").alias("lang"), text_of(docs, "source").alias("source"))
        .distinct()
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("source_total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0)
    )
    sources = stored(spark, sources, "sources")

    # One number per source, where the result has one row per pair of sources.
    weights: dict[str, dict[str, int]] = defaultdict(dict)
    for r in sources.where("terms > 0").orderBy("lang", "source").collect():
        weights[r["lang"]][r["source"]] = r["source_total"] + SMOOTHING * r["terms"]
    apart = source_distances(vocabulary, dict(weights))
    blank = sources.where("terms = 0").select("lang", "source")
    alike = blank.toDF("lang", "a").join(blank.toDF("lang", "b"), "lang").where("a < b").withColumn("value", F.lit(0))
    ways = [F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")]
    pairs = apart.union(alike).select("lang", F.inline(F.array(*ways)), "value")

    own = _share(F.col("n"), F.col("source_total"), F.col("terms"))
    usual = _share(F.col("total"), F.col("lang_total"), F.col("terms"))
    marks = cells.join(sources, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), (own - usual).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", F.col("value").cast("long").alias("value"), "rank"]
    return (
        pairs.withColumn("part", F.lit("pair"))
        .withColumn("rank", F.row_number().over(order))
        .select(columns)
        .union(
            marks.where("value > 0")
            .withColumn("part", F.lit("term"))
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select(columns)
        )
    )
