"""Find passages of evaluation benchmarks in training documents.

Each shard of the corpus - the texts of an Arrow batch, a few megabytes at a
time - gets an FM-index over its words: the Burrows-Wheeler transform of the
word sequence with a wavelet matrix for ranks and sampled suffix positions.
Every benchmark window is searched backward in it, all windows at once, and
located through the samples. Words no benchmark item contains cannot be part
of a match, so stretches of other words too short for a window are left out
of the index; that changes no result.

A window is ``width`` consecutive words of an item; a shorter item is one
window. Null and empty texts have no words and match nothing; an empty table
or an empty benchmark gives no hits; repeated rows are judged once each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.encoding import byte_groups
from tasklane.llm.tables import stored, text_of, without
from tasklane.llm.words import plain_words

# Bytes of benchmark text sent to the executors at a time; a larger benchmark
# takes several passes over the corpus, one after the other.
BLOCK_BYTES = 32_000_000
SAMPLE = 8


class WordIndex:
    """FM-index over runs of symbols 1..top; runs are kept apart by symbol 0."""

    def __init__(self, symbols: np.ndarray, top: int):
        n = len(symbols)
        apart = symbols == 0
        # Separators are told apart by position, so no comparison crosses one.
        rank = np.where(apart, np.cumsum(apart), symbols + n)
        step = 1
        while True:
            after = np.zeros(n, "i8")
            after[:-step] = rank[step:]
            key = rank * (2 * n + top + 2) + after
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
            rank = np.empty(n, "i8")
            rank[order] = fresh + 1
            if fresh[-1] == n - 1:
                break
            step *= 2
        self.suffixes = order
        last = symbols[order - 1]
        self.below = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=top + 1))))
        self.levels = []
        left = last
        for bit in range(int(top).bit_length() - 1, -1, -1):
            ones = (left >> bit) & 1
            count = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, count, n - int(count[-1])))
            left = np.concatenate((left[ones == 0], left[ones == 1]))
        self.last = last
        sampled = (order % SAMPLE == 0) | (last == 0)
        self.sampled = sampled

    def occurrences(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each position."""
        start, end = np.zeros_like(before), before
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges that start with each pattern (one per row, equal lengths)."""
        low = np.zeros(len(patterns), "i8")
        high = np.full(len(patterns), len(self.last))
        for symbol in patterns.T[::-1]:
            low = self.below[symbol] + self.occurrences(symbol, low)
            high = self.below[symbol] + self.occurrences(symbol, high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to the nearest sampled one."""
        at, steps = rows.copy(), np.zeros_like(rows)
        walking = np.flatnonzero(~self.sampled[at])
        while len(walking):
            symbol = self.last[at[walking]]
            at[walking] = self.below[symbol] + self.occurrences(symbol, at[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[at[walking]]]
        return self.suffixes[at] + steps


class Windows:
    """The distinct windows of some benchmark items, grouped by length."""

    def __init__(self, items: list[tuple[object, str | None]], width: int):
        found: dict[tuple[bytes, ...], set] = defaultdict(set)
        for item, text in items:
            words = plain_words(text or "")
            for k in range(max(1, len(words) - width + 1) if words else 0):
                found[tuple(words[k : k + width])].add(str(item))
        self.symbol = {w: k + 1 for k, w in enumerate(sorted({w for window in found for w in window}))}
        self.shortest = min(map(len, found), default=width)
        self.groups = []
        for length in sorted({len(w) for w in found}):
            same = [w for w in found if len(w) == length]
            patterns = np.array([[self.symbol[x] for x in w] for w in same])
            self.groups.append((length, patterns, [sorted(found[w]) for w in same]))


def _hits(texts: list[str], windows: Windows) -> tuple[list[int], list[list], list[list[str]]]:
    """For each text: its number of words, merged hit spans and items found."""
    counts, codes = [], []
    for text in texts:
        words = plain_words(text)
        counts.append(len(words))
        codes += map(windows.symbol.get, words)
        codes.append(None)
    known = np.array([c or 0 for c in codes])
    spans: list[list] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], known > 0, [0]))))
    runs = edges.reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= windows.shortest]
    if len(runs):
        keep = np.zeros(len(known) + 1, bool)
        size = runs[:, 1] - runs[:, 0] + 1  # with the separator behind each run
        places = np.repeat(runs[:, 0] - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
        symbols = np.append(known, 0)[places]
        symbols[np.cumsum(size) - 1] = 0
        index = WordIndex(symbols, len(windows.symbol))
        first = np.concatenate(([0], np.cumsum(np.array(counts) + 1)))
        for length, patterns, owners in windows.groups:
            low, high = index.search(patterns)
            hit = np.flatnonzero(high > low)
            if not len(hit):
                continue
            many = (high - low)[hit]
            window = np.repeat(hit, many)
            rows = np.repeat(low[hit] - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
            start = places[index.locate(rows)]
            for k in range(length):
                keep[start + k] = True
            doc = np.searchsorted(first, start, "right") - 1
            for d, w in set(zip(doc.tolist(), window.tolist())):
                items[d].update(owners[w])
        merged = np.flatnonzero(np.diff(np.concatenate(([0], keep, [0])))).reshape(-1, 2)
        owner = np.searchsorted(first, merged[:, 0], "right") - 1
        for d, (a, b) in zip(owner.tolist(), (merged - first[owner][:, None]).tolist()):
            spans[d].append({"start": a, "end": b})
    return counts, spans, [sorted(x) for x in items]


def find_benchmark_passages(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document: doc_id, n_words, spans (words from, to), items (ids as strings), n_hit."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row bigint, doc_id {id_type}, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"
    text_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_of(docs).alias("text"))
    tests = benchmark.select("item_id", text_of(benchmark).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    if blocks > 1:  # so that every pass numbers the rows alike
        rows = stored(spark, rows, "numbered-texts")

    def search_block(block: int) -> tuple[DataFrame, Broadcast]:
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        made: list[Windows] = []

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not made:
                made.append(Windows(items.value, width))
            for b in batches:
                found = [_hits(group, made[0]) for group in byte_groups(b["text"].to_pylist())]
                counts, spans, names = ([x for part in found for x in part[k]] for k in range(3))
                yield pa.RecordBatch.from_arrays(
                    [
                        b["row"],
                        b["doc_id"],
                        pa.array(counts, pa.int64()),
                        pa.array(spans, text_type),
                        pa.array(names, pa.list_(pa.string())),
                    ],
                    ["row", "doc_id", "n_words", "spans", "items"],
                )

        return rows.mapInArrow(search, schema), items

    if blocks == 1:
        hits, _ = search_block(0)
    else:
        found = []
        for block in range(blocks):
            hits, items = search_block(block)
            found.append(stored(spark, hits, "benchmark-passages"))
            items.destroy()
        hits = reduce(DataFrame.union, found).groupBy("row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    places = F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1))
    return hits.withColumn("n_hit", F.size(F.array_distinct(F.flatten(places))).cast("long")).drop("row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    return without(docs, find_benchmark_passages(spark, docs, benchmark).where("n_hit > 0"))
