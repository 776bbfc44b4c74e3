"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A document's fingerprint has one bit for each bit of the 64-bit hashes of its
word shingles, set where more than half of the hashes have it set. Documents
whose fingerprints differ in a few bits are linked, and every chain of links
is one group.

Equal fingerprints are merged first, so copies cost nothing. If two
fingerprints differ in at most ``max_bits`` bits, one of ``max_bits + 1``
blocks of their bits is equal in both; each fingerprint therefore meets its
partners in the group of some block. The same holds for the bits outside the
block, so a group too large for one task is split by blocks of those, again
and again if need be. Within a task the groups are sorted by
Gray rank, which puts alike fingerprints side by side. Bits that neighbours
share are factored out into upper nodes, level by level, and a search walks
down from the top, adding up differences and dropping a whole node once they
exceed the limit. Only a spanning set of links leaves a task.

Null and empty texts have fingerprint zero and are linked like any other;
texts with fewer words than a shingle are one shingle; rows repeated under one
id are one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.components import connected, merge_roots
from tasklane.llm.encoding import byte_groups
from tasklane.llm.tables import stored, text_of, without
from tasklane.llm.words import spaced_words

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
FAN_OUT = 8
# Groups up to this size are searched together, larger ones one by one.
SMALL_GROUP = 64
ROWS_A_TASK = 2_000_000
# Larger groups are split; at least 2 ** max_bits, as so few have no bits left to split by.
LARGEST_GROUP = 200_000


def shingle_hashes(text: str, words: int) -> list[int]:
    found = spaced_words(text)
    joined = b" ".join(found)
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(joined, SEED)] if found else []
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    return [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[words - 1 :])]


def fingerprints_of(texts: list[str], words: int) -> np.ndarray:
    hashes = [shingle_hashes(t, words) for t in texts]
    sizes = np.array([len(h) for h in hashes])
    out = np.zeros(len(texts), ">u8")
    some = sizes > 0
    if some.any():
        flat = np.array([x for h in hashes for x in h], ">u8")
        starts = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
        bits = np.unpackbits(flat.view("u1").reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, starts, axis=0, dtype="i4")
        out[some] = np.packbits(2 * ones > sizes[some, None], axis=1).view(">u8").ravel()
    return out.astype("u8")


def fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint, as a signed 64-bit number."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            groups = [fingerprints_of(g, words) for g in byte_groups(b["text"].to_pylist())]
            values = np.concatenate([np.zeros(0, "u8"), *groups]).view("i8")
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(values)], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(
        hash_texts, f"doc_id {id_type}, fingerprint bigint"
    )


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the reflected Gray order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A forest over fingerprints in Gray order, one tree for each group.

    A node keeps the bits, set or clear, that all fingerprints below it share
    and its parent's do not; level 0 are the fingerprints themselves.
    """

    def __init__(self, values: np.ndarray, group: np.ndarray):
        self.levels = []
        first = np.arange(len(values))
        ones, zeros = values, ~values
        while True:
            self.levels.append({"first": first, "ones": ones, "zeros": zeros})
            opens = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            place = np.arange(len(group)) - np.repeat(opens, np.diff(np.append(opens, len(group))))
            if place.max() == 0:
                break
            first = np.flatnonzero(place % FAN_OUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first)
            group = group[first]
        self.roots = group
        for k, level in enumerate(self.levels[:-1]):
            level["parent"] = np.searchsorted(self.levels[k + 1]["first"], np.arange(len(level["first"])), "right") - 1
        for level, upper in zip(self.levels[:-1], self.levels[1:]):
            upper["last"] = np.append(upper["first"][1:], len(level["first"]))
        for level, upper in zip(self.levels[:-1], self.levels[1:]):
            level["ones"] = level["ones"] & ~upper["ones"][level["parent"]]
            level["zeros"] = level["zeros"] & ~upper["zeros"][level["parent"]]

    def near(self, values: np.ndarray, roots: np.ndarray, limit: int, alike=None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, fingerprint) that differ in at most ``limit`` bits.

        ``alike(level, queries, nodes)`` may name pairs that need no search.
        """
        query, node, off = np.arange(len(values)), roots, np.zeros(len(values), "i8")
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            q = values[query]
            off = off + np.bitwise_count((q & level["zeros"][node]) | (~q & level["ones"][node]))
            keep = off <= limit
            if alike is not None:
                keep &= ~alike(k, query, node)
            query, node, off = query[keep], node[keep], off[keep]
            if k:
                many = level["last"][node] - level["first"][node]
                start = np.repeat(level["first"][node] - np.concatenate(([0], np.cumsum(many)[:-1])), many)
                query, off = np.repeat(query, many), np.repeat(off, many)
                node = start + np.arange(len(query))
        return query, node


def links_within(values: np.ndarray, group: np.ndarray, limit: int) -> np.ndarray:
    """For each fingerprint, the position of a representative it is linked to.

    Chains of links inside a group end at one representative. ``values`` and
    ``group`` are sorted by group, then Gray rank.
    """
    root = np.arange(len(values))
    opens = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(opens, len(group)))
    small = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
    for at in np.array_split(np.flatnonzero(small), small.sum() // 200_000 + 1):
        if len(at):
            # A slice may open within a group: its first rows are searched with the whole group.
            at = np.arange(opens[np.searchsorted(opens, at[0], "right") - 1], at[-1] + 1)
            at = at[small[at]]
            _, own = np.unique(group[at], return_inverse=True)
            query, found = GrayIndex(values[at], own).near(values[at], own, limit)
            root = merge_roots(root, at[query], at[found])
    for start, size in zip(opens[sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist()):
        root[start : start + size] = start + _links_in_large(values[start : start + size], limit)
    return root


def _links_in_large(values: np.ndarray, limit: int, step: int = 1024) -> np.ndarray:
    index = GrayIndex(values, np.zeros(len(values), "i8"))
    root = np.arange(len(values))
    for start in range(0, len(values), step):
        low, high = [root], [root]  # a node whose fingerprints are in one set has low = high
        for level in index.levels[1:]:
            low.append(np.minimum.reduceat(low[-1], level["first"]))
            high.append(np.maximum.reduceat(high[-1], level["first"]))

        def alike(k: int, query: np.ndarray, node: np.ndarray) -> np.ndarray:
            mine = root[start + query]
            return (low[k][node] == mine) & (high[k][node] == mine)

        part = values[start : start + step]
        query, found = index.near(part, np.zeros(len(part), "i8"), limit, alike)
        root = merge_roots(root.copy(), start + query, found)
    return root


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """``mask``, a signed 64-bit number, with each of ``max_bits + 1`` blocks of its clear bits set."""
    clear = [b for b in range(64) if not mask >> b & 1]
    blocks = np.array_split(np.array(clear, "u8"), max_bits + 1)
    return [mask | int(np.bitwise_or.reduce(np.uint64(1) << b).astype("i8")) for b in blocks]


def grouped(distinct: DataFrame, max_bits: int, largest: int) -> DataFrame:
    """fingerprint and mask: those equal in the bits of a mask are one group.

    Any two fingerprints within ``max_bits`` of each other share a group, and
    no group has more than ``largest`` rows.
    """
    block = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("block")
    masks = F.array(*map(F.lit, finer_masks(0, max_bits)))
    rows = distinct.select("fingerprint", F.explode(masks.cast("array<bigint>")).alias("mask"))
    done = []
    while large := rows.groupBy("mask", block).count().where(F.col("count") > largest).collect():
        split = F.broadcast(
            distinct.sparkSession.createDataFrame(
                [(r["mask"], r["block"], finer_masks(r["mask"], max_bits)) for r in large],
                "mask bigint, block bigint, finer array<bigint>",
            )
        )
        rows = rows.select("fingerprint", "mask", block)
        done.append(rows.join(split, ["mask", "block"], "left_anti").select("fingerprint", "mask"))
        rows = rows.join(split, ["mask", "block"]).select("fingerprint", F.explode("finer").alias("mask"))
    return reduce(DataFrame.union, done, rows)


def fingerprint_links(
    distinct: DataFrame, max_bits: int = MAX_BITS, tasks: int = 12, largest: int = LARGEST_GROUP
) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other."""
    rows = grouped(distinct, max_bits, largest)
    dealt = rows.repartition(tasks, "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(b["mask"].to_numpy(), b["fingerprint"].to_numpy()) for b in batches if len(b)]
        if not table:
            return
        mask, value = (np.concatenate(c).view("u8") for c in zip(*table))
        order = np.lexsort((gray_rank(value), value & mask, mask))
        mask, value = mask[order], value[order]
        group = np.cumsum(np.concatenate(([0], (np.diff(value & mask) != 0) | (np.diff(mask) != 0))))
        root = links_within(value, group, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        value = value.view("i8")
        yield pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], ["a", "b"])

    return dealt.mapInArrow(link, "a bigint, b bigint")


def near_groups(
    spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id, the smallest id of its group."""
    prints = stored(spark, fingerprint(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), (max_bits + 1) * distinct.count() // ROWS_A_TASK + 1
    )
    groups = connected(spark, fingerprint_links(distinct.select("fingerprint"), max_bits, tasks))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(least, "root").drop("root", "least"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    return without(docs, near_groups(spark, docs).where("doc_id <> component_id"))
