"""Documents that share nearly all of their word shingles.

A document is the set of its distinct word shingles. Two documents are linked
if they share enough of the shingles that either has (their Jaccard
similarity), and every chain of links is one group. No link is missed:

1. Equal sets are merged first, so copies cost nothing.
2. Sizes are cut into bands. Linked sets lie in one band or in neighbouring
   ones, and differ in at most a known number of shingles there.
3. Shingles are dealt into parts by their hash, and each part into thirds.
   With enough parts, linked sets differ in at most one shingle of some part,
   so they agree on two of its thirds. Every choice of two thirds is a
   signature. There are more parts than needed, so those with hardly any
   shingles, which unrelated sets would share, can be left out.
4. Sets that share a signature, directly or through others, form a cluster.
   Only texts of clusters are read again, and their exact similarities decide.

A cluster too large for one task is dealt into blocks. Some of its sets are
shown to every block, which links most of it; only sets that are still apart
from the largest group are then compared with all blocks.

Null texts, empty texts and those without words have no shingles and no links;
with fewer words than a shingle the whole sequence is one; repeated rows are
returned once each, in one group; an empty table gives an empty result; other
columns are never read. Shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.components import connected, merge_roots
from tasklane.llm.tables import stored, text_of
from tasklane.llm.words import spaced_words

SHINGLE_WORDS = 3
MIN_PERCENT = 90
THIRDS = 3
# A signature over fewer shingles is weak; one spare part for so many is kept to do without it.
STRONG = 3
PARTS_A_SPARE = 10
# Shingles of a cluster compared in one task, and sets shown to each block of a larger one, about.
BLOCK_SHINGLES = 1_000_000
SHOWN_SETS = 16
# Ids of clustered documents sent to all executors, at most: some 50 MB.
BROADCAST_IDS = 2_000_000


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    found = spaced_words(text)
    if not found:
        return np.zeros(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), "u8", len(found))
    words = min(words, len(found))
    many = len(found) - words + 1
    out = np.full(many, words, "u8")
    for k in range(words):
        out = mix(out ^ hashes[k : k + many])
    return np.unique(out)


class Signatures:
    """Signatures of shingle sets, at least one of which any two linked sets share."""

    def __init__(self, percent: int):
        self.percent = percent
        self.first = [1]  # the smallest size of each band
        self.parts = []  # the parts of each band and how many are spare; none if linked sets are equal
        while self.first[-1] < 2**40:
            largest = max(self.first[-1], self.first[-1] * 10_000 // percent**2)
            differ = 2 * largest * (100 - percent) // (100 + percent)
            needed = differ // 2 + 1 if differ else 0
            self.parts.append((needed + needed // PARTS_A_SPARE, needed // PARTS_A_SPARE))
            self.first.append(largest + 1)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        band = int(np.searchsorted(self.first, size, "right")) - 1
        bands = [band]
        if 100 * size >= self.percent * self.first[band + 1]:  # may be linked to a larger set
            bands.append(band + 1)
        found = [self._of_band(shingles, b) for b in bands if size and self.parts[b][0]]
        return np.concatenate([np.zeros(0, "u8"), *found])

    def _of_band(self, shingles: np.ndarray, band: int) -> np.ndarray:
        parts, spare = self.parts[band]
        third = (shingles % np.uint64(parts * THIRDS)).astype("i8")
        sums = np.zeros(parts * THIRDS, "u8")
        np.add.at(sums, third, mix(shingles))
        sums = sums.reshape(parts, THIRDS)
        sizes = np.bincount(third, minlength=parts * THIRDS).reshape(parts, THIRDS)
        # All thirds but one, for each of them.
        sums = sums.sum(axis=1, keepdims=True, dtype="u8") - sums
        strong = sizes.sum(axis=1, keepdims=True) - sizes >= STRONG
        places = np.arange(parts * THIRDS, dtype="u8").reshape(parts, THIRDS) + np.uint64(band << 48)
        found = mix(sums + mix(places))
        return found[strong] if (~strong.all(axis=1)).sum() <= spare else found.ravel()


def describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set and its signatures."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(percent)
        for b in batches:
            sizes, digests, found = [], [], []
            for text in b["text"]:
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh128_digest(shingles.tobytes()))
                found.append(signatures.of(shingles).view("i8"))
            ends = np.cumsum([0, *map(len, found)])
            flat = pa.array(np.concatenate([np.zeros(0, "i8"), *found]))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                ["doc_id", "n_shingles", "digest", "signatures"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(
        hashed, f"doc_id {id_type}, n_shingles bigint, digest binary, signatures array<bigint>"
    )


class Overlaps:
    """How many shingles sets have in common, for some of the sets at a time.

    Shingles that many sets have are compared as bits, the others through
    lists of the sets that have them. Those that only one set has are left
    out, so what a set shares with itself is not its size.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, shingle, many = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = many > max(1, len(sets) // 64)
        number = np.cumsum(common) - 1
        bits = np.zeros((len(sets), -(-int(common.sum()) // 64) * 64), "?")
        here = common[shingle]
        bits[owner[here], number[shingle[here]]] = True
        self.bits = np.packbits(bits, axis=1).view("u8")
        rare = ~here & (many[shingle] > 1)
        order = np.argsort(shingle[rare], kind="stable")
        self.holders, held = owner[rare][order], shingle[rare][order]
        self.own = np.argsort(self.holders, kind="stable")  # places of each set's rare shingles
        self.own_first = np.searchsorted(self.holders[self.own], np.arange(len(sets) + 1))
        self.first, self.last = np.searchsorted(held, held, "left"), np.searchsorted(held, held, "right")

    def of(self, rows: np.ndarray) -> np.ndarray:
        """One row for each of ``rows``, one column for every set."""
        out = np.zeros((len(rows), len(self.sizes)), "i8")
        for word in self.bits.T:
            out += np.bitwise_count(word[rows, None] & word)
        for k, row in enumerate(rows.tolist()):
            for place in self.own[self.own_first[row] : self.own_first[row + 1]].tolist():
                out[k, self.holders[self.first[place] : self.last[place]]] += 1
        return out


def link_sets(sets: list[np.ndarray], percent: int, root: np.ndarray, apart: np.ndarray | None = None) -> np.ndarray:
    """Merge the groups of linked sets; ``root`` names the first set of each known group.

    With ``apart``, only those sets are compared with all others. Without it,
    sets are compared until all that were not are in one group.
    """
    overlaps, sizes = Overlaps(sets), np.array([len(s) for s in sets])
    waiting = np.ones(len(sets), "?") if apart is None else apart.copy()
    step = max(1, 2_000_000 // len(sets))
    while True:
        todo = waiting if apart is not None else waiting & (root != np.bincount(root).argmax())
        rows = np.flatnonzero(todo)[:step]
        if not len(rows):
            return root
        shared = overlaps.of(rows)
        a, b = np.nonzero(100 * shared >= percent * (sizes[rows, None] + sizes - shared))
        root = merge_roots(root.copy(), rows[a], b)
        waiting[rows] = False


def links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all linked sets which share a cluster and block.

    ``members`` has cluster, block, doc_id, text, known (a group the set is
    already in) and apart (to be compared with all others, or null for all).
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(group: list[tuple]) -> pa.RecordBatch:
            ids, texts, known, apart = zip(*group)
            _, first, same = np.unique(np.array(known), return_index=True, return_inverse=True)
            root = link_sets(
                [shingle_set(t, words) for t in texts],
                percent,
                first[same],
                None if apart[0] is None else np.array(apart, "?"),
            )
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[k] for k in at.tolist()], pa.int64()) for at in (linked, root[linked])], ["a", "b"]
            )

        key, group = None, []
        for b in batches:
            columns = (b[c].to_pylist() for c in ("cluster", "block", "doc_id", "text", "known", "apart"))
            for cluster, block, *row in zip(*columns):
                if (cluster, block) != key and group:
                    yield found(group)
                    group = []
                key = cluster, block
                group.append(row)
        if group:
            yield found(group)

    dealt = members.repartition("cluster", "block").sortWithinPartitions("cluster", "block")
    return dealt.mapInArrow(link, "a bigint, b bigint")


def similar_groups(
    spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id of its group."""
    described = stored(spark, describe(docs, words, percent), "shingle-sets")
    copies = described.where("n_shingles > 0").groupBy("digest")
    sets = stored(spark, copies.agg(F.min("doc_id").alias("set_id"), F.first("n_shingles").alias("n")), "distinct-sets")
    # Used twice below, from one shuffle.
    signed = copies.agg(F.min("doc_id").alias("set_id"), F.first("signatures").alias("signatures")).select(
        "set_id", F.explode("signatures").alias("signature")
    )
    shared = signed.groupBy("signature").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
    alike = signed.join(shared.where("least < most"), "signature").select("set_id", "least")
    clusters = connected(spark, alike).toDF("set_id", "cluster")

    members = clusters.join(sets.groupBy("set_id").agg(F.sum("n").alias("n")), "set_id")
    sizes = members.groupBy("cluster").agg(
        F.count("*").alias("sets"), F.ceil(F.sum("n") / block_shingles).cast("long").alias("blocks")
    )
    members = stored(
        spark,
        members.join(sizes, "cluster").select(
            "set_id", "cluster", "sets", "blocks", F.pmod(F.xxhash64("set_id"), "blocks").alias("home")
        ),
        "clusters",
    )
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    ids = members.select(F.col("set_id").alias("doc_id"))
    if ids.count() <= BROADCAST_IDS:  # leave other texts out before any is shuffled
        texts = texts.join(F.broadcast(ids), "doc_id", "left_semi")
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    shown = F.pmod(F.xxhash64("set_id", F.lit(1)), "sets") < SHOWN_SETS
    dealt = members.select(
        "cluster", "set_id", F.explode(F.when(shown, every_block).otherwise(F.array("home"))).alias("block")
    ).select("*", F.col("set_id").alias("known"), F.lit(None).cast("boolean").alias("apart"))

    def linked(dealt: DataFrame) -> DataFrame:
        return links(texts.join(dealt, texts["doc_id"] == dealt["set_id"]), words, percent)

    groups = connected(spark, linked(dealt)).toDF("set_id", "root")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        known = large.join(groups, "set_id", "left").withColumn("known", F.coalesce("root", "set_id"))
        largest = known.groupBy("cluster", "known").count().groupBy("cluster").agg(F.max_by("known", "count").alias("main"))
        apart = F.col("known") != F.col("main")
        dealt = known.join(largest, "cluster").select(
            "cluster", "set_id", "known", apart.alias("apart"),
            F.explode(F.when(apart, every_block).otherwise(F.array("home"))).alias("block"),
        )
        groups = connected(spark, groups.union(linked(dealt))).toDF("set_id", "root")

    roots = sets.select("digest", "set_id").join(groups, "set_id", "left")
    return described.join(roots, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
