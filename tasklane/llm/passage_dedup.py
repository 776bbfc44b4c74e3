"""Passages that repeat within or across documents, by content-defined chunking.

A gear hash rolls over the bytes of a text and cuts it wherever the hash of
the last 16 bytes falls under a threshold, so an insertion moves the cuts
around it and no others: equal passages fall into equal chunks wherever they
stand. Chunks with equal digests are copies of each other. Neighbouring
chunks that are all repeated form a span, and spans too short to be more than
common phrases are dropped.

The first occurrence of a chunk (smallest id, then position) is the original;
``redundant_bytes`` counts what could be deleted without losing any passage.
Null and empty texts have no chunks; the rows repeated under one id count as
one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklane.llm.encoding import byte_groups
from tasklane.llm.tables import text_of

# Mean bytes between cuts; a cut too soon after another is skipped, and chunks
# without a cut end at the greatest size.
CHUNK_BYTES = 18
SHORTEST_CHUNK = 8
LONGEST_CHUNK = 256
# The least bytes of a repeated span; about 13 words.
LEAST_SPAN = 80
_GEAR = np.random.default_rng(16).integers(0, 2**16, 256, dtype="u2")


def cut_points(data: bytes, mean: int = CHUNK_BYTES) -> np.ndarray:
    """Ends of the chunks of ``data``, the last one at its end."""
    rolled = _GEAR[np.frombuffer(data, "u1")]
    for step in (1, 2, 4, 8):
        shifted = rolled.copy()
        shifted[step:] += rolled[:-step] << np.uint16(step)
        rolled = shifted
    cuts = np.flatnonzero(rolled < 65536 // mean) + 1
    ends = np.append(cuts[np.diff(cuts, prepend=-SHORTEST_CHUNK) >= SHORTEST_CHUNK], len(data))
    ends = ends[: len(ends) - (len(ends) > 1 and ends[-1] == ends[-2])]
    long = np.diff(ends, prepend=0)
    if (late := np.flatnonzero(long > LONGEST_CHUNK)).size:
        more = [np.arange(ends[k] - long[k], ends[k], LONGEST_CHUNK)[1:] for k in late]
        ends = np.unique(np.concatenate([ends, *more]))
    return ends


def chunks(docs: DataFrame) -> DataFrame:
    """doc_id, start and stop (bytes of the UTF-8 text) and digest of every chunk.

    ``again`` is true where the same text had the chunk before.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            done = 0
            for group in byte_groups(b["text"].to_pylist()):
                digests, starts, stops, owners, again = [], [], [], [], []
                for k, text in enumerate(group, done):
                    data = text.encode("utf-8", "replace")
                    if data:
                        stop = cut_points(data)
                        start = np.concatenate(([0], stop[:-1]))
                        own = [xxhash.xxh3_64_intdigest(data[i:j]) for i, j in zip(start.tolist(), stop.tolist())]
                        later = np.ones(len(own), bool)
                        later[np.unique(np.array(own, "u8"), return_index=True)[1]] = False
                        digests += own
                        again.append(later)
                        starts.append(start)
                        stops.append(stop)
                        owners.append(np.full(len(stop), k))
                done += len(group)
                if digests:
                    yield pa.RecordBatch.from_arrays(
                        [
                            b["doc_id"].take(pa.array(np.concatenate(owners))),
                            pa.array(np.concatenate(starts).astype("i4")),
                            pa.array(np.concatenate(stops).astype("i4")),
                            pa.array(np.array(digests, "u8").view("i8")),
                            pa.array(np.concatenate(again)),
                        ],
                        ["doc_id", "start", "stop", "digest", "again"],
                    )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(
        cut, f"doc_id {id_type}, start int, stop int, digest bigint, again boolean"
    )


def repeated_passages(docs: DataFrame, least_span: int = LEAST_SPAN) -> DataFrame:
    """One row per document with a repeated passage.

    doc_id, spans (bytes from, to, and the id of the document that has the
    passage first), repeated_bytes and redundant_bytes.
    """
    pieces = chunks(docs)
    # Taking extremes first, with partial results in every task, leaves only
    # repeated digests for the join; a very common chunk is one row there.
    repeated = (
        pieces.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.max("again").alias("within"))
        .where("first_id <> last_id OR within")
        .drop("last_id", "within")
    )
    in_order = Window.partitionBy("doc_id").orderBy("start")
    found = (
        pieces.join(repeated, "digest")
        .select(
            "doc_id",
            "start",
            "stop",
            "first_id",
            (F.col("again") | (F.col("first_id") != F.col("doc_id"))).alias("redundant"),
            F.lag("start").over(in_order).alias("start_before"),
            F.lag("stop").over(in_order).alias("stop_before"),
        )
        .where("start_before IS NULL OR start_before <> start")
    )
    opens = F.coalesce(F.col("start") != F.col("stop_before"), F.lit(True)).cast("int")
    size = F.col("stop") - F.col("start")
    spans = (
        found.withColumn("span", F.sum(opens).over(in_order))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min("first_id").alias("first_id"),
            F.sum(F.when(F.col("redundant"), size).otherwise(0)).alias("redundant"),
        )
        .where(size >= least_span)
    )
    return spans.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop", "first_id"))).alias("spans"),
        F.sum(F.col("stop") - F.col("start")).alias("repeated_bytes"),
        F.sum("redundant").alias("redundant_bytes"),
    )
