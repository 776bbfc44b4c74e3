"""Pack tokenised documents into as few fixed-length training sequences as possible.

Lengths are whole numbers up to the sequence length, so the packing is
decided on their histogram, whose size does not depend on the corpus:

1. Lengths above a threshold are sorted, cut into groups of equal
   cardinality and rounded up to the longest of their group.
2. With so few sizes left, the best mix of sequence layouts is a small linear
   programme, solved by generating layouts as they pay off.
3. The layouts are filled with the actual lengths, longest first, and
   whatever was not placed - the small documents and the remainders of
   rounding - goes into the fullest sequence it fits, longest first.

The plan is a list of runs of equal sequences. Spark then numbers the pieces
of each length, in salted groups so that no length lands in one task, and
every piece looks up its place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasklane.llm.encoding import encoder, tokenizer_path
from tasklane.llm.tables import stored, text_of

END_ID = 2
# Rows of one length that a single task numbers, about.
ROWS_A_SALT = 1_000_000

Run = tuple[list[tuple[int, int]], int]  # [(length, how many of it)], sequences like this


def _best_layout(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put in one sequence for the greatest total worth."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.flatnonzero(sizes <= room)
        if len(fits):
            total = best[room - sizes[fits]] + worth[fits]
            k = int(total.argmax())
            if total[k] > best[room] + 1e-12:
                best[room], choice[room] = total[k], fits[k]
    layout, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            layout[choice[room]] += 1
            room -= sizes[choice[room]]
    return layout


def optimise_layouts(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 400
) -> list[tuple[np.ndarray, int]]:
    """Whole numbers of sequences per layout that use at most ``counts`` of each size."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(rounds):
        inverse = np.linalg.inv(basis)
        worth = inverse.sum(axis=0)
        layout = _best_layout(sizes, worth, capacity)
        if worth @ layout <= 1 + 1e-7:
            break
        amounts, step = inverse @ counts, inverse @ layout
        usable = step > 1e-9
        ratio = np.where(usable, np.maximum(amounts, 0) / np.where(usable, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = layout
    amounts = np.linalg.solve(basis, counts.astype(float))
    return [(basis[:, k].astype(int), int(x + 1e-6)) for k, x in enumerate(amounts) if x >= 1]


def _take(stock: list[list[int]], n: int) -> list[tuple[int, int]]:
    """Remove ``n`` documents, longest first; stock: [length, how many], longest last."""
    out = []
    while n and stock:
        used = min(n, stock[-1][1])
        out.append((stock[-1][0], used))
        stock[-1][1] -= used
        n -= used
        if not stock[-1][1]:
            stock.pop()
    return out


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Decide the contents of every sequence from how often each length occurs.

    Which lengths count as large decides how much best fit is left to do; the
    plan is made for several thresholds and the one with fewest sequences wins.
    """
    plans = [_plan(histogram, capacity, above) for above in (1 / 2, 1 / 4, 1 / 5)]
    return min(plans, key=lambda runs: sum(times for _, times in runs))


def _plan(histogram: dict[int, int], capacity: int, above: float, groups: int = 48) -> list[Run]:
    runs: list[Run] = []
    left = {size: n for size, n in histogram.items() if n > 0}
    if capacity in left:
        runs.append(([(capacity, 1)], left.pop(capacity)))
    large = sorted(size for size in left if size > capacity * above)
    total = sum(left[size] for size in large)
    stocks: list[list[list[int]]] = []
    if total:
        share, room = -(-total // groups), 0
        for size in reversed(large):
            n = left.pop(size)
            while n:
                if not room:
                    stocks.append([])
                    room = share
                used = min(n, room)
                stocks[-1].insert(0, [size, used])
                n, room = n - used, room - used
        merged: dict[int, list[list[int]]] = {}
        for stock in stocks:  # groups that round up to the same size are one
            merged[stock[-1][0]] = stock + merged.get(stock[-1][0], [])
        stocks = list(merged.values())
        sizes = np.array(list(merged))
        counts = np.array([sum(n for _, n in stock) for stock in stocks])
        for layout, times in optimise_layouts(sizes, counts, capacity):
            slots = []
            for g, k in enumerate(layout.tolist()):
                slots += [_take(stocks[g], times)[::-1] for _ in range(k)]
            times = min(sum(n for _, n in s) for s in slots)
            while times:
                same = min(s[-1][1] for s in slots)
                held: dict[int, int] = {}
                for s in slots:
                    held[s[-1][0]] = held.get(s[-1][0], 0) + 1
                    size, n = s.pop()
                    if n > same:
                        s.append((size, n - same))
                runs.append((list(held.items()), same))
                times -= same
            for s in slots:  # what rounding errors of the programme left over
                for size, n in s:
                    left[size] = left.get(size, 0) + n
    for stock in stocks:
        for size, n in stock:
            left[size] = left.get(size, 0) + n
    return _best_fit(runs, left, capacity)


def _best_fit(runs: list[Run], left: dict[int, int], capacity: int) -> list[Run]:
    """Put each remaining length, longest first, into the fullest sequences with room."""
    by_room: dict[int, list[Run]] = {}
    rooms: list[int] = []

    def put(run: Run) -> None:
        room = capacity - sum(size * n for size, n in run[0])
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append(run)

    for run in runs:
        put(run)
    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            k = bisect_left(rooms, size)
            if k == len(rooms):
                fit, held, times = capacity // size, [], n
            else:
                room = rooms[k]
                held, times = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[k]
                fit = room // size
            fit = min(fit, n)
            used = min(times, n // fit)
            put((held + [(size, fit)], used))
            if held and times > used:
                put((held, times - used))
            n -= fit * used
    return [run for room in rooms for run in by_room[room]]


def _places(runs: list[Run]) -> dict[str, np.ndarray]:
    """For each length and rank among its pieces, where the piece goes."""
    rows, used, sequence = [], {}, 0
    for held, times in runs:
        offset = 0
        for size, n in held:
            first = used.get(size, 0)
            rows.append((size, first, sequence, n, offset))
            used[size] = first + n * times
            offset += size * n
        sequence += times
    columns = np.array(sorted(rows), "i8").reshape(-1, 5).T
    return dict(zip(("length", "first", "sequence", "each", "offset"), columns))


def cut_pieces(docs: DataFrame, tokenizer: str | None, capacity: int) -> DataFrame:
    """Tokenise whole documents and cut those longer than a sequence.

    Returns doc_id, piece, start, length and ids_crc32, the checksum of the
    piece's ids as little-endian unsigned 32-bit numbers.
    """
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path(tokenizer)).encode
        for b in batches:
            rows = []
            for row, text in enumerate(b["text"]):
                ids = memoryview(encode(text.as_py()).tobytes() + end)
                n = len(ids) // 4
                start, stop, piece = 0, (n - 1) % capacity + 1, 0
                while start < n:
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            row, piece, start, length, crc = np.array(rows, "i8").reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(row)), pa.array(piece.astype("i4")), *map(pa.array, (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024) -> DataFrame:
    """Give every piece of every document its sequence and its place there.

    A document is its ids and an end id. Documents longer than ``capacity``
    are cut into full pieces, the first of which may be shorter. Null texts
    are empty documents of one end id; repeated rows are packed once each; an
    empty table gives an empty result.
    """
    pieces = stored(spark, cut_pieces(docs, tokenizer, capacity), "pieces")
    # At most one row per possible length reaches the driver.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    place = _places(plan_sequences(histogram, capacity))
    keys = place["length"] * 2**48 + place["first"]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        k = np.searchsorted(keys, length.to_numpy() * 2**48 + rank.to_numpy(), "right") - 1
        since = rank.to_numpy() - place["first"][k]
        each = place["each"][k]
        return pd.DataFrame(
            {
                "sequence_id": place["sequence"][k] + since // each,
                "offset": place["offset"][k] + since % each * length.to_numpy(),
            }
        )

    salts = 8 + max(histogram.values(), default=0) // ROWS_A_SALT
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        salted.groupBy("length", "salt")
        .agg(F.count("*").alias("n"))
        .select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = salted.withColumn("k", F.row_number().over(within)).join(offsets, ["length", "salt"])
    return ranked.withColumn("at", placed("length", F.col("before") + F.col("k") - 1)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"
    )
