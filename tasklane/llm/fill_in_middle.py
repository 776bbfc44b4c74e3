"""Rewrite documents so that a model learns to fill in their middle.

A document is cut at two characters chosen by a hash of its id, and its parts
change places behind the marks <P>, <S> and <M>. Texts are cut as UTF-8, where
the place of a character depends on all characters before it. That place is
looked up in a learned index: line segments fitted to the places of all
characters predict it to within a fixed error, and a stored remainder corrects
the prediction exactly.

Null texts count as empty. Empty texts and those that hold a mark stay as they
are; a null id is hashed as an empty one; rows repeated under one id are cut
alike; an empty table gives an empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.llm.tables import text_of

MARK = "<[PSM]>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
# How far a prediction may be off, in bytes; remainders must fit 8 bits.
ERROR = 100
# Bytes of a text indexed at once; no segment is longer.
BLOCK = 1 << 20


class RankIndex:
    """The byte at which each character of a UTF-8 text starts."""

    def __init__(self, data: bytes):
        self.size = len(data)
        self.first, self.at, self.slope = [], [], []
        remainders, rank = [np.zeros(0, "i1")], 0
        for start in range(0, len(data), BLOCK):
            part = np.frombuffer(data, "u1", min(BLOCK, len(data) - start), start)
            places = np.flatnonzero((part & 0xC0) != 0x80) + start
            done, reach = 0, 1 << 12
            while done < len(places):
                n, slope = self._fit(places[done : done + reach])
                if n == reach and done + n < len(places):  # the line may go on
                    reach *= 2
                    continue
                self.first.append(rank + done)
                self.at.append(int(places[done]))
                self.slope.append(slope)
                guess = places[done] + np.rint(slope * np.arange(n)).astype("i8")
                remainders.append((places[done : done + n] - guess).astype("i1"))
                done, reach = done + n, max(64, 2 * n)
            rank += len(places)
        self.remainder = np.concatenate(remainders)

    @staticmethod
    def _fit(places: np.ndarray) -> tuple[int, float]:
        """How many places one line through the first can predict, and its slope."""
        if len(places) == 1:
            return 1, 0.0
        rank, rise = np.arange(1, len(places)), places[1:] - places[0]
        least = np.maximum.accumulate((rise - ERROR) / rank)
        most = np.minimum.accumulate((rise + ERROR) / rank)
        wrong = least > most
        n = int(wrong.argmax()) if wrong.any() else len(rank)
        return n + 1, float(least[n - 1] + most[n - 1]) / 2

    def place(self, rank: int) -> int:
        """Byte offset of character ``rank``; the number of characters gives the end."""
        if rank == len(self.remainder):
            return self.size
        k = int(np.searchsorted(self.first, rank, "right")) - 1
        return self.at[k] + int(np.rint(self.slope[k] * (rank - self.first[k]))) + int(self.remainder[rank])


def fill_in_middle(
    docs: DataFrame, salt: str = "1", plain: int = PLAIN_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """One row per document: doc_id, n (characters), form, prefix_chars, middle_chars and the new text.

    Form ``psm`` is prefix, suffix, middle and ``spm`` is suffix, prefix,
    middle; ``plain`` texts are unchanged and have no parts. ``plain`` percent
    of the documents are left plain, and ``suffix_first`` percent of the others
    are spm. Another ``salt`` gives other cuts.
    """
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", text_of(docs).alias("text"), digest.alias("digest"))
    h = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    n = F.length("text").cast("long")
    cuts = [F.pmod(x, n + 1) for x in h[:2]]
    is_plain = (n == 0) | F.col("text").rlike(MARK) | (h[2] % 100 >= 100 - plain)
    form = F.when(is_plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select(
        "doc_id", n.alias("n"), form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"), "text"
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b["text"].cast(pa.binary()).to_pylist()
            for k, form in enumerate(b["form"].to_pylist()):
                if form != "plain":
                    text = texts[k]
                    index = RankIndex(text)
                    low, high = index.place(b["low"][k].as_py()), index.place(b["high"][k].as_py())
                    head, tail = b"<P>" + text[:low], b"<S>" + text[high:]
                    texts[k] = b"".join([*((head, tail) if form == "psm" else (tail, head)), b"<M>", text[low:high]])
            yield b.set_column(b.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()).cast(pa.string()))

    def part(chars: Column) -> Column:
        return F.when(F.col("form") != "plain", chars)

    return rows.mapInArrow(rewrite, rows.schema).select(
        "doc_id",
        "n",
        "form",
        part(F.col("low")).alias("prefix_chars"),
        part(F.col("high") - F.col("low")).alias("middle_chars"),
        "text",
    )


def restored(text: Column, form: Column) -> Column:
    """The original document from its rewritten text."""

    def joined(*order: int) -> Column:
        return F.concat(*(F.get(F.split(text, MARK, -1), F.lit(k)) for k in order))

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(text)
