"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. The vectors of three
neighbouring letters, permuted by their place, are multiplied into a vector
for the trigram, and the trigrams of a text are added up. A language's
prototype is the sum of its training texts; a text gets the language whose
prototype has the greatest cosine with it. Characters that are not letters
count as word borders.

Texts that are null or have no letters get the language ``und`` and score 0;
ties go to the first language in order; an empty table gives an empty result;
repeated rows are judged once each. With no training rows everything is
``und``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.encoding import byte_groups
from tasklane.llm.tables import text_of, without

DIMENSIONS = 1024
# Training texts per language, about; chosen by a hash of their text.
TRAINING_TEXTS = 2000
UNKNOWN = "und"
# Below this cosine a text is not in any of the languages learned.
LEAST_SCORE = 0.05
_BLOCK = 8192


@cache
def _letters() -> np.ndarray:
    """Code point to lower-case letter, 0 for anything else."""
    out = np.zeros(0x110000, "i4")
    for c in range(0x32000):
        ch = chr(c)
        if ch.isalpha():
            low = unicodedata.normalize("NFC", ch.lower())
            out[c] = ord(low) if len(low) == 1 else c
    return out


@cache
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng(letter).choice(np.array([-1, 1], "f4"), DIMENSIONS)


def _numbered(values: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values below ``top`` in order, and each value's place among them."""
    if top > 2**23:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(top, bool)
    seen[values] = True
    return np.flatnonzero(seen), (np.cumsum(seen, dtype="i4") - 1)[values]


def text_vectors(texts: list[str]) -> np.ndarray:
    """One row per text: the sum of its trigram vectors; all zero without letters."""
    sizes = np.array([len(t) for t in texts]) + 2
    points = np.frombuffer(("\0\0".join(texts) + "\0\0").encode("utf-32-le", "replace"), "<u4")
    letters, codes = _numbered(_letters()[points], 0x32000)
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes = np.concatenate((codes[-1:], codes))  # a border before the first text
    base = len(letters)
    border = letters[0] == 0
    trigram = (codes[:-2].astype("i8") * base + codes[1:-1]) * base + codes[2:]
    # The middle letter decides: no trigram has a border there.
    inside = codes[1:-1] > 0 if border else np.ones(len(trigram), bool)
    trigram, owner = trigram[inside], owner[:-1][inside]
    kinds, column = _numbered(trigram, base**3)
    vectors = np.array([_letter_vector(int(x)) if x else np.ones(DIMENSIONS, "f4") for x in letters])
    left, middle = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    out = np.zeros((len(texts), DIMENSIONS), "f4")
    for start in range(0, len(kinds), _BLOCK):
        part = kinds[start : start + _BLOCK]
        bound = left[part // base**2] * middle[part // base % base] * vectors[part % base]
        here = slice(None) if len(kinds) <= _BLOCK else (column >= start) & (column < start + _BLOCK)
        cell = owner[here] * len(part) + column[here] - start
        counts = np.bincount(cell, minlength=len(texts) * len(part)).reshape(len(texts), len(part))
        out += counts.astype("f4") @ bound
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(size > 0, size, 1)


def train(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Prototypes from rows with ``text`` and ``lang``; rows without either are left out.

    Each text counts once, however many copies it has. Of larger languages
    about ``per_language`` texts are used.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    texts = rows.select("lang", F.xxhash64("text")).distinct()
    share = texts.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("share") * 1_000_003
    sample = rows.join(F.broadcast(share), "lang").where(chosen).select("text", "lang").distinct().repartition(12)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            langs = np.array(b["lang"].to_pylist())
            done = 0
            for group in byte_groups(b["text"].to_pylist()):
                vectors = _unit(text_vectors(group))
                own = langs[done : done + len(group)]
                done += len(group)
                for lang in np.unique(own).tolist():
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "total"],
        )

    totals: dict[str, np.ndarray] = {}
    for r in sample.mapInArrow(add, "lang string, total array<double>").collect():
        totals[r["lang"]] = totals.get(r["lang"], 0) + np.array(r["total"])
    return dict(sorted(totals.items()))


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the cosine if above 0."""
    names = np.array([*prototypes, UNKNOWN])
    profiles = _unit(np.array([*prototypes.values()]).reshape(-1, DIMENSIONS)).astype("f4")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            best, scores = [], []
            for group in byte_groups(b["text"].to_pylist()):
                vectors = _unit(text_vectors(group))
                cosines = np.hstack((vectors @ profiles.T, np.full((len(group), 1), -1, "f4")))
                cosines[~vectors.any(axis=1), -1] = 2
                best += cosines.argmax(axis=1).tolist()
                scores += np.where(cosines[:, -1] > 1, 0, np.clip(cosines.max(axis=1), 0, 1)).tolist()
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(names[best].tolist(), pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(
        judge, f"doc_id {id_type}, lang_pred string, score double"
    )


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_held_out(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes from the labelled documents that are not held out."""
    return train(docs.where(~F.coalesce(is_held_out(docs["doc_id"]), F.lit(False))))


def keep_identified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents in one of the languages learned, with all their columns."""
    found = identify(docs, train_held_out(docs))
    return without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SCORE)))
