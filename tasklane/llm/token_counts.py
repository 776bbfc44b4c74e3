"""How many tokens each document has under a public tokenizer.

Only lengths leave the Arrow function, never ids. Inside it, the rows of an
Arrow batch are taken in smaller batches of about equal bytes, and long texts
are cut at boundaries no token can span, so a long document neither fills the
memory with ids nor changes its count.

Null texts count as empty (no tokens); an empty table gives an empty result;
repeated rows are counted once each; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklane.llm.encoding import encoder, tokenizer_path
from tasklane.llm.tables import text_of

BATCH_BYTES = 4_000_000


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``)."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path(tokenizer)).encode
        for b in batches:
            sizes = np.cumsum(b["n_bytes"].to_numpy())
            opens = np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1
            for start, stop in pairwise([0, *opens.tolist(), len(b)]):
                part = b.slice(start, stop - start)
                counts = [len(encode(text)) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    text = text_of(docs)
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lengths, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
