"""The corpus operators with production settings, each over a folder of stored tables.

Every function reads its whole table from ``folder`` and returns one row per
document, page or packed piece; positions are condensed into digests and
counts where the operators return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm import (
    decontaminate,
    exact_dedup,
    fill_in_middle,
    html_text,
    language,
    licenses,
    near_dedup,
    packing,
    passage_dedup,
    secret_scan,
    shingle_join,
    source_divergence,
    token_counts,
)
from tasklane.llm.tables import read


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one kept of all whose text is equal but for white space."""
    found = exact_dedup.deduplicate(spark, read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, and which documents are longer than a training sequence."""
    return token_counts.count_tokens(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: counts by kind, and all places found."""
    docs = read(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["stop"])), ","
        )

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices per document."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage with another, or repeat one of their own."""
    return passage_dedup.repeated_passages(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document its fingerprint and its group of near duplicates."""
    found = near_dedup.near_groups(spark, read(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how much of it stands in a benchmark."""
    found = decontaminate.find_benchmark_passages(
        spark, read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them took no part in training."""
    docs = read(spark, folder, "documents")
    return language.identify(docs, language.train_held_out(docs)).select(
        "doc_id", F.coalesce(language.is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.pack(spark, read(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source."""
    return source_divergence.audit_sources(spark, read(spark, folder, "documents"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rewritten to fill in their middle, as digests, with those of the texts restored from them."""
    text, form = F.col("text"), F.col("form")
    return fill_in_middle.fill_in_middle(read(spark, folder, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(text, 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(text, form), 256).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the group of those that share nearly all of its word triples."""
    return shingle_join.similar_groups(spark, read(spark, folder, "documents"))
