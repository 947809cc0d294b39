"""The text jobs over the tables ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` of a folder.

Each function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import (decontaminate, html_text, language_id, line_dedup, packing, pseudonyms, quality, repeated_text,
                            resampling, simhash, vector_codes, vector_search, warc)

# Demonstration key; pass a secret of your own to ``pseudonyms.pseudonymise``.
PSEUDONYM_KEY = "corpus-2024"
# Every 20th vector is a query of the neighbour search.
QUERY_STEP = 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later occurrences of passages of three or more lines."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without byte strings that stand in the corpus more than once."""
    cut = repeated_text.remove_repeats(table(spark, folder, "documents"), with_kept=False)
    return cut.select("doc_id", "found.n_bytes", F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
                      .alias("n_removed"), F.size("found.spans").cast("bigint").alias("n_spans"), "found.kept_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages")).select(
        "row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives, and what a reader finds there."""
    return warc.archived_pages(spark, warc.archive_pages(table(spark, folder, "pages")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner products for every 20th vector."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of how many items."""
    found = decontaminate.find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = decontaminate.n_hit(F.col("found"))
    return found.select("row.doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near-copies it belongs to."""
    return simhash.near_copies(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document goes in the training sequences."""
    return packing.packed_documents(table(spark, folder, "documents"), vocabulary())


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with pseudonyms for personal numbers, dates, addresses and mail names."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), PSEUDONYM_KEY).select("row.*", "n_replaced")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a network trained on four fifths of them."""
    docs = table(spark, folder, "documents")
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark in its word runs, and the rank of those drawn for it."""
    return resampling.importance(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for each vector, and what it loses."""
    return vector_codes.compress(table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by a model trained on four fifths of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.rate(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= quality.LIKELY).cast("int").alias("predicted"))
