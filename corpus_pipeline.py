"""From raw documents to packed training sequences.

    run(spark, folder)    # reads <folder>/documents.parquet and <folder>/benchmark.parquet

Each stage gets what its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import decontaminate, language_id, line_dedup, packing, simhash
from sensorflow.llm.queries import table, vocabulary
from sensorflow.llm.staging import staged


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str, wanted: list[str] | None = None) -> DataFrame:
    """Keep documents that are predicted to be in a ``wanted`` language, by default in any that is learned.

    Texts that are null or without a letter have no language.  Without labelled
    documents to learn from, all others are kept.
    """
    model = language_id.fit(docs)
    if model.languages == [language_id.UNKNOWN]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = docs.select(F.struct("*").alias("row"), model.predict(F.col("text")).alias("p"))
    return predicted.where(
        F.col("p.lang").isin(model.languages if wanted is None else wanted) & (F.col("p.score") > 0)).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of lines that an earlier document has."""
    return line_dedup.remove_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.decontaminate(docs, table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into sequences."""
    return packing.packed_documents(docs, vocabulary())


STAGES = [
    ("language ID", in_known_language),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str, languages: list[str] | None = None) -> DataFrame:
    """All stages over the documents of ``folder``; each result is written and read again.

    ``languages`` are those to keep, by default all that are learned.
    """
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        choice = {"wanted": languages} if stage is in_known_language else {}
        docs = staged(stage(spark, docs, folder, **choice), name.replace(" ", "-").lower())
    return docs
