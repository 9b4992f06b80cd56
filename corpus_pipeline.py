"""The corpus pipeline: documents through filtering, de-duplication and tokenizing, stage by stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import queries
from vitrine.llm.benchmark_leaks import without_leaks
from vitrine.llm.corpus import read_table
from vitrine.llm.near_duplicates import keep_one_of_each_group
from vitrine.llm.shared_lines import remove_shared_lines
from vitrine.llm.weak_quality import QualityModel, good_documents
from vitrine.session import apply_settings, join_path, run_folder


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality scorer rejects."""
    apply_settings(spark)
    return good_documents(docs, QualityModel.train(docs))


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many sources share, but for their first occurrence; ``n_chars`` follows the text."""
    cleaned = remove_shared_lines(docs, removed="_removed")
    size = F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    return keep_one_of_each_group(docs, words_each=4, max_bits=4)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def byte_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return queries.digest_byte_tokens(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("good_texts", good_texts),
    ("own_lines", own_lines),
    ("near_duplicates", near_duplicates),
    ("unseen_by_benchmarks", unseen_by_benchmarks),
    ("byte_tokens", byte_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``, each written as Parquet and read again by the next."""
    out, docs = run_folder(spark, "corpus"), read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = join_path(out, f"{number}-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
