"""Runnable corpus jobs: each takes the session and the folder of source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.benchmark_leaks import find_leaks
from vitrine.llm.best_fit_packing import cut_documents, pack_best_fit
from vitrine.llm.byte_bpe import encode_and_decode
from vitrine.llm.centroid_clusters import cluster_vectors, whole_numbers
from vitrine.llm.corpus import read_table
from vitrine.llm.language_spans import LanguageModel, held_out, label_languages
from vitrine.llm.near_duplicates import near_duplicate_groups
from vitrine.llm.secret_scan import RandomStrings, find_secrets
from vitrine.llm.shared_lines import remove_shared_lines
from vitrine.llm.source_divergence import compare_sources
from vitrine.llm.text_fingerprints import compare_with_edits, hex_digits
from vitrine.llm.token_records import read_token_records, write_token_records
from vitrine.llm.weak_quality import QualityModel, score_quality
from vitrine.llm.web_archive import read_archives, write_archives
from vitrine.session import run_folder


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into binary records, read them back, and give each one's place and checksum."""
    out = run_folder(spark, "token-records")
    index = write_token_records(read_table(spark, folder, "documents"), out, _vocabulary("word_bpe_49k.json"), 1)
    return read_token_records(index, out).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over four-word shingles and its group of documents within four bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words_each=4, max_bits=4).select(
        "doc_id", hex_digits("bits").alias("fingerprint"), "component_id")


def digest_byte_tokens(docs: DataFrame) -> DataFrame:
    """Encode documents, decode the ids again, and digest both."""
    return encode_and_decode(docs.select("doc_id", "text"), _vocabulary("byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token counts of all documents, with digests of the ids and of the text decoded from them."""
    return digest_byte_tokens(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts of the known patterns, a digest of their spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, RandomStrings.train(docs))
    known = F.filter("spans", lambda span: span.kind != "random")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three in four of them."""
    docs = read_table(spark, folder, "documents")
    labelled = label_languages(docs, LanguageModel.train(docs.where(~held_out())))
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_spans")


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and of the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and list the records."""
    out = run_folder(spark, "web-archives")
    archives = write_archives(read_table(spark, folder, "pages"), out)
    return read_archives(archives, out).where("is_last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_shared_lines(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, by a scorer that learned from overlapping heuristics, and whether to keep it."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, QualityModel.train(docs)).select("doc_id", "quality", "keep")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, whole or lightly edited."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding after five rounds of exact k-means, with a digest of its centroid."""
    points = whole_numbers(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    assigned, centroids = cluster_vectors(points)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    centroids = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"),
                                 F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
                                 digest.alias("centroid_sha256"))
    return assigned.withColumnRenamed("key", "vec_id").join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # one centroid a cluster


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies when all are packed into sequences of 2048 tokens."""
    pieces = cut_documents(read_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), 0)
    return pack_best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are in their use of words, and which terms set each apart."""
    return compare_sources(read_table(spark, folder, "documents"))
