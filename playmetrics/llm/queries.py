"""One function per corpus query: each takes a session and a data folder and returns a DataFrame.

The folder holds the tables as ``<name>.parquet``; every query reads them whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playmetrics.llm import byte_pairs, contamination, licenses, mixing, quality, similarity, token_codes, toxicity, warc


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, sources interleaved with weights that lift small sources."""
    docs = table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(mixing.source_sizes(docs)))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, distance from usual text and verdict of each document."""
    return quality.judge_quality(table(spark, data_dir, "documents"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 4-word shingles."""
    return similarity.similar_groups(table(spark, data_dir, "documents"), words=4, percent=85)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of each document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the web archives it was written to."""
    return warc.archive_pages(table(spark, data_dir, "pages"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items and hit words of each document."""
    return contamination.contamination_report(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of each document's token ids, read back from the token files."""
    return token_codes.encode_documents(table(spark, data_dir, "documents"), tokenizer_path())


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels."""
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def encode_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-pair ids and of the text that they decode to."""
    return byte_pairs.encoding_report(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
