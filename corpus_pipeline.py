"""Corpus pipeline from raw documents to token ids: filter by quality, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the ``documents`` schema. Null text is treated as empty. Filter results
are joined on id, so rows that share an id are kept or dropped together and rows with a null id are never dropped.
Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lagwise.llm import bpe, secret_scan
from lagwise.llm.corpus import exclude_documents
from lagwise.llm.decontamination import decontaminate
from lagwise.llm.jaccard_join import drop_near_duplicates
from lagwise.llm.queries import BYTE_TOKENIZER, THRESHOLD, fit_quality_model
from lagwise.llm.segments import TokenizerFile
from lagwise.sources.storage import materialize
from lagwise.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the ``labels`` table and drop documents that score below the threshold."""
    return exclude_documents(
        docs,
        fit_quality_model(spark, docs, sf_dir)
        .score(docs)
        .filter(col("score") < THRESHOLD),
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for the modified documents."""
    return secret_scan.redact(docs, length_column="n_chars")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE, returning ``doc_id``, ``n_tokens`` and ``ids``."""
    return bpe.encode(docs, TokenizerFile.read(spark, BYTE_TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
