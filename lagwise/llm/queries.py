"""Report queries that run each operator over the full ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from lagwise.llm import bpe, quality_rules, secret_scan
from lagwise.llm.decontamination import summarize_contamination
from lagwise.llm.jaccard_join import cluster_near_duplicates
from lagwise.llm.quality_classifier import QualityModel
from lagwise.llm.segments import TokenizerFile
from lagwise.llm.substring_dedup import deduplicate_substrings
from lagwise.llm.token_counts import count_tokens
from lagwise.llm.token_store import TokenStore
from lagwise.llm.toxicity import ToxicityModel
from lagwise.sources.storage import create_scratch_folder, size_in_bytes
from lagwise.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
END_ID = 2
THRESHOLD = 0.3

_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to yield one input split per core."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        size_in_bytes(spark, f"{data_dir}/documents.parquet")
        < n_cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(n_cores, "doc_id") if is_small else docs


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``, one of ``n_folds`` deterministic folds."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality model on ``docs`` using the labels in ``data_dir``, holding out one of five folds."""
    return QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )


def _select_predictions(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50+ bytes of an earlier one, with a hash of the remainder."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    return quality_rules.evaluate_quality_rules(read_documents(spark, data_dir)).drop(
        "text", "rejected_by"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the model's context length."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), TokenizerFile.read(spark, WORD_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 80% Jaccard similarity of five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hashes of each document's byte-level BPE token ids and of the decoded text."""
    round_trip_df = bpe.round_trip(
        read_documents(spark, data_dir), TokenizerFile.read(spark, BYTE_TOKENIZER)
    )
    return round_trip_df.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one of four label folds from training."""
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = in_fold(2, 4)
    model = ToxicityModel.fit(
        read_table(spark, data_dir, "documents"), labels_df.filter(~is_held_out)
    )
    return _select_predictions(
        model.score(read_documents(spark, data_dir)), is_held_out
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out one of five label folds from training."""
    model = fit_quality_model(spark, read_table(spark, data_dir, "documents"), data_dir)
    return _select_predictions(
        model.score(read_documents(spark, data_dir)), in_fold(0, 5)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a hash of the base-rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return secret_scan.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a ``benchmark`` table item, and which item."""
    return summarize_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back by key, and report each one's offset and checksum.

    Without ``output_dir``, the store is temporary and lasts for the lifetime of the application.
    """
    docs = read_table(spark, data_dir, "documents")
    location = output_dir or create_scratch_folder(spark, "tokens")
    TokenStore.write(docs, location, TokenizerFile.read(spark, WORD_TOKENIZER), END_ID)
    stored_df = TokenStore.open(spark, location).fetch(docs)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
