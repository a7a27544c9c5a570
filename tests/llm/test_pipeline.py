import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from lagwise.llm import bpe
from lagwise.sources.storage import materialize
from tests.llm.made_up import (
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    make_documents_df,
    words,
)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write the input tables and return their directory and the expected output texts. The credential is fake."""
    rng = random.Random(21)
    data_dir = str(tmp_path_factory.mktemp("planted"))
    clean = {doc_id: generate_prose(rng, 150) for doc_id in range(40)}
    benchmark_item = generate_prose(rng, 30)
    low_quality = {
        100 + i: " ".join(f"{word.upper()}$$$" for word in words(rng, 80))
        for i in range(20)
    }
    duplicates = {200: clean[3], 201: f"{clean[4]} Ba."}
    contaminated = {202: f"{generate_prose(rng, 90)} {benchmark_item}"}
    text_after_secret = generate_prose(rng, 120)
    texts_by_id = (
        clean
        | low_quality
        | duplicates
        | contaminated
        | {203: f"password = madeup123 {text_after_secret}"}
    )
    docs = make_documents_df(spark, texts_by_id.items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_documents_df(spark, [benchmark_item], key="item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in [*range(25), *range(100, 112)]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir, clean | {203: f"[REDACTED] {text_after_secret}"}


def test_pipeline_encodes_only_clean_texts(spark, planted, byte_tokenizer):
    data_dir, expected = planted
    assert collect_sorted_tuples(
        bpe.decode(corpus_pipeline.run(spark, data_dir), byte_tokenizer)
    ) == sort_rows(expected.items())


def test_redaction_updates_n_chars(spark, planted):
    docs = spark.read.parquet(f"{planted[0]}/documents.parquet")
    assert (
        corpus_pipeline.redact_secrets(spark, docs, planted[0])
        .filter("n_chars != length(text)")
        .isEmpty()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_table(spark, planted, name, stage):
    docs = materialize(make_documents_df(spark, make_edge_case_rows()))
    result = stage(spark, docs, planted[0])
    empty_result = stage(spark, materialize(docs.limit(0)), planted[0])
    assert empty_result.count() == 0 and result.filter("doc_id is null").count() == 1
    assert result.filter("doc_id = 5").count() == 2
    assert (
        name == corpus_pipeline.STAGES[-1][0]
        or result.dtypes == empty_result.dtypes == docs.dtypes
    )
