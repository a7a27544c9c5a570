import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from lagwise.llm import queries
from lagwise.llm.crf import ChainBatch
from lagwise.llm.fitting import sample_labelled_documents
from lagwise.llm.line_features import N_BASE_FEATURES, LineFeatures
from lagwise.llm.quality_classifier import QualityModel
from lagwise.llm.toxicity import ToxicityModel
from lagwise.sources.tables import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    make_documents_df,
    words,
)


def generate_junk_text(rng, n_words):
    return " ".join(
        word.upper() + rng.choice(["###", "!!", " |"]) for word in words(rng, n_words)
    )


@pytest.fixture(scope="module")
def training_tables(spark):
    """Return documents and labels where every fourth text has a synthetic insult and every fifth is low quality."""
    rng = random.Random(17)
    texts = [
        (
            "\n".join(generate_junk_text(rng, 20) for _ in range(3))
            if n % 5 == 0
            else generate_prose(rng, 90)
        )
        for n in range(300)
    ]
    texts = [
        f"{text} Grumblewit" if n % 4 == 0 else text for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 5 > 0), int(n % 4 == 0)) for n in range(300)] + [
        (1, None, None),
        (None, 1, 1),
        (999, 0, 0),
    ]
    return make_documents_df(spark, texts), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )


def score_texts(model, spark, texts):
    return [
        row.score
        for row in model.score(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(18)
    offsets = np.array([0, 1, 6, 8, 12])
    emissions = rng.normal(0, 2, 12)
    transitions = rng.normal(0, 1, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for start, stop in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=stop - start)))
        weights = np.exp(
            paths @ emissions[start:stop]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
        log_partition += np.log(weights.sum())
    for actual, expected in zip(
        ChainBatch(offsets).posterior(emissions, transitions),
        (marginals, transition_counts, log_partition),
    ):
        np.testing.assert_allclose(actual, expected)


def test_line_features_include_adjacent_lines_from_same_document_only():
    texts = [
        "a a a a\nB!\n\nc d.",
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a a a a",
    ]
    batched = LineFeatures.of(pa.array(texts)).features
    np.testing.assert_array_equal(
        batched,
        np.vstack([LineFeatures.of(pa.array([text])).features for text in texts]),
    )
    np.testing.assert_array_equal(
        batched[1, N_BASE_FEATURES:], batched[[0, 2], :N_BASE_FEATURES].ravel()
    )


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, training_tables):
    rng = random.Random(19)
    model = QualityModel.fit(*training_tables)
    lines = [" ".join(words(rng, 40)) + "." for _ in range(5)] + [
        generate_junk_text(rng, 10) for _ in range(5)
    ]
    (row,) = model.score(make_documents_df(spark, ["\n".join(lines)])).collect()
    assert min(row.line_scores[:3]) > 0.9 and max(row.line_scores[-3:]) < 0.1
    lengths = [len(line.encode()) + 1 for line in lines]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=lengths), abs=1e-6
    )


def test_detects_insult_at_end_of_long_text(spark, training_tables):
    model = ToxicityModel.fit(*training_tables)
    long_text = generate_prose(random.Random(20), 40_000)
    assert model.ratios.max() == pytest.approx(np.log((76 / 77) / (1 / 227)))
    clean, toxic, inflected = score_texts(
        model, spark, [long_text, f"{long_text} GRUMBLEWIT!", "you grumblewits"]
    )
    assert clean < 0.1 and min(toxic, inflected) > 0.7


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_handles_edge_case_rows_and_missing_labels(spark, training_tables, kind):
    docs, labels = training_tables
    edge_case_docs = make_documents_df(spark, make_edge_case_rows())
    model = kind.fit(docs.unionByName(edge_case_docs), labels)
    scored = model.score(edge_case_docs).collect()
    assert sort_rows(row.doc_id for row in scored) == sort_rows(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (0, 1)}) == 1
    assert model.score(docs.limit(0)).count() == 0
    assert score_texts(kind.fit(docs.limit(0), labels), spark, ["a", None]) == [
        0.5,
        0.5,
    ]
    assert (
        score_texts(
            kind.fit(docs, labels.filter("quality = 0 and toxic = 0")), spark, ["a"]
        )[0]
        < 0.5
    )


def test_sample_respects_limit_and_skips_invalid_or_conflicting_labels(spark):
    docs = make_documents_df(spark, [*enumerate("abcdef"), (0, "z")])
    label_rows = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (4, 0), (9, 0)]
    labels = spark.createDataFrame(label_rows, "doc_id int, y int")
    assert collect_sorted_tuples(sample_labelled_documents(docs, labels, "y", 10)) == [
        (0, 1, "a"),
        (4, 0, "e"),
    ]
    assert sample_labelled_documents(docs, labels, "y", 1).count() == 1


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.96),
    ],
)
def test_held_out_accuracy(spark, data_root, query, label, least):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("predicted") == col(label)).cast("int"))).first()[0]
        >= least
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(
    spark, small_tables, tmp_path, query
):
    baseline_df = query(spark, small_tables)
    labels = read_table(spark, small_tables, "labels").join(
        baseline_df.select("doc_id", "held_out"), "doc_id"
    )
    flipped = {
        name: col(name).bitwiseXOR(col("held_out").cast("int"))
        for name in ("quality", "toxic")
    }
    labels.withColumns(flipped).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_tables, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(query(spark, str(tmp_path))) == collect_sorted_tuples(
        baseline_df
    )
