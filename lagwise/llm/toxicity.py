"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

N-grams are extracted from each lowercased word, padded with a space on both sides, and counted once per document.
A feature's value is its log-count ratio: the log of how much more likely it is in toxic than in non-toxic texts.
Logistic regression on these values builds on the naive Bayes estimates and corrects their overconfidence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, when

from lagwise.llm.arrays import (
    arrow_schema,
    split_batches_by_bytes,
    map_text_batches,
    mix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    run_offsets,
    unpack,
)
from lagwise.llm.corpus import select_texts
from lagwise.llm.fitting import (
    SAMPLE_ROWS,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from lagwise.llm.words import (
    LETTER_OR_DIGIT,
    dictionary_encode_spans,
    rolling_hashes,
    word_spans,
)
from lagwise.sources.storage import materialize

NGRAM_ORDERS = (3, 4, 5, 6, 8, 10)
MAX_FEATURES = 4096
MIN_EVIDENCE = 15.0
L2_PENALTY = 1.0

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with a log-count ratio and a weight for each sorted n-gram hash in ``grams``."""

    orders: tuple[int, ...]
    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_rows: int = SAMPLE_ROWS,
        max_features: int = MAX_FEATURES,
        orders: Sequence[int] = NGRAM_ORDERS,
    ) -> ToxicityModel:
        """Fit the model on the full text of at most ``max_rows`` labelled documents.

        Spark counts all n-grams and selects the top ``max_features`` by G statistic, ignoring those below
        ``MIN_EVIDENCE``. The driver then fits the weights on a sparse matrix of at most ``max_rows`` by
        ``max_features``. If there are no labels, every text scores 0.5.
        """
        sample = materialize(sample_labelled_documents(docs, labels, label, max_rows))
        ngrams, ratios = _log_count_ratios(sample, orders, max_features)

        def extract_features(batch: pa.Array) -> list:
            row_indices, feature_indices = _distinct_row_ngrams(batch, orders, ngrams)
            return [
                pack(
                    feature_indices.astype(np.int32),
                    np.searchsorted(row_indices, np.arange(len(batch) + 1)),
                )
            ]

        matrix = (
            map_text_batches(sample, extract_features, "features binary")
            .toArrow()
            .sort_by("doc_id")
        )
        weights = _fit_weights(
            *unpack(matrix["features"], np.int32), matrix["label"].to_numpy(), ratios
        )
        return cls(tuple(orders), ngrams, ratios, weights[:-1], float(weights[-1]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for each row.

        A null or empty text has no features, so its score depends only on the bias. Rows are scored independently,
        including duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
        """

        def predict_proba(batch: pa.Array) -> list:
            row_indices, feature_indices = _distinct_row_ngrams(
                batch, self.orders, self.grams
            )
            return [
                sigmoid(
                    self.bias
                    + np.bincount(
                        row_indices,
                        (self.weights * self.ratios)[feature_indices],
                        len(batch),
                    )
                )
            ]

        return map_text_batches(select_texts(docs), predict_proba, "score double")


def _hash_char_ngrams(
    words: pa.Array, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hash of each character n-gram in ``words`` and the index of the word it came from."""
    padded_text = b" ".join([b"", *words.to_numpy(zero_copy_only=False), b""]).decode()
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    space_positions = np.flatnonzero(code_points == ord(" "))
    word_indices = offsets_to_row_indices(space_positions)
    max_lengths = space_positions[word_indices + 1] - np.arange(len(word_indices)) + 1
    starts_by_order = [np.flatnonzero(max_lengths >= order) for order in orders]
    hashes = [
        rolling_hashes(code_points, order)[starts]
        for order, starts in zip(orders, starts_by_order)
    ]
    return (
        mix64(np.concatenate(hashes)) & _LOW_32_MASK,
        word_indices[np.concatenate(starts_by_order)],
    )


def _distinct_row_ngrams(
    batch: pa.Array, orders: Sequence[int], vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, n-gram) pairs of a batch as two arrays.

    N-grams are returned as hashes. If ``vocabulary`` is given, they are returned as indices into it instead, and
    out-of-vocabulary n-grams are dropped.
    """
    data, offsets = unpack(pc.utf8_lower(batch))
    spans, word_offsets = word_spans(data, offsets, LETTER_OR_DIGIT)
    distinct_words, word_ids = dictionary_encode_spans(data, spans)
    ngrams, ngram_word_ids = _hash_char_ngrams(distinct_words, orders)
    if vocabulary is not None:
        positions = pc.index_in(ngrams, pa.array(vocabulary)).fill_null(-1).to_numpy()
        ngrams = positions[positions >= 0]
        ngram_word_ids = ngram_word_ids[positions >= 0]
    ngram_word_ids, ngrams = _distinct_pairs(ngram_word_ids, ngrams)
    counts = np.bincount(ngram_word_ids, minlength=len(distinct_words))
    has_ngrams = counts[word_ids] > 0
    row_indices, word_ids = _distinct_pairs(
        offsets_to_row_indices(word_offsets)[has_ngrams], word_ids[has_ngrams]
    )
    return _distinct_pairs(
        np.repeat(row_indices, counts[word_ids]),
        ngrams[concat_ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])],
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.uint64) << 32 | right.astype(np.uint64))
    pairs = pairs[run_start_mask(pairs)]
    return (pairs >> 32).view(np.int64), (pairs & _LOW_32_MASK).view(np.int64)


def _document_frequencies(sample: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each n-gram."""
    schema_ddl = "gram long, toxic long, clean long"
    schema = arrow_schema(sample, schema_ddl)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, 1 << 20):
            ngrams, row_indices = _distinct_pairs(
                *reversed(_distinct_row_ngrams(batch["text"], orders))
            )
            offsets = run_offsets(ngrams)
            toxic_counts = np.diff(
                lengths_to_offsets(batch["label"].to_numpy()[row_indices])[offsets]
            )
            yield pa.record_batch(
                [ngrams[offsets[:-1]], toxic_counts, np.diff(offsets) - toxic_counts],
                schema=schema,
            )

    counts = sample.mapInArrow(count_ngrams, schema_ddl).groupBy("gram")
    return counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _log_count_ratios(
    sample: DataFrame, orders: Sequence[int], max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most informative n-grams and their log-count ratios with add-one smoothing."""
    class_counts = dict(sample.groupBy("label").count().collect())
    n_toxic = class_counts.get(1, 0)
    n_clean = class_counts.get(0, 0)

    def entropy(*counts: Column) -> Column:
        return sum(
            when(count > 0, -count * log(count / sum(counts))).otherwise(0)
            for count in counts
        )

    toxic, clean = col("toxic"), col("clean")
    gain = (
        entropy(lit(n_toxic), lit(n_clean))
        - entropy(toxic, clean)
        - entropy(n_toxic - toxic, n_clean - clean)
    )
    ratio = log((toxic + 1) / (n_toxic + 2)) - log((clean + 1) / (n_clean + 2))
    scored = _document_frequencies(sample, orders).select(
        "gram", ratio.alias("ratio"), (2 * gain).alias("evidence")
    )
    top_ngrams = (
        scored.filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "gram")
        .limit(max_features)
    )
    selected = top_ngrams.toArrow().sort_by("gram")
    return selected["gram"].to_numpy().astype(np.uint64), selected["ratio"].to_numpy()


def _fit_weights(
    feature_indices: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    ratios: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression with an L2 penalty and return one weight per feature, followed by the bias."""
    lengths = np.diff(offsets)
    has_features = lengths > 0

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.full(len(labels), weights[-1])
        logits[has_features] += np.add.reduceat(
            (weights[:-1] * ratios)[feature_indices], offsets[:-1][has_features]
        )
        errors = sigmoid(logits) - labels
        gradient = np.append(
            ratios
            * np.bincount(feature_indices, np.repeat(errors, lengths), len(ratios)),
            errors.sum(),
        )
        return (
            np.logaddexp(0, logits).sum()
            - logits @ labels
            + L2_PENALTY / 2 * weights @ weights,
            gradient + L2_PENALTY * weights,
        )

    return minimize(loss_and_gradient, np.zeros(len(ratios) + 1))
