"""Document quality scoring with a linear-chain conditional random field (CRF) that labels lines good or bad.

Emission scores use the features of a line and its neighbours (:mod:`line_features`). A document's score
is the length-weighted mean of its lines' forward-backward marginals (:mod:`crf`), i.e. the expected
fraction of its text that is good. During training, each line inherits its document's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, xxhash64

from lagwise.llm.arrays import map_text_batches, pack, offsets_to_row_indices, unpack
from lagwise.llm.corpus import select_texts
from lagwise.llm.crf import ChainBatch
from lagwise.llm.fitting import SAMPLE_ROWS, sample_labelled_documents, minimize
from lagwise.llm.line_features import N_FEATURES, LineFeatures

MAX_CHAINS = 10_000
CHAIN_LINES = 32
L2_PENALTY = 0.1

# Labels are constant within each training chain, so without strong regularisation the model would never switch labels.
_TRANSITION_L2_PER_LINE = 0.002
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = SAMPLE_ROWS,
        max_chains: int = MAX_CHAINS,
    ) -> QualityModel:
        """Maximise the conditional likelihood on a sample of at most ``max_rows`` labelled documents.

        Spark splits the documents into chains of up to ``CHAIN_LINES`` lines, and the driver fits on at most
        ``max_chains`` of them. With no labels, every text scores 0.5.
        """
        labelled_docs = sample_labelled_documents(docs, labels, label_col, max_rows)
        doc_chains = map_text_batches(
            labelled_docs, _pack_feature_chains, "chains array<binary>", _BATCH_BYTES
        )
        chains = doc_chains.select(
            "doc_id", "label", posexplode("chains").alias("number", "features")
        )
        sample = (
            chains.orderBy(xxhash64("doc_id", "number")).limit(max_chains).toArrow()
        )
        flat_features, offsets = unpack(sample["features"], np.float32)
        offsets //= N_FEATURES
        line_labels = np.repeat(sample["label"].to_numpy(), np.diff(offsets))
        return cls.fit_chains(
            flat_features.reshape(-1, N_FEATURES).astype(float), line_labels, offsets
        )

    @classmethod
    def fit_chains(
        cls, features: np.ndarray, line_labels: np.ndarray, offsets: np.ndarray
    ) -> QualityModel:
        """Fit the CRF on chains with per-line labels."""
        chains = ChainBatch(offsets)
        transition_counts = np.bincount(
            2 * line_labels[chains.followers - 1] + line_labels[chains.followers],
            minlength=4,
        )
        observed = np.append(line_labels @ features, transition_counts)
        penalties = np.append(
            np.full(N_FEATURES, L2_PENALTY),
            np.full(4, L2_PENALTY + _TRANSITION_L2_PER_LINE * len(line_labels)),
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            posterior = chains.posterior(
                features @ params[:-4], params[-4:].reshape(2, 2)
            )
            expected = np.append(posterior.good @ features, posterior.transitions)
            loss = (
                posterior.log_partition - observed @ params + penalties @ params**2 / 2
            )
            return loss, expected - observed + penalties * params

        params = minimize(objective, np.zeros(N_FEATURES + 4))
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``line_scores`` (the marginal of each non-empty line) for every row.

        Null or empty texts are scored as one empty line, and long texts as a single chain. Rows are scored
        independently, including duplicates and rows with a null id. Other columns are ignored, and empty
        input returns no rows.
        """
        return map_text_batches(
            select_texts(docs),
            self._scores,
            "score double, line_scores array<float>",
            _BATCH_BYTES,
        )

    def _scores(self, batch: pa.Array) -> list:
        lines = LineFeatures.of(batch)
        marginals = (
            ChainBatch(lines.offsets)
            .posterior(lines.features @ self.weights, self.transitions)
            .good
        )
        doc_starts = lines.offsets[:-1]
        scores = np.add.reduceat(
            marginals * lines.lengths, doc_starts
        ) / np.add.reduceat(lines.lengths, doc_starts)
        line_scores = pa.ListArray.from_arrays(
            lines.offsets.astype(np.int32), marginals.astype(np.float32)
        )
        return [np.clip(scores, 0, 1), line_scores]


def _pack_feature_chains(batch: pa.Array) -> list:
    """Pack each text's line features into chains of up to ``CHAIN_LINES`` lines."""
    lines = LineFeatures.of(batch)
    line_positions = (
        np.arange(len(lines.lengths))
        - lines.offsets[offsets_to_row_indices(lines.offsets)]
    )
    chain_starts = np.flatnonzero(line_positions % CHAIN_LINES == 0)
    packed = pack(
        lines.features.ravel(),
        N_FEATURES * np.append(chain_starts, len(line_positions)),
    )
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(chain_starts, lines.offsets).astype(np.int32), packed
        )
    ]
