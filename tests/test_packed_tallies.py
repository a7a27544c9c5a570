"""Tests for the serialized histograms that a training task sends to the split-finding task."""

import numpy as np

from lagwise.models import compiled, jvm_passes
from lagwise.models.histograms import HistogramRequest, QuantizationScale, LagWindows


def test_sparse_histograms_serialize_compactly(spark):
    window, width, bins = 15, 6, 256
    windows = LagWindows(
        np.ones((100 + window, width), np.uint8),
        np.linspace(-1, 0, 100),
        1.0,
        np.zeros(100, bool),
        bins,
    )
    passes = compiled.new_java_object(spark.sparkContext, "Passes")
    batch_rdd = spark.sparkContext.parallelize([(0, windows)], 1).map(
        jvm_passes._serialize_batch
    )
    request = jvm_passes._serialize_requests(
        {0: HistogramRequest(scale=QuantizationScale(1.0, 1.0, False), leaves=[0])}, [0]
    )
    (packed,) = (
        passes.answer(passes.unpack(batch_rdd._to_java_object_rdd()), request, 0, 1, 1)
        .values()
        .collect()
    )
    n_cells = 2 * window * width * bins
    assert 0 < len(packed) < n_cells / 4
