"""Tests for partitioning the training windows of shared models across cores."""

import pytest

from lagwise.models.training import plan_partitions


@pytest.mark.parametrize("cores", [6, 8, 12])
@pytest.mark.parametrize(
    "n_models, size", [(6, 18_000_000), (18, 18_000_000), (6, 120_000_000)]
)
def test_large_models_span_all_tasks_and_task_count_is_multiple_of_cores(
    cores, n_models, size
):
    slices, n_tasks = plan_partitions([size] * n_models, cores, 32_768)
    assert n_tasks % cores == 0 and slices == [n_tasks] * n_models
    assert n_models * size / n_tasks <= 12_000_000


def test_small_models_use_few_slices_and_tasks():
    assert plan_partitions([2_000] * 6, 12, 32_768) == ([2] * 6, 2)
    assert plan_partitions([180_000] * 6, 12, 32_768) == ([2] * 6, 12)
