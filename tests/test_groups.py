"""Keyed joins and scans return the same rows regardless of how skewed groups are detected and partitioned."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lagwise import SeriesFrame
from lagwise.operators.groups import Groups
from lagwise.operators.kernels import map_groups
from lagwise.operators.running import FirstAfter, FirstBefore, LastBefore, SumBefore
from tests.compare import assert_same_rows

GROUP_SIZES = {"hot": 300, "warm": 60, "tepid": 45, "mild": 30, "cool": 7, "cold": 1}
ROWS = [
    (key, step, step if step % 70 == 3 else None)
    for key, size in GROUP_SIZES.items()
    for step in range(size)
]


@pytest.fixture
def rows(spark, set_group_limit):
    set_group_limit(20)
    return spark.createDataFrame(ROWS[::-1], "key string, step int, mark int")


@pytest.mark.parametrize(
    "bounds",
    [
        {},
        {"MAX_FILTERED": 0},
        {"MAX_LISTED": 3},
        {"MAX_LISTED": 3, "MAX_BROADCAST_VALUES": 0},
    ],
    ids=str,
)
def test_running_aggregates(rows, monkeypatch, bounds):
    for name, bound in bounds.items():
        monkeypatch.setattr(f"lagwise.operators.groups.{name}", bound)
    groups = Groups.measure(rows, ["key"])
    mark = col("mark")
    assert (groups.count, groups.small_rows, groups.large_rows) == (6, 8, 435)

    expected = []
    for key, step, _ in ROWS:
        before = range(3, step, 70)
        after = [i for i in range(3, GROUP_SIZES[key], 70) if i > step]
        boundary_marks = (
            min(before, default=None),
            max(before, default=None),
            min(after, default=None),
        )
        expected.append((key, step, sum(before), *boundary_marks))
    aggs = {
        "sum": SumBefore(mark),
        "first": FirstBefore(mark),
        "last": LastBefore(mark),
        "next": FirstAfter(mark),
    }
    assert_same_rows(
        groups.scan(rows, ["step"], **aggs).select("key", "step", *aggs), expected
    )


def test_salted_join_matches_unsalted_join(spark, rows):
    facts = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold", 3)], "key string, fact int"
    )
    joined = Groups.measure(rows, ["key"]).join(
        rows, facts, salt_by=["step"], how="left"
    )
    assert_same_rows(joined, rows.join(facts, "key", "left"))


def test_block_size_does_not_exceed_limit_plus_lookback(rows):
    series = SeriesFrame.of(rows, ["step"], ["key"])
    sizes = series.blocks(5).groupBy(*series.block_keys).count()
    assert sizes.agg(F.max("count")).first()[0] == 25


def test_kernels_receive_complete_groups_across_arrow_batches(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        result = map_groups(
            rows,
            ["key"],
            lambda group: {"steps": [group["step"]]},
            "steps array<int>",
            ["step"],
        )
        assert_same_rows(
            result, [(key, list(range(size))) for key, size in GROUP_SIZES.items()]
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_null_keys_are_rejected(rows):
    with pytest.raises(ValueError, match="must not be null"):
        Groups.measure(rows, ["mark"])
