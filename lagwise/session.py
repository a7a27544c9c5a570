"""What the library reads from the Spark session, and how it spreads work over it."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, reduce, wraps
from operator import call
from threading import RLock
from typing import Any, TypeVar

from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

GROUP_LIMIT_SETTING = "spark.lagwise.maxGroupRows"
DEFAULT_GROUP_LIMIT = 32_768
CONCURRENT_JOBS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """A session on this machine, for tests and trials."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("lagwise")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def group_limit(spark: SparkSession) -> int:
    """The most rows of one key that are handled in one piece; larger groups are split."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def shuffle_partition_count(spark: SparkSession) -> int:
    """Partitions for compute-heavy stages: the configured shuffle width, and at least one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    return max(
        spark.sparkContext.defaultParallelism,
        int(configured) if configured.isdigit() else 0,
    )


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than there are cores; a larger one is not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def with_job_group(
    spark: SparkSession, action: Callable[..., Result]
) -> Callable[..., Result]:
    """``action`` for another thread, keeping this thread's job group so that it can be cancelled."""
    return inheritable_thread_target(spark)(action)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions side by side and return their results in order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        started = [pool.submit(with_job_group(spark, action), item) for item in items]
        return [future.result() for future in started]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Like :func:`concurrently` for steps that each do something else."""
    return map_concurrently(spark, call, steps)


def computed_once(method: Callable[[Item], Result]) -> property:
    """A cached property for results that take Spark jobs: threads that ask at the same time share one."""

    @wraps(method)
    def get(owner: Item) -> Result:
        with vars(owner).setdefault("_lock", RLock()):
            if method.__name__ not in vars(owner):
                vars(owner)[method.__name__] = method(owner)
            return vars(owner)[method.__name__]

    return property(get)


@lru_cache(maxsize=8)
def shipped_once(
    context: SparkContext, function: Callable[..., Result]
) -> Callable[..., Result]:
    """A stand-in for a function that many short jobs call. Workers unpack its code once, and not in every task."""
    shared = context.broadcast(_PickledByValue(function))
    return lambda *arguments: shared.value(*arguments)


class _PickledByValue:
    """Unpickles as the function itself. A plain broadcast would send only its name."""

    def __init__(self, function: Callable):
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """The rows of all frames, matching columns by name."""
    return reduce(DataFrame.unionByName, frames)
