import os
from functools import partial
from pathlib import Path

import pytest

from lagwise.models.boosting import Learner, boost
from lagwise.models.histograms import HistogramStats
from lagwise.session import GROUP_LIMIT_SETTING, local_session
from tests.odd_tables import build_all_tables, write_table


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def set_group_limit(spark):
    """Lower the group size limit for one test so that small datasets exercise the large-group code paths."""
    yield lambda max_rows: spark.conf.set(GROUP_LIMIT_SETTING, str(max_rows))
    spark.conf.unset(GROUP_LIMIT_SETTING)


@pytest.fixture(params=["whole", "split"])
def both_paths(request, set_group_limit):
    """Run a test twice: once without splitting groups, and once splitting groups larger than 40 rows."""
    if request.param == "split":
        set_group_limit(40)


@pytest.fixture
def a_task_per_model(monkeypatch):
    """Aggregate each model's histograms in a single task instead of hundreds of Spark jobs.

    The boosting tests verify that the results are bitwise identical.
    """

    def boost_in_tasks(batches, n_models, settings) -> list[Learner]:
        trained_rdd = (
            batches.groupByKey(n_models)
            .mapValues(list)
            .mapValues(partial(boost, settings=settings))
        )
        (untrained := Learner(settings)).hear(HistogramStats())
        return list(
            (
                dict.fromkeys(range(n_models), untrained) | trained_rdd.collectAsMap()
            ).values()
        )

    monkeypatch.setattr("lagwise.models.training.boost_in_passes", boost_in_tasks)


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in build_all_tables().items():
        write_table(data_dir, name, rows[::2], part=0)
        write_table(data_dir, name, rows[1::2], part=1)
    return str(data_dir)


@pytest.fixture(params=["odd_tables", "small_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)
