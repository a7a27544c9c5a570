"""Profile, explore and forecast ordered multi-column series with Spark."""

import sys

from pyspark import cloudpickle

from lagwise.operators.series import SeriesFrame
from lagwise.settings import BoostSettings, Settings

__all__ = ["BoostSettings", "SeriesFrame", "Settings"]

# Pickle the few Python functions used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
