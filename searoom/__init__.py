"""Searoom: close-encounter search and track analytics for vessel position reports, on Spark."""

import sys

from pyspark import cloudpickle

from searoom.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]

# Pickle the few Python UDFs by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
