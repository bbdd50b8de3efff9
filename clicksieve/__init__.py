"""Bot detection for ad click streams, in batch and streaming PySpark."""

import sys

from pyspark import cloudpickle

from clicksieve.settings import DetectorSettings, RuleLimits, WindowShape

__all__ = ["DetectorSettings", "RuleLimits", "WindowShape"]

# Pickle the few helpers that run in Python workers by value, so the package does not
# have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
