"""Spark jobs for customer segmentation on a travel booking site.

The runnable jobs are in :mod:`perkwise.plans` and :mod:`perkwise.streaming`; the other packages
provide the reusable DataFrame operations they are built from.
"""

import sys

from pyspark import cloudpickle

from perkwise.features.cohort import Cohort
from perkwise.session import build_session
from perkwise.sources.frames import conform
from perkwise.sources.warehouse import Warehouse

__all__ = ["Cohort", "Warehouse", "build_session", "conform"]

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
