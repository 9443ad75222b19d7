"""Preparing web-scale text for language-model training: extraction, filters,
deduplication, decontamination, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside each job, so the
# package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
