"""Corpus preparation for language-model training: filtering, deduplication, mixing, sharding and formats."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so it need only be installed where jobs start.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
