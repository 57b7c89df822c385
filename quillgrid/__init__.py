"""Spark jobs that turn published monthly statistical reports into tidy tables."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so that the package needs to be
# installed where the session starts and nowhere else.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
