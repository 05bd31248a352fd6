"""Touchline: football scouting jobs on Spark.

Given a roster published in yearly editions, the library predicts which players have the
potential to play in a top division and finds players with a similar playing style.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with each task and the package does not need
# to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
