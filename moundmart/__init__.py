"""A pitch-by-pitch baseball warehouse on PySpark.

Hourly exports of a scoring app are landed as JSON, loaded into raw tables, flattened into pitch
events and modelled as a tested star schema, with reports, models and streams on top.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run on executors by value, so the package does not need to be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
