"""Product analytics on Spark: KPI reports, alerts, engagement, RFM segments and experiments."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run on executors are serialized with each task and the
# package does not have to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
