"""viewpulse: Spark jobs for video metadata and engagement data.

Stored API responses and message streams are normalised into video, statistics and
tag tables; category leaderboards, totals, averages and hot tags are computed from
them; and a random-forest classifier predicts which videos reach the top of their
category. Everything runs as Spark DataFrame, SQL, Structured Streaming and MLlib
jobs.
"""

import sys

from pyspark import cloudpickle

# Python functions run on executors (Arrow-batched helpers, streaming batch
# handlers) are shipped by value, so executors need no installed copy of this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
