"""clickpulse: ad-click and text-stream analytics on Spark DataFrames.

The same column expressions and DataFrame functions serve stored tables
(batch) and live data (Structured Streaming):

* ``sources``   - readers for the message log, text lines, queued slices and
                  a user-defined Python data source.
* ``functions`` - column expressions: UTF-8 decoding, JVM-compatible splitting,
                  time-zone labels, JSON names, seeded draws.
* ``operators`` - DataFrame -> DataFrame transformations (click parsing,
                  ranking, trends, word counts, sums, offsets, synthetic data).
* ``plans``     - ready-made queries that read the stored tables under a base
                  folder and return a result DataFrame.
* ``streaming`` - long-running jobs: checkpointed streaming queries with
                  idempotent sinks, restart, stop markers and replay.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions this package hands to Python workers (mapInArrow, applyInPandas,
# data sources, foreach writers) are serialised by value, so executors do not
# need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
