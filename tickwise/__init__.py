"""tickwise: price time-series analytics and forecasting on Spark DataFrames.

The package turns one-minute market candles into trailing-mean features,
fits gradient-boosted price models for many series at once, rolls them into
recursive multi-step forecasts, and publishes and ingests those forecasts as
JSON messages, in batch and with Structured Streaming.

Layout:
  functions/  column expressions (time parsing, mid price, JSON payloads)
  sources/    readers and writers (candle tables, CSV export lines, topics)
  operators/  DataFrame -> DataFrame building blocks (positions, trailing
              means, tails, history validation, boosting, forecasting)
  plans/      named jobs that read tables from a folder and compose operators
  streaming/  continuous versions of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with every pandas UDF by value, so executors need
# no copy of it on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
