"""gridcast: player-week sports statistics on Spark.

The package turns staged web-page scrapes of weekly leader tables into typed,
scored facts, builds history features per player and season, and fits and
evaluates forecasting models, all as DataFrame transformations that Spark
plans and distributes.

Layout:

- ``functions``: Column expressions (number parsing, URL parameters, scoring).
- ``sources``: reading and writing tables, HTML table extraction, page fetches.
- ``operators``: DataFrame -> DataFrame building blocks (current rows, priors,
  window features, quantiles, profiles, linear models).
- ``plans``: the jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs that keep upserted tables current.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Python tasks (page parsing, Arrow helpers) pickle this package's
    # functions by value, so executors need no installed copy of it.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
