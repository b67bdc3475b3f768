"""tickbook: batch and streaming analytics for paper-trading ledgers and daily market data on Spark.

Everything is a ``DataFrame -> DataFrame`` function that runs over all accounts or all symbols at once:

* ``tickbook.sources``   -- explicit schemas, table readers, snapshot/ledger writers and the model registry.
* ``tickbook.functions`` -- column expressions shared by the jobs (symbol normalisation, money text, share parsing).
* ``tickbook.operators`` -- the ledger, quote, bar, indicator, order, account, evaluation and model operators.
* ``tickbook.plans``     -- ready-made jobs of ``(spark, data_dir)`` that read the tables and compose the operators.
* ``tickbook.streaming`` -- Structured Streaming versions of quote ingestion, current quotes, settlement and valuation.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so grouped pandas steps run on executors where the
# package is not installed (for example when only the driver has it on its path).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
