"""gridcast: forecasting consumption from keyed meter time series on Spark.

The package turns raw smart-meter exports and an hourly weather series into
clean reading series, history features, forecast targets, trained boosted-tree
models and their diagnostics. Every operator is a ``DataFrame -> DataFrame``
function built from the Spark DataFrame API; the heavy lifting happens in
Spark's shuffles, windows and aggregates.

Modules:

- ``gridcast.spec`` / ``gridcast.presets``: column names, window lists, model
  settings.
- ``gridcast.functions``: column expressions (time parsing, calendar parts,
  error terms, validation).
- ``gridcast.sources``: readers for the raw exports and sinks for stage
  tables, predictions, importance tables and models.
- ``gridcast.operators``: cleaning, series numbering, history windows,
  weather alignment, targets, profiling, consumption reports, evaluation
  and training.
- ``gridcast.plans``: end-to-end jobs built from the operators.
- ``gridcast.streaming``: Structured Streaming versions of the ingest jobs.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers (grouped pandas functions,
# streaming state updates) are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["spec", "presets"]
