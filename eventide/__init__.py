"""eventide: windowed analytics over event tables and streams on Spark.

Parse JSON and comma-separated records, normalise their event times, count
them in keyed or global tumbling windows by event time or processing time,
handle out-of-order and late data, co-group two inputs by key and window, and
write results to files, tables or a JDBC database. Every job is a plain
DataFrame transformation, so the same code serves tables and streams.

The few functions that run in Python workers (Arrow batch scans and
user-supplied callbacks) live in this package. It registers itself with
PySpark's cloudpickle so those functions travel to executors by value; the
package does not need to be installed on the cluster nodes.
"""

from __future__ import annotations

import sys

__version__ = "0.1.0"

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
