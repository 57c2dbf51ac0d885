"""Shipping Python functions to executors.

Functions defined in this package are pickled by value when a Python UDF
uses them, so executors run them without having the package installed.
"""

from __future__ import annotations

import sys

_done = False


def ship_package_by_value() -> None:
    """Register this package with PySpark's pickler, once per process."""
    global _done
    if _done:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
    _done = True
