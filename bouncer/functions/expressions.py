"""Reusing built column expressions.

Column expressions are unresolved trees, so one built expression serves any
number of DataFrames. Building them from Python costs a JVM round trip per
function call, which adds up for the larger expressions of a pipeline;
:func:`per_context` builds such an expression once per SparkContext.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark import SparkContext


def per_context(fn: Callable) -> Callable:
    """Cache ``fn``'s result per Spark application and (hashable) arguments."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        sc = SparkContext._active_spark_context
        app = sc.applicationId if sc is not None else None
        key = (app, args, tuple(sorted(kwargs.items())))
        if key not in cache:
            if len(cache) > 256:
                cache.clear()
            cache[key] = fn(*args, **kwargs)
        return cache[key]

    return wrapper
