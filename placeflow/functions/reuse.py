"""Build fixed column expressions once per Spark context.

Every call of a ``pyspark.sql.functions`` builder is a round trip to the JVM.
Expressions that depend only on fixed column names (the validation rules of
a feed, say) are the same for every query, so they are built once per
active Spark context and reused; Spark resolves them anew in each plan.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(build):
    """Cache ``build(*args)`` (hashable args) for the active Spark context."""
    cache: dict = {}

    @functools.wraps(build)
    def cached(*args):
        key = (id(SparkContext._active_spark_context), args)
        if key not in cache:
            cache[key] = build(*args)
        return cache[key]

    return cached
