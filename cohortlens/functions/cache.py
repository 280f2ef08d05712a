"""Reuse of constant column expressions within one Spark context.

Building a large column expression from Python costs one gateway call per
node.  The cleaning rules are constants, so each is built once per Spark
context and reused by every query; a new context builds them afresh.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def per_context(fn: Callable[..., T]) -> Callable[..., T]:
    """Memoise ``fn`` (hashable arguments only) for the active Spark context."""
    cache: dict[tuple, T] = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        ctx = SparkContext._active_spark_context
        # The application id is unique per context, unlike the Python object's id.
        app = ctx.applicationId if ctx is not None else None
        key = (app, args, tuple(sorted(kwargs.items())))
        try:
            hash(key)
        except TypeError:
            return fn(*args, **kwargs)
        if key not in cache:
            cache[key] = fn(*args, **kwargs)
        value = cache[key]
        return dict(value) if isinstance(value, dict) else value

    return wrapper
