"""Temporary Spark config defaults, scoped to one step, that never override the user's settings."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` for the duration of the block to any config keys the session has not set.

    Keys are reference-counted across concurrent steps and unset when the last step exits.
    """
    with _lock:
        acquired_keys = [
            key
            for key in defaults
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _ref_counts[spark, key]:
                spark.conf.set(key, defaults[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in acquired_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
