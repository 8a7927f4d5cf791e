"""Spark session settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Disable call-site capture for column expressions, which slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unattended jobs are monitored through logs and don't need the Spark UI.
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "fieldcast") -> SparkSession.Builder:
    """Return a builder with recommended settings. ``spark-submit`` sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user has not set, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
