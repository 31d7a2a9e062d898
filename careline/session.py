"""Session settings the jobs are designed for.

The library never changes a caller's session; these are for sessions the caller
builds (the command line uses them).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS: dict[str, str] = {
    # Re-plan at run time: broadcast sides that turn out small, coalesce small
    # shuffle partitions, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot stay or admission even when the aggregate after the join then
    # needs its own shuffle; without skew nothing changes.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clinical times carry no zone; keep any zoned arithmetic deterministic.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """A session builder with :data:`RECOMMENDED_SETTINGS` applied."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
