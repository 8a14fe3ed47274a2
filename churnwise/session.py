"""A Spark session configured for these jobs, for command-line runs and tests.

Jobs never create their own session; they take the caller's. This builder only collects the
settings the jobs are tuned for: adaptive execution with skew-join splitting, UTC time, and
RocksDB state for the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "churnwise", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for, plus any extra ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
