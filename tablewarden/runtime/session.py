"""Spark session builder with defaults tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs generate more classes than the default cache holds (100), and streams reuse them in
    # every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it comes from ``spark-submit``.

    These settings don't affect the library's results, so any other session works too.
    """
    builder = SparkSession.builder.appName("tablewarden")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_CONF, **(extra_conf or {})}).getOrCreate()
