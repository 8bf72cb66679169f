"""Recommended Spark session configuration. The jobs also work with any other session."""

from pyspark.sql import SparkSession


def session_builder(app_name: str = "incident_lake") -> SparkSession.Builder:
    """Return a preconfigured builder; master, memory and partition counts are left to the caller or the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the Python call site of every expression costs more than running the short queries.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
