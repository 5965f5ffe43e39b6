"""SparkSession factory and default configuration for failsift jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(**overrides: str) -> SparkSession:
    """Get or create a session. The deployment configures the master, sizing and shared folder."""
    return (
        SparkSession.builder.appName("failsift")
        .config(map=SETTINGS | overrides)
        .getOrCreate()
    )
