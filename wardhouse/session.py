"""SparkSession factory with the recommended settings for this library.

Results never depend on these settings, so an existing session can be used instead.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Compressed rows are small, so the 1 MB default coalesces a day's changes into one partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One refresh compiles more classes than the default codegen cache holds, and per-stream class
    # loaders would force recompilation for each stream.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE renders the plan for the Spark UI after every stage, even though the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wardhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
