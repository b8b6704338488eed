"""SparkSession factory with defaults tuned for these jobs. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Remove this run's checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column costs more than planning the wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job compiles several hundred generated classes, which iterative steps reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_or_create_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one. The master comes from ``spark-submit``."""
    options = {**DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
