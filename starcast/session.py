"""SparkSession setup, with configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These take effect only at start-up.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every column expression costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# These apply unless the deployment has set them.
_DEFAULT_CONFIG = {"spark.sql.session.timeZone": "UTC"}


def get_or_create_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. The library itself works with any session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = builder.getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
