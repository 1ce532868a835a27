"""SparkSession setup for standalone runs. The jobs also work with any other session."""

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "farmtally", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and checkpoint directory come from the cluster configuration."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording each column expression's call site makes plans several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Lets the five table scans reuse the same generated code.
        "spark.sql.codegen.useIdInClassName": "false",
        # Lets a task write output partitioned by commodity without sorting it first.
        "spark.sql.maxConcurrentOutputFileWriters": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )
