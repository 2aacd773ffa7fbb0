"""SparkSession factory and default configuration for clickloom jobs."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "clickloom",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    cores: int | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``cores`` is set."""
    conf = SparkConf().setAll(list(DEFAULTS.items()))
    if cores:
        conf.setMaster(f"local[{cores}]").set(
            "spark.sql.shuffle.partitions", str(cores)
        )
    conf.setAll(list((overrides or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
