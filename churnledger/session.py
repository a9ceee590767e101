"""SparkSession setup with the configuration the jobs are tuned for."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The next three settings reduce the fixed overhead of building and compiling a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("churnledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_SETTINGS, **(settings or {})}).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's package location to the workers' PYTHONPATH. Workers need access to it."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
