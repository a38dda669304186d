"""SparkSession factories for the CLI and for local runs.

The price jobs run in any session without modifying its configuration, and their results do not
depend on the session time zone. The corpus operators temporarily override two settings while writing
a step's output, then restore them.
"""

from pyspark.sql import SparkSession


def get_cluster_session() -> SparkSession:
    """Return the session configured by ``spark-submit``."""
    return SparkSession.builder.appName("spotgrid").getOrCreate()


def get_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Return a local session tuned for input files of a few megabytes.

    At that size, query planning and code generation take much of the runtime, so these settings
    reduce that overhead.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("spotgrid")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.files.openCostInBytes", "256k")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
