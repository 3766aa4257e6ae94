"""SparkSession setup for the CLI, and helpers for inspecting any session."""

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(app_name: str = "roadband") -> SparkSession:
    """Get or create a session with the UTC time zone. Master, memory and cluster partition counts are set at submit time."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Capturing each column's call site adds several JVM round trips, repeated in every micro-batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_task_slots(spark: SparkSession) -> int:
    """Return the target number of concurrent tasks. With dynamic allocation, a cluster may currently have few executors."""
    default_parallelism = spark.sparkContext.defaultParallelism
    return (
        default_parallelism
        if is_local(spark)
        else max(default_parallelism, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"
