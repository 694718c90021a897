"""Spark session defaults. These affect performance only, never results."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# A point takes about 5 bytes in Parquet, 18 in a shuffle and over 100 in a sort. Spark sizes tasks
# by the first two, so these settings limit a task to between one and two million points.
POINT_SPLIT_BYTES = 8 * 1024**2
_POINT_TASK_CONF = {
    _MAX_PARTITION_BYTES_KEY: str(POINT_SPLIT_BYTES),
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_STORED_BYTES_PER_PARTITION = 4 * 1024**2
_MAX_PARTITIONS = 100_000
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SIZED_PARTITIONS_KEY = "spark.gridshift.sizedPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override the SQL defaults."""
    builder = SparkSession.builder.appName("gridshift").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_conf_defaults(spark, _SQL_DEFAULTS)
    tune_for_points(spark)
    tune_for_partitioned_tables(spark)
    return spark


def tune_for_points(spark: SparkSession, stored_bytes: int = 0) -> None:
    """Configure any session so that task count, not task size, grows with the points table.

    The initial shuffle partition count is derived from ``stored_bytes`` and never decreases; AQE
    coalesces partitions that turn out small. Values set by the user are preserved.
    """
    _set_conf_defaults(spark, _POINT_TASK_CONF)
    current_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    if current_partitions not in (None, spark.conf.get(_SIZED_PARTITIONS_KEY, None)):
        return
    target_partitions = min(
        stored_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    if target_partitions > int(
        current_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        for key in (_SIZED_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY):
            spark.conf.set(key, str(target_partitions))


def tune_for_partitioned_tables(spark: SparkSession) -> None:
    """Apply the write and file listing defaults for partitioned tables to any session.

    They are set once and never restored, so concurrent jobs cannot interfere with each other.
    """
    listing_tasks = 2 * spark.sparkContext.defaultParallelism
    settings = {
        # Opening a file has a fixed cost, so writing many partitions benefits from many tasks
        # even when there are few rows.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # Spark defaults to one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    _set_conf_defaults(spark, settings)


def get_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input split size in bytes."""
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    return java_utils.byteStringAsBytes(spark.conf.get(_MAX_PARTITION_BYTES_KEY))


def with_split_bytes(spark: SparkSession, size: int) -> SparkSession:
    """Return a copy of the session with the maximum input split size set to ``size`` bytes."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        try:
            new_session.conf.set(key, value)
        except AnalysisException as error:
            # A builder can leave startup-only configs in a running session; they don't affect scans.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    new_session.conf.set(_MAX_PARTITION_BYTES_KEY, str(size))
    return new_session


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
