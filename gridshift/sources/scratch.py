"""Temporary storage for the intermediate results of multi-step jobs."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gridshift.sources.storage import new_scratch_path


class ScratchSpace:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the ``with`` block ends.

    Storing a step cuts its lineage, so a lost executor costs only its running tasks. It also
    puts a plain shuffle on both sides of the next join, which Spark needs in order to split a
    hot key over several tasks; a join fed straight from an aggregation is never split.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._steps = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as Parquet. The result is readable until the context exits."""
        path = f"{self._folder}/{next(self._steps)}-{name}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def release_shuffles(self) -> None:
        """Trigger a JVM GC to remove the shuffle files of completed steps from executor disks.

        Spark deletes them only once their plans are garbage collected, and its periodic GC runs
        every 30 minutes. Without this call, shuffle files would accumulate across steps.
        """
        self._spark._jvm.System.gc()
