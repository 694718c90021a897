"""Helpers for accessing the cluster's shared storage on any Hadoop-compatible file system."""

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit
from pyspark.sql.types import StructType

from gridshift.session import tune_for_partitioned_tables, with_split_bytes

# On local or mounted disks, Hadoop writes a checksum file for every file, doubling the file count.
# This override does not affect other file systems or clusters that set their own fs.file.impl.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class WriteStats(NamedTuple):
    """Write metrics: the row count and the null counts of the requested columns."""

    rows: int
    nulls: dict[str, int]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that all executors share."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridshift-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, to avoid recomputing them on reuse.

    The result survives executor loss, and Spark knows its size when choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from query plans."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).filter(lit(False)).select(*null_cols)


def read_in_splits(
    spark: SparkSession, split_bytes: int, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run ``read_fn`` with input splits of at most ``split_bytes``, without modifying the session.

    Spark has no per-read split size option: a scan uses the config of the session that created it.
    The files are therefore read in a session copy, and the union rebinds the result to ``spark``.
    """
    df = read_fn(with_split_bytes(spark, split_bytes))
    return empty_dataframe(spark, df.schema).union(df)


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    count_nulls_in: Sequence[str] = (),
    rebalance: bool = True,
    content: Column | None = None,
    options: Mapping[str, str] | None = None,
) -> WriteStats:
    """Append ``rows`` to ``path`` in evenly sized files, collecting metrics in the same pass.

    Rebalancing writes a small partition as one file and splits a large one across tasks; without
    ``rebalance``, rows are not shuffled. Each file is sorted by ``cluster_by`` to enable data
    skipping on those columns. If ``content`` is given, it is written instead of the full row.
    It is evaluated last to avoid shuffling and sorting long strings.
    """
    spark = rows.sparkSession
    observation = Observation()
    tune_for_partitioned_tables(spark)
    null_counts = (
        count_if(isnull(name)).alias(f"nulls in {name}") for name in count_nulls_in
    )
    if rebalance:
        rows = rows.hint("rebalance", *partition_by)
    rows = rows.observe(observation, count("*").alias("rows"), *null_counts)
    if partition_by or cluster_by:
        rows = rows.sortWithinPartitions(*partition_by, *cluster_by)
    if content is not None:
        rows = rows.select(*partition_by, content.alias("content"))
    fs_options = (
        {}
        if spark._jsc.hadoopConfiguration().get("fs.file.impl")
        else _NO_LOCAL_CHECKSUMS
    )
    rows.write.save(
        path, file_format, "append", list(partition_by), **fs_options, **(options or {})
    )
    metrics = observation.get
    return WriteStats(
        metrics["rows"], {name: metrics[f"nulls in {name}"] for name in count_nulls_in}
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(
        hadoop_path
    )


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute path if it is on a local or mounted disk, otherwise None."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def get_stored_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total bytes of all files at or under paths matching the glob, or 0 if none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


class Folder:
    """Hadoop FileSystem wrapper for listing a directory and reading and writing small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._files.exists(self._path):
            return []
        # Fetch all paths as one string; a Py4J call per path would take longer than the listing.
        statuses = self._files.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists.

        On HDFS and disks that support hard links, only one of two concurrent calls succeeds. Object
        stores lack an atomic rename, so a conflict is detected only if the first call has finished.
        """
        temp_path = self._to_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._to_path(self._path, name)
        if self._files.getUri().getScheme() == "file" and _try_hard_link(
            temp_path, target
        ):
            self._files.delete(temp_path, False)
        elif self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())


def _try_hard_link(source: JavaObject, target: JavaObject) -> bool:
    """Try to create a hard link. Unlike a POSIX rename, it fails atomically if ``target`` exists."""
    try:
        os.link(source.toUri().getPath(), target.toUri().getPath())
    except OSError:
        return False
    return True
