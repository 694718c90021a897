"""Tests for partition sizing in a session started with Spark's default configuration."""

import pytest
from pyspark.sql.functions import rand, spark_partition_id

from gridshift import session
from gridshift.sources.dataset import Dataset
from gridshift.sources.storage import get_stored_bytes

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def plain(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", "1")
    return new_session


def test_partition_count_scales_with_table_size(plain, tmp_path, monkeypatch):
    path = f"{tmp_path}/raw_points.parquet"
    plain.range(0, 2_400_000, 1, 3).select(rand(1).alias("value")).write.parquet(path)
    monkeypatch.setattr(
        session, "_STORED_BYTES_PER_PARTITION", get_stored_bytes(plain, path) // 20
    )
    assert Dataset(plain, str(tmp_path)).raw_points.rdd.getNumPartitions() == 3
    assert plain.conf.get(INITIAL_PARTITIONS_KEY) == "20"


def test_points_are_read_in_small_splits_despite_large_session_split_size(
    plain, tmp_path
):
    path = f"{tmp_path}/raw_points.parquet"
    plain.range(0, 2_400_000, 1, 3).select(rand(1).alias("value")).write.parquet(path)
    plain.conf.set(MAX_PARTITION_BYTES_KEY, "128m")
    points = Dataset(plain, str(tmp_path)).raw_points
    partition_sizes = points.groupBy(spark_partition_id()).count()
    assert [row["count"] for row in partition_sizes.collect()] == [800_000] * 3
    assert points.sparkSession is plain
    assert plain.conf.get(MAX_PARTITION_BYTES_KEY) == "128m"
    assert plain.read.parquet(path).rdd.getNumPartitions() == 1

    plan = points.filter("value > 0.5")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(value,0.5)" in plan
    assert "Union" not in plan


def test_with_split_bytes_preserves_other_settings(plain):
    plain.conf.set("spark.sql.files.ignoreMissingFiles", "true")
    plain.conf.set("io.file.buffer.size", "8192")
    cloned_session = session.with_split_bytes(plain, 1024)
    assert cloned_session.conf.getAll == {
        **plain.conf.getAll,
        MAX_PARTITION_BYTES_KEY: "1024",
    }


def test_can_clone_session_with_static_config_set_after_startup(plain):
    # This is how a builder applies its settings to an already running session.
    plain._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    assert session.get_split_bytes(session.with_split_bytes(plain, 1024)) == 1024


def test_partition_count_never_decreases(plain):
    for megabytes, partitions in [(400, "100"), (800, "200"), (40, "200")]:
        session.tune_for_points(plain, megabytes * 1024**2)
        assert plain.conf.get(INITIAL_PARTITIONS_KEY) == partitions


def test_tuning_preserves_user_partition_settings(plain):
    plain.conf.set(MAX_PARTITION_BYTES_KEY, "64m")
    plain.conf.set(INITIAL_PARTITIONS_KEY, "7")
    session.tune_for_points(plain, 1024**3)
    assert (
        plain.conf.get(MAX_PARTITION_BYTES_KEY),
        plain.conf.get(INITIAL_PARTITIONS_KEY),
    ) == ("64m", "7")
