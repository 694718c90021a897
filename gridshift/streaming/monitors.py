"""Streaming jobs that monitor raw rows for revisions, stale series and low-volume loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from gridshift.domain import POINT_KEY, SERIES_KEY
from gridshift.functions.clock import HOUR_MS, utc_date
from gridshift.operators.latest import drop_null_values
from gridshift.operators.merge import SHARD
from gridshift.streaming.job import DerivingJob, MergingJob

STALE_AFTER_HOURS = 48


class RevisionAlerts(DerivingJob):
    """Reports points with more than one distinct value, using fixed-size state per point.

    Most points are never revised, so the state avoids storing redundant values: ``latest`` is
    null while it equals ``first``, and ``min_value`` and ``max_value`` are null until they differ.
    """

    name = "revision_alerts"
    keys = POINT_KEY

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        observation = struct("fetched_at", "value")
        null_value = lit(None).cast("double")
        return drop_null_values(stream_df).select(
            *POINT_KEY,
            observation.alias("first"),
            when(lit(False), observation).alias("latest"),
            null_value.alias("min_value"),
            null_value.alias("max_value"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        first = F.min("first")
        latest = F.max(coalesce("latest", "first"))
        min_value = F.min(coalesce("min_value", "first.value"))
        max_value = F.max(coalesce("max_value", "first.value"))
        return df.groupBy(*self.keys).agg(
            first.alias("first"),
            when(first < latest, latest).alias("latest"),
            when(min_value < max_value, min_value).alias("min_value"),
            when(min_value < max_value, max_value).alias("max_value"),
        )

    def derive(self, state_df: DataFrame) -> DataFrame:
        return state_df.filter(col("min_value") < col("max_value")).select(
            *POINT_KEY,
            col("first.value").alias("first_value"),
            col("latest.value").alias("latest_value"),
            col("latest.fetched_at").alias("latest_fetched_at"),
            "min_value",
            "max_value",
            SHARD,
        )


class LoadMonitor(MergingJob):
    """Counts rows and nulls per region and UTC fetch hour, including arbitrarily late data."""

    name = "load_monitor"
    keys = ("region", "hour_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start_ms = floor(unix_millis("fetched_at") / HOUR_MS) * HOUR_MS
        return stream_df.select(
            "region",
            timestamp_millis(hour_start_ms).alias("hour_start"),
            lit(1).cast("bigint").alias("loaded_rows"),
            col("value").isNull().cast("bigint").alias("null_rows"),
            col("timestamp_ms").alias("first_ms"),
            col("timestamp_ms").alias("last_ms"),
        )

    def day(self) -> Column:
        return utc_date("hour_start")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            F.sum("loaded_rows").alias("loaded_rows"),
            F.sum("null_rows").alias("null_rows"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )


class SeriesFreshness(DerivingJob):
    """Tracks each series' lag behind the freshest series with the same region and resolution.

    Each region maps to a single shard, so a batch re-evaluates only shards with updated series.
    """

    name = "series_freshness"
    keys = SERIES_KEY

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        value_timestamp_ms = when(col("value").isNotNull(), col("timestamp_ms"))
        return stream_df.select(
            *SERIES_KEY,
            value_timestamp_ms.alias("last_value_ms"),
            col("fetched_at").alias("last_fetched_at"),
        )

    def day(self) -> None:
        return None

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            F.max("last_value_ms").alias("last_value_ms"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )

    def derive(self, state_df: DataFrame) -> DataFrame:
        latest_ms = F.max("last_value_ms").over(
            Window.partitionBy("region", "resolution")
        )
        lag_hours = col("hours_behind")
        lag_df = state_df.withColumn(
            "hours_behind", (latest_ms - col("last_value_ms")) / HOUR_MS
        )
        return lag_df.withColumn(
            "stale", lag_hours.isNull() | (lag_hours > STALE_AFTER_HOURS)
        )
