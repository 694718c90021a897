"""Deduplicate points by keeping the latest fetch, breaking ties by the greatest value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct, when


def drop_null_values(points: DataFrame) -> DataFrame:
    """Drop null values. Apply before deduplicating so a later null never overwrites a value."""
    return points.filter(col("value").isNotNull())


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key according to ``order``.

    Spark applies the rank limit map-side before the shuffle, so each key's window receives at
    most one row per map task, regardless of the number of duplicates.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")


def latest_first_order() -> list[Column]:
    """Return the deduplication sort order: latest fetch first, then greatest value."""
    return [desc("fetched_at"), desc("value")]


def keep_latest(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, ``value`` and ``fetched_at`` of the latest non-null fetch for each key."""
    fetches = drop_null_values(points).select(*keys, "value", "fetched_at")
    return first_per_key(fetches, keys, latest_first_order())


def latest_fetch_agg(among: Column | None = None) -> Column:
    """Return the latest (fetched_at, value) as an aggregate, for use alongside other aggregates."""
    fetch = struct("fetched_at", "value")
    return F.max(fetch if among is None else when(among, fetch))
