"""Statistics of daily values over many date ranges at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from gridshift.operators.hot_keys import skew_join

# Tile lengths in days, longest first. Including single-day tiles, a year needs at most 33 tiles.
_TILE_DAYS = (64, 8)


def _tile_start(length: Column | int) -> Column:
    return col("day") - pmod("day", length)


def _split_into_tiles(ranges: DataFrame) -> DataFrame:
    """Split each date range into the longest aligned tiles that fit inside it."""
    first_day = unix_date("first_date")
    last_day = unix_date("last_date")
    candidate_lengths = [
        when(
            (_tile_start(days) >= first_day)
            & (_tile_start(days) + days - 1 <= last_day),
            days,
        )
        for days in _TILE_DAYS
    ]
    return (
        ranges.filter(first_day <= last_day)
        .withColumn("day", explode(sequence(first_day, last_day)))
        .withColumn("length", coalesce(*candidate_lengths, lit(1)))
        .filter(col("day") == _tile_start(col("length")))
    )


def _aggregate_tiles(daily: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute ``days``, ``total`` and ``variance`` for every non-empty tile.

    Single-day tiles need no aggregation. For longer tiles, the data is first repartitioned by
    series, so that a task's hash table has one entry per tile rather than several per value.
    """
    daily_values = daily.select(*series_keys, unix_date("date").alias("day"), "value")
    # The join would push this null filter into only one branch, preventing scan reuse.
    daily_values = daily_values.filter(col("day").isNotNull())
    multi_day_tiles = (
        daily_values.repartition(*series_keys)
        .withColumn("length", explode(lit(list(_TILE_DAYS))))
        .groupBy(*series_keys, "length", _tile_start(col("length")).alias("day"))
        .agg(
            count("*").alias("days"),
            F.sum("value").alias("total"),
            var_pop("value").alias("variance"),
        )
    )
    single_day_tiles = daily_values.withColumns(
        {"length": lit(1), "days": lit(1), "variance": lit(0.0)}
    )
    return multi_day_tiles.unionByName(
        single_day_tiles.withColumnRenamed("value", "total")
    )


def compute_range_statistics(
    daily: DataFrame, ranges: DataFrame, on: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``days``, ``mean`` and sample ``variance`` of ``value`` to each range with data.

    ``ranges`` has the columns ``on``, ``first_date`` and ``last_date``. ``daily`` has one row per
    ``on``, ``by`` and ``date``. The result has one row per range and value of ``by``.

    Joining on ``on`` alone would cross join each region's ranges and days. Instead, daily values
    are pre-aggregated into aligned tiles, and each range is joined to the few tiles that cover
    it. The tile is part of the join key, which spreads a skewed region over many tasks.

    Both joins are hinted as sort-merge joins. Spark estimates the size of exploded rows from their
    source table, and would otherwise broadcast millions of tiles because the ranges file is small.
    """
    range_keys = [*on, "first_date", "last_date"]
    tiles = _aggregate_tiles(daily, [*on, *by])
    totals = (
        _split_into_tiles(ranges.select(*range_keys).distinct())
        .join(tiles.hint("merge"), [*on, "length", "day"])
        .groupBy(*range_keys, *by)
        .agg(
            F.sum("days").alias("days"),
            (F.sum("total") / F.sum("days")).alias("mean"),
            collect_list(struct("days", "total", "variance")).alias("tiles"),
        )
    )

    def add_sum_of_squares(acc: Column, tile: Column) -> Column:
        mean_diff = tile["total"] / tile["days"] - col("mean")
        return acc + tile["days"] * (tile["variance"] + mean_diff * mean_diff)

    variance = try_divide(
        aggregate("tiles", lit(0.0), add_sum_of_squares), col("days") - 1
    )
    statistics = totals.select(
        *range_keys, *by, "days", "mean", variance.alias("variance")
    )
    return skew_join(ranges, statistics.hint("merge"), range_keys, "inner")
