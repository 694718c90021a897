"""Exact percentiles of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit

from gridshift.operators.hot_keys import with_window_columns


def exact_percentiles(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    percents: Sequence[int],
) -> DataFrame:
    """Compute exact percentiles of ``value`` per group using linear interpolation.

    ``sliced`` comes from ``apply_with_skew_handling`` with the same ``order``: "value", then a
    tie-breaker. The output has the keys, ``percentile``, ``points`` (group size) and ``value``.

    Spark's ``percentile`` collects all values of a group in one buffer. This ranks the rows
    instead, and keeps only the one or two rows adjacent to each target rank.
    """

    def target_rank_x100(percent: Column | int) -> Column:
        return (col("total") - 1) * percent

    def is_adjacent_rank(percent: Column | int) -> Column:
        return F.abs((col("position") - 1) * 100 - target_rank_x100(percent)) < 100

    percentile = col("percentile")
    lower, upper = F.min("value"), F.max("value")
    interpolated = lower + target_rank_x100(percentile) % 100 / 100 * (upper - lower)
    return (
        with_window_columns(sliced, keys, order)
        .filter(greatest(lit(False), *map(is_adjacent_rank, percents)))
        .withColumn("percentile", explode(lit(list(percents))))
        .filter(is_adjacent_rank(percentile))
        .groupBy(*keys, "percentile", "total")
        .agg(least(interpolated, upper).alias("value"))
        .withColumnRenamed("total", "points")
    )
