"""Window and join operators that preserve parallelism under data skew.

Spark sends all rows of a key to one task. These operators detect hot keys that are too large for
one task and process them separately. This affects only the execution plan, never the result.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from gridshift.functions.numeric import null_to_zero
from gridshift.sources.storage import materialize

SLICE = "slice"
SLICE_ROWS = 250_000

_SAMPLES_PER_SLICE = 25

# Any key ranked below this limit by frequency accounts for under 0.01% of the rows.
_MAX_BROADCAST_KEYS = 10_000
_MAX_BROADCAST_ROWS = 100_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return the keys estimated to exceed ``slice_rows`` rows, with their sampled ``count``."""
    fraction = _sample_fraction(slice_rows)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts.filter(col("count") > fraction * slice_rows)


def _sample_fraction(slice_rows: int) -> float:
    return min(1.0, _SAMPLES_PER_SLICE / slice_rows)


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``transform`` separately to regular keys and any hot keys, and union the results.

    Keys with more than ``slice_rows`` rows are detected by sampling and range-partitioned by
    ``order`` into slices of about that size, regardless of table size. The input to ``transform``
    has an extra ``SLICE`` column holding the slice ID, or null for regular keys;
    ``with_window_columns`` sorts the slices in parallel. Rows that tie on ``order`` share a slice
    and should be aggregated.
    """
    keys = list(keys)
    unsliced = df.withColumn(SLICE, lit(None).cast("int"))
    hot_keys = find_hot_keys(df, keys, slice_rows)
    fraction = _sample_fraction(slice_rows)
    if hot_keys.isEmpty():
        return transform(unsliced)

    hot_keys = materialize(hot_keys, "hot-keys")
    num_slices = (
        math.ceil(
            hot_keys.agg(null_to_zero(F.sum("count"))).head()[0] / fraction / slice_rows
        )
        + 1
    )
    partitioned = df.join(hot_keys, keys, "left_semi").repartitionByRange(
        num_slices, *keys, *order
    )
    # Spark resamples the range boundaries on each execution, so materialize for stable slice IDs.
    sliced = materialize(
        partitioned.withColumn(SLICE, spark_partition_id()), "hot-key-slices"
    )
    return transform(unsliced.join(hot_keys, keys, "left_anti")).unionByName(
        transform(sliced)
    )


def with_window_columns(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add row number, count, lag and lead columns per key, across all of its slices.

    Only duplicate rows may tie on ``order``. ``position`` runs from 1 to ``total``. ``previous``
    and ``next`` hold the ``order`` and ``carried`` columns of the adjacent rows, or null if there
    is no such row. For the regular keys of ``apply_with_skew_handling``, Spark optimizes away the
    slice boundary join and plans a single window.
    """
    row_struct = struct(*order, *carried)
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    boundaries = (
        sliced.filter(col(SLICE).isNotNull())
        .groupBy(*keys, SLICE)
        .agg(
            count("*").alias("rows"),
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
        )
        .select(
            *keys,
            SLICE,
            struct(
                (F.sum("rows").over(key_window) - col("rows")).alias("offset"),
                F.sum("rows").over(Window.partitionBy(*keys)).alias("total"),
                lag("last").over(key_window).alias("previous"),
                lead("first").over(key_window).alias("next"),
            ).alias("seam"),
        )
    )

    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    per_slice_columns = {
        "position": row_number().over(slice_window),
        "total": count("*").over(full_frame),
        "previous": lag(row_struct).over(slice_window),
        "next": lead(row_struct).over(slice_window),
    }
    per_key_columns = {
        "position": col("position") + null_to_zero("seam.offset"),
        "total": coalesce("seam.total", "total"),
        "previous": coalesce("previous", "seam.previous"),
        "next": coalesce("next", "seam.next"),
    }
    return (
        sliced.withColumns(per_slice_columns)
        .join(boundaries, [*keys, SLICE], "left")
        .withColumns(per_key_columns)
        .drop("seam")
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_rows: int = 50_000,
) -> DataFrame:
    """Join a possibly skewed ``left`` to a ``right`` that has few rows per key.

    Supports inner, left and anti joins. Hot keys use a broadcast join if their matching rows in
    ``right`` are within the broadcast limit. All other keys use a regular join. Spark's built-in
    skew handling relies on compressed sizes, so it misses hot keys whose rows are duplicates.
    """
    keys = list(keys)
    key_counts = (
        left.groupBy(*keys)
        .count()
        .filter(col("count") > hot_rows)
        .orderBy(desc("count"))
    )
    collected_keys = key_counts.limit(_MAX_BROADCAST_KEYS).select(*keys).toArrow()
    if not collected_keys.num_rows:
        return left.join(right, keys, how)
    hot_keys = broadcast(left.sparkSession.createDataFrame(collected_keys))
    hot_right = right.join(hot_keys, keys, "left_semi")
    if hot_right.count() > _MAX_BROADCAST_ROWS:
        return left.join(right, keys, how)
    hot_joined = left.join(hot_keys, keys, "left_semi").join(
        broadcast(hot_right), keys, how
    )
    return (
        left.join(hot_keys, keys, "left_anti")
        .join(right, keys, how)
        .unionByName(hot_joined)
    )
