"""Order-dependent calculations on series of any length.

A window over a whole series would sort it in one task. These operators split each series into
time blocks, process the blocks in parallel, and then reconcile block boundaries using a few rows
per block. Their input has one row per point: the series key, ``timestamp_ms`` and ``value``.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from gridshift.domain import POINT_KEY, SERIES_KEY
from gridshift.functions.clock import HOUR_MS, interval_ms
from gridshift.functions.numeric import null_to_zero
from gridshift.sources.storage import materialize

# About six weeks of 15-minute data, half a year of hourly data or eleven years of daily data.
BLOCK_STEPS = 4096

_BLOCK_KEYS = (*SERIES_KEY, "block")


def _assign_blocks(points: DataFrame, block_steps: int) -> DataFrame:
    block = floor(col("timestamp_ms") / (interval_ms() * block_steps))
    return points.select(*POINT_KEY, "value", block.alias("block"))


def with_previous_value(points: DataFrame, block_steps: int = BLOCK_STEPS) -> DataFrame:
    """Add ``previous``: the value exactly one step earlier, or null if that point is missing.

    Points in a block's last step are replicated into the next block, so no boundary pass is needed.
    """
    timestamp = col("timestamp_ms")
    step = interval_ms()
    current_block, next_step_block = (
        floor(ts / (step * block_steps)) for ts in (timestamp, timestamp + step)
    )
    aligned_window = Window.partitionBy(*_BLOCK_KEYS, pmod(timestamp, step)).orderBy(
        timestamp
    )
    is_consecutive = timestamp - lag(timestamp).over(aligned_window) == step
    return (
        points.withColumn("block", explode(sequence(current_block, next_step_block)))
        .withColumn("previous", when(is_consecutive, lag("value").over(aligned_window)))
        .filter(col("block") == current_block)
        .drop("block")
    )


def with_rolling_mean(
    points: DataFrame, window_size: int, block_steps: int = BLOCK_STEPS
) -> DataFrame:
    """Add ``frame_points`` and ``rolling_mean`` over the trailing ``window_size`` points.

    Only the first points of a block depend on earlier blocks, and only on their last points.
    Just these boundary rows go through a second window, partitioned by series.

    Spark recomputes a sliding frame's sum for every row, so frames within a block are built from
    shared partial sums. Values are never subtracted, so a spike causes no cancellation error.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("timestamp_ms")
    blocks = _assign_blocks(points, block_steps).withColumns(
        {
            "near_start": lag("timestamp_ms", window_size - 1)
            .over(block_window)
            .isNull(),
            "near_end": lead("timestamp_ms", window_size - 1)
            .over(block_window)
            .isNull(),
        }
    )
    boundary_rows = blocks.filter(col("near_start") | col("near_end"))
    frame = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("timestamp_ms")
        .rowsBetween(1 - window_size, 0)
    )
    boundary_means = boundary_rows.withColumns(
        {
            "frame_points": count("*").over(frame),
            "rolling_mean": avg("value").over(frame),
        }
    ).filter("near_start")

    def lag_or_zero(column: str, offset: int) -> Column:
        return null_to_zero(
            lag(column, offset).over(block_window) if offset else column
        )

    stride = math.isqrt(window_size)
    covered_rows = window_size - window_size % stride
    partial_sums = [
        lag_or_zero("part", offset) for offset in range(0, covered_rows, stride)
    ]
    partial_sums += [
        lag_or_zero("value", offset) for offset in range(covered_rows, window_size)
    ]
    mean = try_divide(sum(partial_sums), col("seen") - lag_or_zero("seen", window_size))
    helper_columns = {
        "part": F.sum("value").over(block_window.rowsBetween(1 - stride, 0)),
        "seen": count("value").over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    interior_means = (
        blocks.withColumns(helper_columns)
        .withColumns(
            {"frame_points": lit(window_size).cast("bigint"), "rolling_mean": mean}
        )
        .filter(~col("near_start"))
        .drop(*helper_columns)
    )
    return interior_means.unionByName(boundary_means).select(
        *POINT_KEY, "value", "frame_points", "rolling_mean"
    )


def with_exponential_mean(
    points: DataFrame, span: int, block_steps: int = BLOCK_STEPS
) -> DataFrame:
    """Add ``smoothed``, the exponential moving average with alpha = 2 / (span + 1).

    Each chunk of a series is first smoothed independently. The recurrence is linear, so earlier
    history adds a single correction term: the difference between the previous level and the
    chunk's first value, decayed at each point. Previous levels are computed from one summary row
    per chunk, looking back until the weights are negligible at double precision.
    """
    if span < 2:
        raise ValueError(f"span must be at least 2, not {span}")
    decay = 1 - 2 / (span + 1)
    # Limit the chunk size so that decay ** -chunk_rows stays well below overflow.
    chunk_rows = int(math.log(1e-50) / math.log(decay))
    chunk_keys = [*_BLOCK_KEYS, "chunk"]

    index = (
        row_number().over(Window.partitionBy(*_BLOCK_KEYS).orderBy("timestamp_ms")) - 1
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("timestamp_ms")
    running_frame = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    value, weight = col("value"), col("fade")
    chunks = (
        _assign_blocks(points, block_steps)
        .withColumn("index", index)
        .withColumn("chunk", floor(col("index") / chunk_rows))
        .withColumn("fade", F.pow(decay, col("index") % chunk_rows + 1))
        .withColumn("move", null_to_zero(value - lag(value).over(chunk_window)))
        .withColumn("opening", first(value).over(running_frame))
        .withColumn(
            "level",
            value - weight * F.sum(col("move") * decay / weight).over(running_frame),
        )
    )
    chunks = materialize(chunks.drop("index", "move"), "smoothed-chunks")

    def adjust_level(previous_level: Column, row: Column) -> Column:
        return row["level"] + row["fade"] * null_to_zero(
            previous_level - row["opening"]
        )

    state = struct("level", "fade", "opening")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("block", "chunk")
    # Look back at least one full chunk of points, over which the weight decays to 1e-50.
    lookback = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("offset")
        .rangeBetween(-2 * chunk_rows, -1)
    )
    history = collect_list("end").over(lookback)
    null_level = lit(None).cast("double")
    levels = (
        chunks.groupBy(*chunk_keys)
        .agg(max_by(state, "timestamp_ms").alias("end"), count("*").alias("points"))
        .withColumn("offset", F.sum("points").over(series_window) - col("points"))
        .select(
            *chunk_keys,
            aggregate(history, null_level, adjust_level).alias("level_before"),
        )
    )
    smoothed = adjust_level(col("level_before"), state)
    return chunks.join(levels, chunk_keys).select(
        *POINT_KEY, "value", smoothed.alias("smoothed")
    )


def find_consecutive_runs(
    points: DataFrame,
    label: Column,
    min_points: int = 1,
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Find maximal runs of consecutive points with the same ``label`` (gaps and islands).

    Points with a null label belong to no run, and a gap of more than one step ends a run. Each
    run has first_ms, last_ms, points, min_value and mean_value.
    """
    # Daily points are 25 hours apart when daylight saving time ends.
    max_gap_ms = interval_ms(day_ms=25 * HOUR_MS)

    def is_continuation(window: WindowSpec, start_col: str, end_col: str) -> Column:
        is_adjacent = col(start_col) - lag(end_col).over(window) <= max_gap_ms
        return is_adjacent & (col("label") == lag("label").over(window))

    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("timestamp_ms")
    timestamp = col("timestamp_ms")
    extends_run = is_continuation(block_window, "timestamp_ms", "timestamp_ms")
    # Prune early: if labels rarely repeat, most points form single-row groups that are dropped later.
    is_candidate = (
        extends_run
        | (col("label") == lead("label").over(block_window))
        | (min_points <= 1)
    )
    partial_runs = (
        _assign_blocks(points, block_steps)
        .withColumn("label", label)
        .withColumns(
            {
                "start_ms": when(extends_run, None).otherwise(timestamp),
                "opens_block": lag(timestamp).over(block_window).isNull(),
                "closes_block": lead(timestamp).over(block_window).isNull(),
                "may_count": is_candidate,
            }
        )
        .filter(col("may_count") | col("opens_block") | col("closes_block"))
        .withColumn("first_ms", F.max("start_ms").over(block_window))
        .filter(col("label").isNotNull())
        .groupBy(*_BLOCK_KEYS, "first_ms", "label")
        .agg(
            F.max(timestamp).alias("last_ms"),
            count("*").alias("points"),
            F.min("value").alias("min_value"),
            F.sum("value").alias("total"),
            F.max("opens_block").alias("opens_block"),
            F.max("closes_block").alias("closes_block"),
        )
    )

    # At most two runs per block touch a boundary. Every other run gets its own window partition.
    at_boundary = col("opens_block") | col("closes_block")
    has_min_points = col("points") >= min_points
    boundary_window = Window.partitionBy(*SERIES_KEY, "apart").orderBy("first_ms")
    crosses_boundary = col("opens_block") & lag("closes_block").over(boundary_window)
    extends_previous = crosses_boundary & is_continuation(
        boundary_window, "first_ms", "last_ms"
    )
    return (
        partial_runs.filter(at_boundary | has_min_points)
        .withColumn("apart", when(~at_boundary, col("first_ms")))
        .withColumn("start_ms", when(extends_previous, None).otherwise(col("first_ms")))
        .withColumn("first_ms", F.max("start_ms").over(boundary_window))
        .groupBy(*SERIES_KEY, "apart", "first_ms")
        .agg(
            F.max("last_ms").alias("last_ms"),
            F.sum("points").alias("points"),
            F.min("min_value").alias("min_value"),
            (F.sum("total") / F.sum("points")).alias("mean_value"),
        )
        .filter(has_min_points)
        .drop("apart")
    )
