"""Distributions and downsampling of long series. ``points_df`` is ``staging.current_points``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    inline,
    min_by,
    percentile_approx,
    struct,
    trunc,
)

from gridshift.domain import POINT_KEY, SERIES_KEY, Study
from gridshift.functions.clock import local_date
from gridshift.functions.labels import phaseout_period
from gridshift.operators.hot_keys import SLICE_ROWS, apply_with_skew_handling
from gridshift.operators.latest import (
    first_per_key,
    latest_first_order,
    drop_null_values,
)
from gridshift.operators.quantiles import exact_percentiles

# Bounds the relative rank error of approximate quantiles at 1/1000.
_QUANTILE_ACCURACY = 1000


def duration_curves(
    raw: DataFrame, study: Study, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute exact deciles of each series' current points, before and after the cut-off."""
    keys = [*SERIES_KEY, "phaseout_period"]
    order_cols = ["value", "timestamp_ms"]

    def compute_deciles(sliced_df: DataFrame) -> DataFrame:
        points_df = first_per_key(sliced_df, POINT_KEY, latest_first_order())
        return exact_percentiles(points_df, keys, order_cols, range(0, 101, 10))

    # Slicing raw rows only needs a scan; slicing deduplicated rows would run deduplication twice.
    labelled_df = drop_null_values(raw).select(
        "*", phaseout_period(local_date(), study)
    )
    return apply_with_skew_handling(
        labelled_df, keys, order_cols, compute_deciles, slice_rows
    )


def approximate_quantiles(points_df: DataFrame, study: Study) -> DataFrame:
    """Estimate the 5%, 50% and 95% quantiles per id, resolution and period across all regions."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx(
        "value", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return points_df.groupBy(
        "filter_id", "resolution", phaseout_period(local_date(), study)
    ).agg(
        count("*").alias("points"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def downsample(points_df: DataFrame) -> DataFrame:
    """Keep each week's first, last, min and max points for line charts (M4 downsampling)."""
    point = struct("timestamp_ms", "value")
    min_point = min_by(point, struct("value", "timestamp_ms"))
    max_point = min_by(point, struct(-col("value"), "timestamp_ms"))
    return (
        points_df.groupBy(*SERIES_KEY, trunc(local_date(), "week").alias("week_start"))
        .agg(
            array_distinct(
                array(F.min(point), F.max(point), min_point, max_point)
            ).alias("kept")
        )
        .select(*SERIES_KEY, "week_start", inline("kept"))
        .select(*SERIES_KEY, "timestamp_ms", "week_start", "value")
    )
