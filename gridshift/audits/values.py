"""Data quality checks that detect outliers and flatlines before they distort averages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    least,
    lit,
    nullif,
    shiftright,
    size,
    sort_array,
    transform,
    unix_date,
)

from gridshift.domain import DAILY_SERIES_KEY
from gridshift.functions.evaluation import prevent_pushdown
from gridshift.functions.numeric import MADS_PER_SIGMA, median_of_sorted
from gridshift.operators.sequences import find_consecutive_runs


def find_outliers(
    daily: DataFrame,
    half_window_days: int = 14,
    min_values: int = 15,
    n_sigmas: float = 5.0,
) -> DataFrame:
    """Find daily values that are far from their centered rolling median (Hampel filter).

    Distance is measured in median absolute deviations (MAD), which a spike itself cannot inflate.
    """
    date_window = Window.partitionBy(*DAILY_SERIES_KEY).orderBy(unix_date("date"))
    window_values = collect_list("value").over(
        date_window.rangeBetween(-half_window_days, half_window_days)
    )
    sorted_values = col("ordered")
    median = col("median")
    mad = col("mad")
    distance = F.abs(col("value") - median)
    threshold = n_sigmas * MADS_PER_SIGMA

    # Fewer than half the values lie strictly between the quartiles, so the median's distance to the
    # nearer one is a lower bound on the MAD. This prunes nearly all rows before computing deviations.
    q1_index = shiftright(size(sorted_values), 2)
    q3_index = size(sorted_values) - 1 - q1_index
    mad_lower_bound = least(
        median - get(sorted_values, q1_index), get(sorted_values, q3_index) - median
    )
    deviations = sort_array(
        transform(sorted_values, lambda value: F.abs(value - median))
    )
    return (
        daily.withColumn("neighbours", window_values)
        .withColumn("ordered", prevent_pushdown(sort_array("neighbours")))
        .withColumn("median", median_of_sorted(sorted_values))
        .filter(
            (size(sorted_values) >= min_values)
            & (distance > threshold * mad_lower_bound)
        )
        .withColumn("deviations", prevent_pushdown(deviations))
        .withColumn("mad", median_of_sorted(col("deviations")))
        .filter((mad > 0) & (distance > threshold * mad))
        .select(*DAILY_SERIES_KEY, "date", "value", "median", "mad")
    )


def find_flatlines(points: DataFrame, min_points: int = 4) -> DataFrame:
    """Find runs of identical values in a series, which can indicate a stale meter feed.

    Zeros are excluded because plants can legitimately be idle. ``points`` must hold only the
    current version of each point.
    """
    runs = find_consecutive_runs(points, nullif("value", lit(0.0)), min_points)
    return runs.drop("mean_value").withColumnRenamed("min_value", "value")
