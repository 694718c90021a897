"""Additional before/after comparisons: saved studies, placebo tests and matched days."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    rint,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from gridshift.domain import DAILY_SERIES_KEY, WINDOW_DAYS, Study
from gridshift.functions.numeric import null_to_zero
from gridshift.operators.ranges import compute_range_statistics

_MATCHED_LAG_DAYS = 52 * 7
_PERIOD_DAYS = 4 * 7


def _before_after_stats(
    studies_df: DataFrame, daily_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute before/after day count, mean and variance in each study's region, grouped by ``by``."""

    def build_date_range(side: str, first_date: Column, last_date: Column) -> Column:
        return struct(
            lit(side).alias("side"),
            greatest(first_date, "start_date").alias("first_date"),
            least(last_date, "end_date").alias("last_date"),
        )

    cutoff = col("cutoff_date")
    before = build_date_range("before", cutoff - WINDOW_DAYS, cutoff - 1)
    after = build_date_range("after", cutoff, cutoff + (WINDOW_DAYS - 1))
    ranges_df = studies_df.select("study_id", "region", inline(array(before, after)))
    stats_df = compute_range_statistics(daily_df, ranges_df, on=["region"], by=by)
    pivot_exprs = [
        F.max(when(col("side") == side, col(measure))).alias(f"{measure}_{side}")
        for measure in ("days", "mean", "variance")
        for side in ("before", "after")
    ]
    return stats_df.groupBy("study_id", *by).agg(*pivot_exprs)


def compare_series(studies_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compare before and after means for every series in each saved study's region."""
    return (
        _before_after_stats(studies_df, daily_df, by=["filter_id"])
        .drop("variance_before", "variance_after")
        .fillna(0, ["days_before", "days_after"])
        .withColumn("change", col("mean_after") - col("mean_before"))
    )


def price_effects(studies_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Estimate each saved study's difference-in-differences as the change in mean price spread."""
    se_sq_before, se_sq_after = (
        col(f"variance_{s}") / col(f"days_{s}") for s in ("before", "after")
    )
    return (
        studies_df.join(
            _before_after_stats(studies_df, _select_spreads(pairs_df), by=[]),
            "study_id",
            "left",
        )
        .select(
            "study_id",
            "days_before",
            "days_after",
            (col("mean_after") - col("mean_before")).alias("effect"),
            sqrt(se_sq_before + se_sq_after).alias("std_error"),
        )
        .fillna(0, ["days_before", "days_after"])
    )


def event_curves(studies_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Compute each saved study's mean price spread in four-week periods around its cut-off.

    Period 0 starts on the cut-off, and ``change`` is relative to period -1. Difference-in-differences
    is only reliable if the curve is flat before the cut-off (the parallel trends assumption).
    """
    num_periods = WINDOW_DAYS // _PERIOD_DAYS
    period_start = col("cutoff_date") + col("period") * _PERIOD_DAYS
    ranges_df = studies_df.withColumn(
        "period", explode(lit(list(range(-num_periods, num_periods))))
    ).select(
        "study_id",
        "region",
        "period",
        greatest(period_start, "start_date").alias("first_date"),
        least(period_start + (_PERIOD_DAYS - 1), "end_date").alias("last_date"),
    )
    stats_df = compute_range_statistics(
        _select_spreads(pairs_df), ranges_df, on=["region"]
    )
    reference_mean = F.max(when(col("period") == -1, col("mean")))
    change = col("mean") - reference_mean.over(Window.partitionBy("study_id"))
    return stats_df.select(
        "study_id",
        "period",
        "days",
        col("mean").alias("mean_spread"),
        change.alias("change"),
    )


def _select_spreads(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select("region", "date", col("spread").alias("value"))


def compare_matched_days(daily_df: DataFrame, study: Study) -> DataFrame:
    """Compare each day from the cut-off onward with the same weekday 52 weeks earlier, per series."""
    day, value = col("date"), col("value")
    lag = timedelta(days=_MATCHED_LAG_DAYS)
    is_post_period = day >= study.cutoff
    pair_key = when(is_post_period, day).otherwise(day + _MATCHED_LAG_DAYS)
    # Sorting makes matched days adjacent, which avoids building a hash table of all pairs.
    pair_window = Window.partitionBy(*DAILY_SERIES_KEY).orderBy(pair_key, day)
    is_paired = datediff(day, F.lag(day).over(pair_window)) == _MATCHED_LAG_DAYS
    earlier, later = col("earlier"), col("later")
    return (
        daily_df.filter((day >= study.cutoff - lag) & (day < study.cutoff + lag))
        .withColumns(
            {"earlier": when(is_paired, F.lag(value).over(pair_window)), "later": value}
        )
        .filter(earlier.isNotNull() & later.isNotNull())
        .groupBy(*DAILY_SERIES_KEY)
        .agg(
            count("*").alias("pairs"),
            avg(earlier).alias("mean_before"),
            avg(later).alias("mean_after"),
            count_if(later > earlier).alias("days_up"),
            (stddev_samp(later - earlier) / sqrt(count("*"))).alias("std_error"),
        )
    )


def placebo_cutoffs(daily_df: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute each series' before/after means using each of its dates as the cut-off.

    Window sums are differences of cumulative sums, which takes one pass instead of 730 additions
    per row. Integer and fractional parts are summed separately to preserve precision in large totals.
    """
    date_window = Window.partitionBy(*DAILY_SERIES_KEY).orderBy("day")
    integer_part = rint("value")
    parts = {
        "days": lit(1),
        "whole": integer_part,
        "fraction": col("value") - integer_part,
    }

    def cumulative_sums_before(offset: int) -> Column:
        frame = date_window.rangeBetween(Window.unboundedPreceding, offset - 1)
        return struct(
            *(null_to_zero(F.sum(part).over(frame)).alias(part) for part in parts)
        )

    def compute_count_and_mean(start_col: str, end_col: str) -> tuple[Column, Column]:
        days, integer_sum, fraction_sum = (
            col(end_col)[part] - col(start_col)[part] for part in parts
        )
        return days, try_divide(integer_sum + fraction_sum, days)

    boundaries = {"at_start": -WINDOW_DAYS, "at_cutoff": 0, "at_end": WINDOW_DAYS}
    days_before, mean_before = compute_count_and_mean("at_start", "at_cutoff")
    days_after, mean_after = compute_count_and_mean("at_cutoff", "at_end")
    return (
        daily_df.withColumns({"day": unix_date("date"), **parts})
        .withColumns(
            {
                name: cumulative_sums_before(offset)
                for name, offset in boundaries.items()
            }
        )
        .filter(least(days_before, days_after) >= min_days)
        .select(
            *DAILY_SERIES_KEY,
            col("date").alias("cutoff_date"),
            days_before.alias("days_before"),
            days_after.alias("days_after"),
            mean_before.alias("mean_before"),
            mean_after.alias("mean_after"),
        )
    )
