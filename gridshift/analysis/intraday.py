"""Hourly and quarter-hourly analyses in market local time, based on ``staging.current_points``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, when

from gridshift.domain import DAILY_SERIES_KEY, SERIES_KEY, Study
from gridshift.functions import clock
from gridshift.functions.labels import phaseout_period
from gridshift.operators.sequences import with_previous_value
from gridshift.plans.staging import with_catalog


def _intraday_points(points_df: DataFrame) -> DataFrame:
    intraday_df = points_df.filter(col("resolution").isin("hour", "quarterhour"))
    return intraday_df.withColumn("date", clock.local_date())


def aggregate_daily(points_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Average prices or sum energy per series and market date, and flag complete days.

    Daylight saving time (DST) transition dates have 23 or 25 hours.
    """
    daily_df = (
        _intraday_points(points_df)
        .groupBy(*SERIES_KEY, "date")
        .agg(F.count("*").alias("points"), F.sum("value").alias("total"))
    )
    count, total = col("points"), col("total")
    day_ms = clock.next_midnight_ms("date") - clock.local_midnight_ms("date")
    expected_count = floor(day_ms / clock.interval_ms())
    return with_catalog(daily_df, catalog_df).select(
        *SERIES_KEY,
        "date",
        count,
        expected_count.alias("expected_points"),
        (count == expected_count).alias("complete"),
        when(col("category") == "price", total / count)
        .otherwise(total)
        .alias("day_value"),
    )


def reconcile_daily_values(
    points_df: DataFrame, catalog_df: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile published daily values with their intraday aggregates, for complete days only."""
    is_midnight = col("timestamp_ms") == clock.local_midnight_ms(clock.local_date())
    published_df = points_df.filter((col("resolution") == "day") & is_midnight).select(
        *DAILY_SERIES_KEY,
        clock.local_date().alias("date"),
        col("value").alias("published"),
    )
    published = col("published")
    rolled_up = col("day_value")
    within_tolerance = (
        F.abs(rolled_up - published) <= tolerance * F.abs(published) + 1e-6
    )
    return (
        aggregate_daily(points_df, catalog_df)
        .filter("complete")
        .join(published_df, [*DAILY_SERIES_KEY, "date"])
        .select(
            *SERIES_KEY,
            "date",
            published,
            rolled_up.alias("rolled_up"),
            within_tolerance.alias("agrees"),
        )
    )


def hourly_profiles(points_df: DataFrame, study: Study) -> DataFrame:
    """Average each series by local hour and weekday/weekend, before and after the cut-off."""
    return (
        _intraday_points(points_df)
        .groupBy(
            *SERIES_KEY,
            phaseout_period(col("date"), study),
            clock.is_weekend("date").alias("weekend"),
            clock.local_hour().alias("local_hour"),
        )
        .agg(F.count("*").alias("points"), avg("value").alias("mean_value"))
    )


def ramp_statistics(points_df: DataFrame, study: Study) -> DataFrame:
    """Summarise each series' change between consecutive intervals, before and after the cut-off.

    Steeper ramps need more flexible plants. Ramps are not computed across gaps.
    """
    ramp = col("value") - col("previous")
    return (
        with_previous_value(_intraday_points(points_df))
        .filter(ramp.isNotNull())
        .groupBy(*SERIES_KEY, phaseout_period(col("date"), study))
        .agg(
            F.count("*").alias("ramps"),
            avg(F.abs(ramp)).alias("mean_abs_ramp"),
            F.min(ramp).alias("min_ramp"),
            F.max(ramp).alias("max_ramp"),
        )
    )
