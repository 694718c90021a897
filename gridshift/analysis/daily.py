"""Calendar-based transformations of daily series. The input is always ``staging.daily_values``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    month,
    nvl,
    sequence,
    unix_date,
    when,
    year,
)

from gridshift.domain import DAILY_SERIES_KEY
from gridshift.functions.numeric import FLOAT_NOISE, percent


def calendar_rolling_stats(daily_df: DataFrame) -> DataFrame:
    """Compute the trailing 30-calendar-day mean, min and max, with no minimum observation count."""
    rolling_window = (
        Window.partitionBy(*DAILY_SERIES_KEY).orderBy("day").rangeBetween(-29, 0)
    )
    return daily_df.withColumn("day", unix_date("date")).select(
        *DAILY_SERIES_KEY,
        "date",
        "value",
        count("*").over(rolling_window).alias("days_present"),
        avg("value").over(rolling_window).alias("mean_30d"),
        F.min("value").over(rolling_window).alias("min_30d"),
        F.max("value").over(rolling_window).alias("max_30d"),
    )


def interpolate_gaps(daily_df: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Expand each series to every date in its observed range and linearly interpolate short gaps."""
    date_window = Window.partitionBy(*DAILY_SERIES_KEY).orderBy("date")
    value = col("value")
    offset = col("offset")
    distance = col("distance")
    is_observed = offset == 0
    is_short_gap = distance - 1 <= max_gap_days
    interpolated = value + (col("next_value") - value) * offset / distance
    origin = (
        when(is_observed, "observed").when(is_short_gap, "filled").otherwise("missing")
    )
    return (
        daily_df.withColumns(
            {
                "next_value": lead(value).over(date_window),
                "distance": nvl(
                    datediff(lead("date").over(date_window), "date"), lit(1)
                ),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), distance - 1)))
        .select(
            *DAILY_SERIES_KEY,
            date_add("date", offset).alias("date"),
            when(is_observed, value).when(is_short_gap, interpolated).alias("value"),
            origin.alias("origin"),
        )
    )


def year_over_year(daily_df: DataFrame) -> DataFrame:
    """Compare each series' monthly mean with the same month of the previous year."""
    prior_year_window = (
        Window.partitionBy(*DAILY_SERIES_KEY, "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    mean = col("mean_value")
    prior_mean = col("prior_mean")
    pct_change = when(
        F.abs(prior_mean) > FLOAT_NOISE, percent(mean - prior_mean, F.abs(prior_mean))
    )
    return (
        daily_df.groupBy(
            *DAILY_SERIES_KEY, year("date").alias("year"), month("date").alias("month")
        )
        .agg(count("*").alias("days"), avg("value").alias("mean_value"))
        .withColumn("prior_mean", F.max(mean).over(prior_year_window))
        .withColumn("pct_change", pct_change)
    )
