"""Consumption and price forecasts, each evaluated on a holdout period.

Both use medians for robustness, because the series contain occasional tenfold spikes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    get,
    lag,
    median,
    shiftright,
    size,
    sort_array,
    trunc,
    weekday,
    when,
)

from gridshift.domain import CONSUMPTION_ID, HOME_PRICE_ID, Study
from gridshift.functions.evaluation import prevent_pushdown
from gridshift.functions.numeric import clamp, median_of_sorted, null_to_zero
from gridshift.operators.regression import fit_least_squares

HOLDOUT_DAYS = 28
MIN_LOAD_HISTORY = 56
MIN_PRICE_HISTORY = 30

_LOAD_LEVEL_DAYS = 14
_PRICE_LEVEL_DAYS = 28


def forecast_load(daily: DataFrame) -> DataFrame:
    """Forecast each region's last four weeks of consumption from its earlier history.

    The forecast is the recent level plus the weekday's median deviation from the weekly median.
    ``baseline`` is the naive benchmark: the mean of all training days.
    """
    region_window = Window.partitionBy("region")
    train_value = col("known")
    effect = col("weekday_effect")
    is_held_out = datediff(F.max("date").over(region_window), "date") < HOLDOUT_DAYS
    weekly_median = median(train_value).over(
        Window.partitionBy("region", trunc("date", "week"))
    )
    weekday_effect = median("off_week").over(
        Window.partitionBy("region", weekday("date"))
    )
    recency = count(train_value).over(region_window.orderBy(desc("date")))
    recent_level = when(col("recency") <= _LOAD_LEVEL_DAYS, train_value - effect)
    return (
        daily.filter(col("filter_id") == CONSUMPTION_ID)
        .withColumn("known", when(~is_held_out, col("value")))
        .withColumn("off_week", train_value - weekly_median)
        .withColumns(
            {"weekday_effect": null_to_zero(weekday_effect), "recency": recency}
        )
        .withColumns(
            {
                "history": count(train_value).over(region_window),
                "baseline": avg(train_value).over(region_window),
                "forecast": median(recent_level).over(region_window) + effect,
            }
        )
        .filter(train_value.isNull() & (col("history") >= MIN_LOAD_HISTORY))
        .select("region", "date", col("value").alias("actual"), "baseline", "forecast")
    )


def backtest_price_forecast(daily: DataFrame, study: Study) -> DataFrame:
    """Backtest next-day forecasts of each region's home price from the cut-off onward.

    The model assumes reversion to the trailing four-week median. Its coefficient and intercept
    are fitted per weekday on pre-cut-off data pooled across regions. ``baseline`` is the previous
    day's price, which is also the fallback when no fit is available.
    """
    region_window = Window.partitionBy("region").orderBy("date")
    recent_prices = col("recent")
    level = col("level")
    quartile_idx = shiftright(size(recent_prices), 2)
    max_deviation = 3 * (
        get(recent_prices, size(recent_prices) - 1 - quartile_idx)
        - get(recent_prices, quartile_idx)
    )

    def clip_deviation(price_col: str) -> Column:
        return clamp(col(price_col) - level, -max_deviation, max_deviation)

    is_after = col("date") >= study.cutoff
    trailing_window = region_window.rowsBetween(-_PRICE_LEVEL_DAYS, -1)
    features_df = (
        daily.filter(col("filter_id") == HOME_PRICE_ID)
        .withColumns(
            {
                "baseline": lag("value").over(region_window),
                "days_since_last": datediff("date", lag("date").over(region_window)),
                "history": count_if(~is_after).over(region_window),
                "recent": collect_list("value").over(trailing_window),
            }
        )
        .filter(col("days_since_last") == 1)
        .withColumn("recent", prevent_pushdown(sort_array(recent_prices)))
        .withColumn("level", median_of_sorted(recent_prices))
        .withColumns(
            {"yesterday": clip_deviation("baseline"), "today": clip_deviation("value")}
        )
        .withColumn("weekday", weekday("date"))
    )
    # One row per weekday regardless of input size, so it is safe to broadcast.
    weekday_fits = fit_least_squares(
        features_df.filter(~is_after), ["weekday"], "today", ["yesterday"]
    )
    prediction = level + col("intercept") + col("yesterday_coef") * col("yesterday")
    forecast = coalesce(F.round(prediction, 2), "baseline").alias("forecast")
    return (
        features_df.filter(is_after & (col("history") >= MIN_PRICE_HISTORY))
        .join(broadcast(weekday_fits), "weekday", "left")
        .select("region", "date", col("value").alias("actual"), "baseline", forecast)
    )
