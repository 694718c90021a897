"""Comparisons of home and baseline prices, and energy valuation at the home price.

``pairs_df`` comes from ``staging.daily_price_pairs``, ``daily_prices_df`` from
``staging.daily_price_sides`` and ``points_df`` from ``staging.current_points``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    desc,
    explode,
    inline,
    last,
    lit,
    row_number,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from gridshift.domain import (
    BASELINE_PRICE_ID,
    HOME_PRICE_ID,
    POINT_KEY,
    PRICE_IDS,
    SERIES_KEY,
    Study,
)
from gridshift.functions.clock import local_date, next_midnight_ms, interval_ms
from gridshift.functions.labels import is_energy, is_generation, phaseout_period
from gridshift.operators import sequences
from gridshift.plans.marts import TRAILING_ROWS, trailing_window
from gridshift.plans.staging import with_catalog


def daily_statistics(prices_df: DataFrame) -> DataFrame:
    """Compute mean, min, max and negative count per date and country from ``marts.price_points``."""
    price = col("eur_per_mwh")
    return prices_df.groupBy("date", "country", "phaseout_period").agg(
        avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        count_if(price < 0).alias("negative_points"),
        count("*").alias("total_points"),
    )


def build_price_pairs(daily_prices_df: DataFrame, study: Study) -> DataFrame:
    """Return each region's home and baseline prices, their spread and trailing 30-row averages."""
    rolling_window = trailing_window("region")
    return daily_prices_df.select(
        "region",
        "date",
        phaseout_period(col("date"), study),
        "de_price",
        "fr_price",
        (col("de_price") - col("fr_price")).alias("spread"),
        avg("de_price").over(rolling_window).alias("de_price_30d_avg"),
        avg("fr_price").over(rolling_window).alias("fr_price_30d_avg"),
    )


def premium_statistics(pairs_df: DataFrame, study: Study) -> DataFrame:
    """Compute the mean spread and share of days with a home price premium, per region and period."""
    premium_days = count_if(col("de_price") > col("fr_price"))
    return pairs_df.groupBy("region", phaseout_period(col("date"), study)).agg(
        count("*").alias("days"),
        avg("de_price").alias("de_mean"),
        avg("fr_price").alias("fr_mean"),
        avg("spread").alias("mean_spread"),
        premium_days.alias("premium_days"),
        (premium_days / count("*")).alias("premium_share"),
    )


def monthly_coupling(pairs_df: DataFrame) -> DataFrame:
    """Compute home/baseline price correlation and spread statistics per region and month."""
    de, fr = col("de_price"), col("fr_price")
    both_vary = (F.min(de) < F.max(de)) & (F.min(fr) < F.max(fr))
    # F.corr raises an error in ANSI mode when either column is constant.
    correlation = try_divide(covar_samp(de, fr), stddev_samp(de) * stddev_samp(fr))
    return pairs_df.groupBy("region", trunc("date", "month").alias("month")).agg(
        count("*").alias("days"),
        count_if(de == fr).alias("equal_days"),
        avg(F.abs("spread")).alias("mean_abs_spread"),
        stddev_samp(de).alias("de_stddev"),
        stddev_samp(fr).alias("fr_stddev"),
        when(both_vary, correlation).alias("correlation"),
    )


def find_peak_days(daily_prices_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the highest-priced days per region, series and year, breaking ties by earliest date."""

    def price_struct(filter_id: int, price_col: str, other_price_col: str) -> Column:
        return struct(
            lit(filter_id).cast("bigint").alias("filter_id"),
            col(price_col).alias("price"),
            col(other_price_col).alias("other_price"),
        )

    home = price_struct(HOME_PRICE_ID, "de_price", "fr_price")
    baseline = price_struct(BASELINE_PRICE_ID, "fr_price", "de_price")
    keys = ["region", "filter_id", "year"]
    rank_window = Window.partitionBy(*keys).orderBy(desc("price"), "date")
    return (
        daily_prices_df.select("region", "date", inline(array(home, baseline)))
        .filter(col("price").isNotNull())
        .withColumn("year", year("date"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select(*keys, "rank", "date", "price", "other_price")
    )


def capture_prices(
    daily_df: DataFrame, catalog_df: DataFrame, study: Study
) -> DataFrame:
    """Compute the generation-weighted and unweighted mean home price for each source."""
    value, price = col("value"), col("price")
    prices_df = daily_df.filter(col("filter_id") == HOME_PRICE_ID)
    return (
        with_catalog(daily_df, catalog_df, only=is_generation())
        .join(
            prices_df.select("region", "date", value.alias("price")), ["region", "date"]
        )
        .groupBy("region", "filter_id", phaseout_period(col("date"), study))
        .agg(
            count("*").alias("days"),
            F.sum(value).alias("mwh"),
            try_divide(F.sum(value * price), F.sum(value)).alias("capture_price"),
            avg(price).alias("mean_price"),
        )
    )


def compute_energy_value(points_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute the daily value of hourly and quarter-hourly energy at each interval's home price.

    This is an as-of join, implemented as a union and a window per region and day. Each energy
    point looks up the latest price at each resolution and uses the finest-grained one that
    is still valid. This avoids a pairwise join of points.
    """
    timestamp_ms = col("timestamp_ms")
    resolution = col("resolution")
    quote = col("quote")
    end_of_day = next_midnight_ms(local_date())
    end_ms = when(resolution == "day", end_of_day).otherwise(
        timestamp_ms + interval_ms()
    )
    effective_dates = array_distinct(array(local_date(), local_date(end_ms - 1)))
    quotes_df = points_df.filter(col("filter_id") == HOME_PRICE_ID).select(
        "region",
        resolution,
        timestamp_ms,
        explode(effective_dates).alias("date"),
        struct(col("value").alias("price"), end_ms.alias("end_ms")).alias("quote"),
    )
    intraday_df = points_df.filter(resolution.isin("hour", "quarterhour"))
    energy_df = with_catalog(intraday_df, catalog_df, only=is_energy()).select(
        *POINT_KEY, local_date().alias("date"), "value"
    )

    quotes_first_window = Window.partitionBy("region", "date").orderBy(
        timestamp_ms, "is_energy"
    )
    asof_window = quotes_first_window.rowsBetween(Window.unboundedPreceding, 0)

    def get_effective_price(price_resolution: str) -> Column:
        last_quote = last(
            when(resolution == price_resolution, quote), ignorenulls=True
        ).over(asof_window)
        return when(timestamp_ms < last_quote["end_ms"], last_quote["price"])

    return (
        energy_df.unionByName(quotes_df, allowMissingColumns=True)
        .withColumn("is_energy", quote.isNull())
        .withColumn(
            "price", coalesce(*map(get_effective_price, ("quarterhour", "hour", "day")))
        )
        .filter("is_energy")
        .groupBy(*SERIES_KEY, "date")
        .agg(
            count("*").alias("points"),
            F.sum("value").alias("mwh"),
            count_if(col("price").isNull()).alias("unpriced_points"),
            F.sum(col("value") * col("price")).alias("value_eur"),
        )
    )


def find_negative_episodes(points_df: DataFrame) -> DataFrame:
    """Find runs of consecutive negative prices."""
    prices_df = points_df.filter(col("filter_id").isin(*PRICE_IDS))
    runs_df = sequences.find_consecutive_runs(prices_df, when(col("value") < 0, True))
    return runs_df.withColumnsRenamed(
        {"min_value": "min_price", "mean_value": "mean_price"}
    )


def smooth_prices(points_df: DataFrame) -> DataFrame:
    """Compute an exponential moving average of prices with the mean lag of a 30-row average."""
    prices_df = points_df.filter(col("filter_id").isin(*PRICE_IDS))
    return sequences.with_exponential_mean(prices_df, TRAILING_ROWS).withColumnRenamed(
        "value", "price"
    )
