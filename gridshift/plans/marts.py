"""The four marts behind the dashboard.

::

    clean_points -+-> daily_generation --> generation_mix
                  +-> daily_prices_base -> daily_prices
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    month,
    when,
    year,
)

from gridshift.domain import ENERGY_IDS, HOME_REGION, PRICE_IDS, Study
from gridshift.functions import labels
from gridshift.functions.clock import in_date_range
from gridshift.functions.numeric import MWH_PER_GWH, percent, round_half_away
from gridshift.operators.gaps import count_distinct_slots
from gridshift.plans.staging import with_catalog

TRAILING_ROWS = 30


def trailing_window(*keys: str) -> WindowSpec:
    """Return a window over the last 30 rows by date. The frame is row-based, so it spans date gaps.

    Expects one row per key and date. Even without keys, a task then sorts at most 366 rows per
    year, so Spark's warning about an unpartitioned window can be ignored.
    """
    return Window.partitionBy(*keys).orderBy("date").rowsBetween(1 - TRAILING_ROWS, 0)


def share_of_generation(amount_col: str, within: Sequence[str]) -> Column:
    """Return ``amount_col`` as a percentage of the group's total generation.

    Consumption rows also get a percentage but are excluded from the total. Expects aggregated
    input, with at most one row per catalogued id in each group.
    """
    generation_amount = when(labels.is_generation(), col(amount_col))
    return percent(
        col(amount_col), F.sum(generation_amount).over(Window.partitionBy(*within))
    )


def _label_generation(enriched_points: DataFrame, study: Study) -> DataFrame:
    return enriched_points.select(
        "filter_id",
        "energy_source",
        "energy_source_de",
        "category",
        "region",
        "date",
        "year",
        "month",
        "mwh",
        labels.phaseout_period(col("date"), study),
        labels.comparison_window(col("date"), study),
    )


def daily_generation(
    clean_df: DataFrame, catalog: DataFrame, study: Study
) -> DataFrame:
    """Return the home region's generation and consumption with catalog names and study labels.

    No aggregation is applied, so the output has a daily grain only if the input does.
    """
    points = clean_df.filter(
        col("filter_id").isin(*ENERGY_IDS)
        & (col("region") == HOME_REGION)
        & in_date_range(study.start, study.end)
    )
    return _label_generation(with_catalog(points, catalog), study)


def regional_generation(
    clean_df: DataFrame, catalog: DataFrame, study: Study
) -> DataFrame:
    """Return the ``daily_generation`` columns for all regions, dates and catalogued energy ids."""
    return _label_generation(
        with_catalog(clean_df, catalog, only=labels.is_energy()), study
    )


def totals_by_source(
    generation: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the dashboard's totals by region and source, pruning a stored mart by date range."""
    return (
        generation.filter(col("date").between(start_date, end_date))
        .groupBy("region", "filter_id", "energy_source")
        .agg(
            count("*").alias("points"),
            count_distinct("date").alias("days"),
            (F.sum("mwh") / MWH_PER_GWH).alias("total_gwh"),
        )
    )


def window_averages(generation: DataFrame, study: Study) -> DataFrame:
    """Compute mean and total GWh per region, source and comparison window.

    The mean covers only the available points; ``days_in_period`` shows if a source ended early.
    """
    source_cols = ["filter_id", "energy_source", "energy_source_de", "category"]
    start = study.windows_start
    end = study.windows_end
    return (
        generation.filter(col("date").between(start, end))
        .withColumn("day", datediff("date", lit(start)))
        .groupBy("region", *source_cols, "comparison_window")
        .agg(
            (avg("mwh") / MWH_PER_GWH).alias("avg_gwh_per_day"),
            (F.sum("mwh") / MWH_PER_GWH).alias("total_gwh_period"),
            count_distinct_slots(col("day"), (end - start).days + 1).alias(
                "days_in_period"
            ),
        )
    )


def generation_mix(generation: DataFrame, study: Study) -> DataFrame:
    """Compute each source's average daily output and share before and after the cut-off."""
    share = share_of_generation(
        "avg_gwh_per_day", within=["region", "comparison_window"]
    )
    return window_averages(generation, study).select(
        "filter_id",
        "energy_source",
        "energy_source_de",
        "category",
        "comparison_window",
        labels.period_label(col("comparison_window"), study),
        round_half_away(col("avg_gwh_per_day"), 2).alias("avg_gwh_per_day"),
        round_half_away(col("total_gwh_period"), 0).alias("total_gwh_period"),
        "days_in_period",
        round_half_away(share, 2).alias("pct_of_generation_mix"),
    )


def price_points(clean_df: DataFrame, study: Study) -> DataFrame:
    """Return the day-ahead prices in the study's date range, for all regions and resolutions."""
    points = clean_df.filter(
        col("filter_id").isin(*PRICE_IDS) & in_date_range(study.start, study.end)
    )
    return points.select(
        "filter_id",
        labels.price_country(),
        "date",
        "year",
        "month",
        col("mwh").alias("eur_per_mwh"),
        labels.phaseout_period(col("date"), study),
    )


def daily_prices_base(
    clean_df: DataFrame, catalog: DataFrame, study: Study
) -> DataFrame:
    """Return the price points with their price area name from the catalog."""
    points = price_points(clean_df, study)
    return with_catalog(points, catalog).select(
        "filter_id",
        col("energy_source").alias("price_area"),
        *points.drop("filter_id").columns,
    )


def daily_price_means(prices: DataFrame) -> DataFrame:
    """Compute each country's unrounded daily mean and negative price count; null if no data."""
    price = col("eur_per_mwh")
    agg_exprs = []
    for prefix, country in (("de", "Germany"), ("fr", "France")):
        country_price = when(col("country") == country, price)
        agg_exprs.append(avg(country_price).alias(f"{prefix}_mean"))
        agg_exprs.append(
            F.sum((country_price < 0).cast("bigint")).alias(f"{prefix}_negative_days")
        )
    return prices.groupBy("date").agg(*agg_exprs)


def daily_prices(prices: DataFrame, study: Study) -> DataFrame:
    """Return daily German and French prices with their spread and trailing averages.

    All metrics are computed from unrounded means and rounded at the end.
    """
    de_mean = col("de_mean")
    fr_mean = col("fr_mean")
    return daily_price_means(prices).select(
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        labels.phaseout_period(col("date"), study),
        round_half_away(de_mean, 2).alias("de_avg_price_eur_mwh"),
        round_half_away(fr_mean, 2).alias("fr_avg_price_eur_mwh"),
        round_half_away(de_mean - fr_mean, 2).alias("de_fr_price_spread"),
        "de_negative_days",
        "fr_negative_days",
        round_half_away(avg(de_mean).over(trailing_window()), 2).alias(
            "de_price_30d_avg"
        ),
        round_half_away(avg(fr_mean).over(trailing_window()), 2).alias(
            "fr_price_30d_avg"
        ),
    )
