"""Power system effects of generation mix changes: emissions, renewable droughts and merit order."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from gridshift.domain import DAILY_SERIES_KEY, Study
from gridshift.functions.labels import YEAR_AFTER, YEAR_BEFORE, phaseout_period
from gridshift.functions.numeric import FLOAT_NOISE, MWH_PER_GWH, clamp, null_to_zero
from gridshift.plans.staging import filter_priced_days, nullify_partial_totals

# Typical direct emissions, in tonnes of CO2 per MWh, of lignite, other conventional fuels, hard
# coal and natural gas. These are approximate; pass fleet-specific factors where available.
EMISSION_FACTORS = {1223: 1.1, 1227: 0.75, 4069: 0.85, 4071: 0.4}

_BAND_PERCENT = 10


def carbon_intensity(
    daily_df: DataFrame, study: Study, factors: Mapping[int, float] = EMISSION_FACTORS
) -> DataFrame:
    """Estimate CO2 per day and per kWh in each comparison window from daily generation.

    A source counts as zero before its first and after its last value. Interior gaps are imputed
    with its window mean, or its overall mean if the gap spans the window. Windows are clipped to
    the region's date range. Sources without an emission factor count as zero direct emissions.
    """
    day, value = col("date"), col("value")
    day_before_cutoff = study.cutoff - timedelta(days=1)
    date_ranges = {
        YEAR_BEFORE: (study.windows_start, day_before_cutoff),
        YEAR_AFTER: (study.cutoff, study.windows_end),
    }

    def build_range_stats(name: str, start: date, end: date) -> Column:
        mean = coalesce(avg(when(day.between(start, end), value)), avg(value))
        fields = {"comparison_window": name, "start": start, "end": end, "mean": mean}
        return struct(*(lit(field).alias(key) for key, field in fields.items()))

    def count_overlap_days(first_date: Column, last_date: Column) -> Column:
        return datediff(least(last_date, "end"), greatest(first_date, "start")) + 1

    region_window = Window.partitionBy("region")
    region_days = count_overlap_days(
        F.min("first").over(region_window), F.max("last").over(region_window)
    )
    range_stats = array(
        *(build_range_stats(name, *bounds) for name, bounds in date_ranges.items())
    )
    sources_df = (
        daily_df.groupBy(*DAILY_SERIES_KEY)
        .agg(
            F.min(day).alias("first"),
            F.max(day).alias("last"),
            range_stats.alias("windows"),
        )
        .select("*", inline("windows"))
        .withColumns(
            {
                "days": count_overlap_days(col("first"), col("last")),
                "all_days": region_days,
            }
        )
        .filter(col("days") > 0)
    )
    factor = coalesce(
        *(when(col("filter_id") == i, tonnes) for i, tonnes in factors.items())
    )
    gwh_per_day = col("mean") * col("days") / col("all_days") / MWH_PER_GWH
    gwh = F.sum(gwh_per_day)
    kilotonnes = F.sum(gwh_per_day * null_to_zero(factor))
    return sources_df.groupBy("region", "comparison_window").agg(
        gwh.alias("gwh_per_day"),
        kilotonnes.alias("kt_co2_per_day"),
        try_divide(1000 * kilotonnes, gwh).alias("g_co2_per_kwh"),
    )


def renewable_droughts(
    market_days_df: DataFrame, max_share: float = 0.3, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days on which renewables covered under ``max_share`` of consumption.

    These periods require firm backup capacity. ``market_days_df`` comes from
    ``staging.market_days``. A date without consumption, or with a gap in any renewable series,
    ends a run.
    """
    renewable = col("renewable")
    consumption = col("consumption")
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    run_id = date_sub(
        "date", row_number().over(Window.partitionBy("region").orderBy("date"))
    )
    return (
        nullify_partial_totals(market_days_df)
        .filter((consumption > 0) & (renewable < max_share * consumption))
        .withColumn("spell", run_id)
        .groupBy("region", "spell")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("days"),
            (F.sum(renewable) / F.sum(consumption)).alias("renewable_cover"),
            F.sum(consumption - renewable).alias("residual_load_mwh"),
        )
        .filter(col("days") >= min_days)
        .drop("spell")
    )


def merit_order(market_days_df: DataFrame, study: Study) -> DataFrame:
    """Compute the mean home price by residual load, as a percentage of consumption.

    Losing firm capacity shifts the curve up, as costlier plants serve the same residual load.
    ``residual_pct`` is the lower bound of a 10-percentage-point band; the outer bands are
    open-ended. Days with a gap in any renewable series are excluded.
    """
    residual_pct = 100 - 100 * col("renewable") / col("consumption")
    clamped_pct = clamp(residual_pct, lit(0), lit(100 - _BAND_PERCENT))
    band = floor(clamped_pct / _BAND_PERCENT + FLOAT_NOISE).cast("int") * _BAND_PERCENT
    return (
        filter_priced_days(nullify_partial_totals(market_days_df))
        .filter(col("consumption") > 0)
        .groupBy(
            "region", phaseout_period(col("date"), study), band.alias("residual_pct")
        )
        .agg(
            count("*").alias("days"),
            avg("price").alias("mean_price"),
            count_if(col("price") < 0).alias("negative_days"),
        )
    )
