"""Query entry points that run each analysis on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from gridshift.analysis import daily, intraday, prices, shapes, studies, system
from gridshift.domain import ENERGY_IDS, PHASE_OUT, PRICE_IDS, Study
from gridshift.functions.clock import in_date_range
from gridshift.operators import sequences
from gridshift.plans import marts, staging
from gridshift.sources.dataset import Dataset


def _generation_rows(data: Dataset) -> DataFrame:
    return staging.filter_generation_rows(data.raw_points, data.catalog)


def _energy_rows(data: Dataset) -> DataFrame:
    return staging.filter_energy_rows(data.raw_points, data.catalog)


def generation_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily values to one row per region and date, with one column per series id."""
    columns = {f"value_{id_}": id_ for id_ in sorted(ENERGY_IDS + PRICE_IDS)}
    return staging.daily_columns(Dataset(spark, data_dir).raw_points, columns)


def daily_price_stats(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Compute the mean, min and max price and the negative price count per date and country."""
    clean_df = staging.clean_points(Dataset(spark, data_dir).raw_points)
    return prices.daily_statistics(marts.price_points(clean_df, study))


def regional_daily_prices(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Return daily home and baseline prices, spread and trailing 30-row averages per region."""
    raw_df = Dataset(spark, data_dir).raw_points.filter(
        in_date_range(study.start, study.end)
    )
    return prices.build_price_pairs(staging.daily_price_sides(raw_df), study)


def premium_by_period(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Compute the mean spread and share of days at a premium, before and after the cut-off."""
    raw_df = Dataset(spark, data_dir).raw_points.filter(
        in_date_range(study.start, study.end)
    )
    return prices.premium_statistics(staging.daily_price_pairs(raw_df), study)


def price_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly correlation and spread statistics for the home and baseline prices."""
    return prices.monthly_coupling(
        staging.daily_price_pairs(Dataset(spark, data_dir).raw_points)
    )


def price_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price series' top five days per year, with the other series' price that day."""
    return prices.find_peak_days(
        staging.daily_price_sides(Dataset(spark, data_dir).raw_points)
    )


def capture_price(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Compute each source's generation-weighted price, before and after the cut-off."""
    data = Dataset(spark, data_dir)
    return prices.capture_prices(
        staging.daily_values(data.raw_points), data.catalog, study
    )


def interval_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value hourly and quarter-hourly energy at each interval's effective price."""
    data = Dataset(spark, data_dir)
    return prices.compute_energy_value(
        staging.current_points(data.raw_points), data.catalog
    )


def negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive negative prices, with their length and min and mean price."""
    return prices.find_negative_episodes(
        staging.current_points(Dataset(spark, data_dir).raw_points)
    )


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially smoothed prices, which respond faster than the 30-row average."""
    return prices.smooth_prices(
        staging.current_points(Dataset(spark, data_dir).raw_points)
    )


def study_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved before/after study on all series in its region."""
    data = Dataset(spark, data_dir)
    return studies.compare_series(data.studies, staging.daily_values(data.raw_points))


def study_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the home vs. baseline price difference-in-differences for each saved study."""
    data = Dataset(spark, data_dir)
    return studies.price_effects(
        data.studies, staging.daily_price_pairs(data.raw_points)
    )


def study_event_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved study's price spread per four-week period to show when a change began."""
    data = Dataset(spark, data_dir)
    return studies.event_curves(
        data.studies, staging.daily_price_pairs(data.raw_points)
    )


def season_matched_delta(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Compare daily values with those 52 weeks earlier to control for season and weekday."""
    raw_df = Dataset(spark, data_dir).raw_points
    return studies.compare_matched_days(staging.window_values(raw_df, study), study)


def cutoff_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a placebo test by repeating the before/after comparison with each date as the cut-off."""
    return studies.placebo_cutoffs(
        staging.daily_values(Dataset(spark, data_dir).raw_points)
    )


def rolling_mean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-row mean of every series at every resolution."""
    points_df = staging.current_points(Dataset(spark, data_dir).raw_points)
    return sequences.with_rolling_mean(points_df, marts.TRAILING_ROWS)


def rolling_mean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing mean, min and max of each daily series over 30 calendar days."""
    return daily.calendar_rolling_stats(
        staging.daily_values(Dataset(spark, data_dir).raw_points)
    )


def gap_filled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each daily series to a continuous date range, interpolating gaps of up to a week."""
    return daily.interpolate_gaps(
        staging.daily_values(Dataset(spark, data_dir).raw_points)
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' monthly mean with the same month of the previous year."""
    return daily.year_over_year(
        staging.daily_values(Dataset(spark, data_dir).raw_points)
    )


def subdaily_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly and quarter-hourly points by market date."""
    data = Dataset(spark, data_dir)
    return intraday.aggregate_daily(
        staging.current_points(data.raw_points), data.catalog
    )


def resolution_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published daily values with their hourly or quarter-hourly aggregates."""
    data = Dataset(spark, data_dir)
    return intraday.reconcile_daily_values(
        staging.current_points(data.raw_points), data.catalog
    )


def intraday_profile(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Compute the mean hourly profile of each intraday series, before and after the cut-off."""
    return intraday.hourly_profiles(
        staging.current_points(Dataset(spark, data_dir).raw_points), study
    )


def ramp_rates(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Compute ramp rate statistics for each intraday series, before and after the cut-off."""
    return intraday.ramp_statistics(
        staging.current_points(Dataset(spark, data_dir).raw_points), study
    )


def duration_curve(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Compute exact load, generation and price duration curves, before and after the cut-off."""
    return shapes.duration_curves(Dataset(spark, data_dir).raw_points, study)


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Estimate quantiles per series id across all regions, before and after the cut-off."""
    points_df = staging.current_points(Dataset(spark, data_dir).raw_points)
    return shapes.approximate_quantiles(points_df, study)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample series for charting to each week's first, last, min and max points."""
    return shapes.downsample(
        staging.current_points(Dataset(spark, data_dir).raw_points)
    )


def carbon_intensity(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Estimate each region's CO2 emissions per day and per kWh, before and after the cut-off."""
    daily_df = staging.daily_values(_generation_rows(Dataset(spark, data_dir)))
    return system.carbon_intensity(daily_df, study)


def renewable_droughts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days on which renewables covered under 30% of consumption."""
    data = Dataset(spark, data_dir)
    market_days_df = staging.market_days(
        staging.daily_values(data.raw_points), data.catalog
    )
    return system.renewable_droughts(market_days_df)


def merit_order_curve(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Compute each region's mean price by residual load, before and after the cut-off."""
    data = Dataset(spark, data_dir)
    market_days_df = staging.market_days(
        staging.daily_values(data.raw_points), data.catalog
    )
    return system.merit_order(market_days_df, study)
