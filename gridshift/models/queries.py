"""Query entry points that run each model on a dataset."""

from pyspark.sql import DataFrame, SparkSession
from gridshift.domain import PHASE_OUT, Study
from gridshift.models import (
    anomalies,
    forecasts,
    negative_prices,
    price_effects,
    regimes,
    series,
)
from gridshift.plans import staging
from gridshift.sources.dataset import Dataset


def _load_market_days(data: Dataset) -> DataFrame:
    return staging.market_days(staging.daily_values(data.raw_points), data.catalog)


def mix_change_uncertainty(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Estimate the uncertainty of each series' change by resampling, to tell shifts from noise."""
    raw = Dataset(spark, data_dir).raw_points
    return series.estimate_change_uncertainty(staging.window_values(raw, study))


def clipped_baseline(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Compute means before and after the cut-off, with outliers clipped."""
    return series.compute_clipped_means(
        staging.window_values(Dataset(spark, data_dir).raw_points, study)
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points and segment each daily series at its persistent level shifts."""
    return series.detect_level_segments(
        staging.daily_values(Dataset(spark, data_dir).raw_points)
    )


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove weekly and annual seasonality from each daily series."""
    return series.remove_seasonality(
        staging.daily_values(Dataset(spark, data_dir).raw_points)
    )


def price_driver_model(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Estimate each region's price change, controlling for demand and renewables."""
    return price_effects.fit_price_regression(
        _load_market_days(Dataset(spark, data_dir)), study
    )


def counterfactual_price(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Predict what the home price would have been had it continued to track the baseline."""
    price_pairs = staging.daily_price_pairs(Dataset(spark, data_dir).raw_points)
    return price_effects.predict_counterfactual_price(price_pairs, study)


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week consumption forecast per region alongside the holdout actuals."""
    return forecasts.forecast_load(
        staging.daily_values(Dataset(spark, data_dir).raw_points)
    )


def price_forecast_backtest(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Backtest each region's next-day price forecast over the post-cut-off period."""
    daily = staging.daily_values(Dataset(spark, data_dir).raw_points)
    return forecasts.backtest_price_forecast(daily, study)


def negative_price_classifier(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Train on pre-cut-off days and predict the probability of a negative price on later days."""
    return negative_prices.score_days(
        _load_market_days(Dataset(spark, data_dir)), study
    )


def mix_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the days of all regions into four generation-mix regimes."""
    data = Dataset(spark, data_dir)
    daily = staging.daily_values(
        staging.filter_generation_rows(data.raw_points, data.catalog)
    )
    return regimes.assign_regimes(regimes.compute_daily_mixes(daily, data.catalog))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each region's days for anomalous combinations of generation, load and price."""
    return anomalies.score_days(_load_market_days(Dataset(spark, data_dir)))


def provisional_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score provisional daily values against the region's other series to find misdated records."""
    data = Dataset(spark, data_dir)
    daily = staging.daily_values(data.read("provisional_points"))
    return anomalies.score_daily_values(daily, data.catalog)
