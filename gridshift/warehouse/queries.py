"""Warehouse jobs that run on a dataset and build their tables in a scratch warehouse."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridshift.domain import PHASE_OUT, Study
from gridshift.plans import marts, staging
from gridshift.sources import jsonl
from gridshift.sources.dataset import Dataset
from gridshift.sources.storage import new_scratch_path
from gridshift.warehouse import build, flows, layout, price_refresh
from gridshift.warehouse.layout import Warehouse


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view with the latest non-null value per id, region and timestamp."""
    clean_df = staging.clean_points(Dataset(spark, data_dir).raw_points)
    return Warehouse.scratch(spark).publish_tested(layout.CLEAN_POINTS, clean_df)


def daily_generation(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Build the home region's generation mart, labelling each point relative to the cut-off."""
    dataset = Dataset(spark, data_dir)
    generation_df = marts.daily_generation(
        staging.clean_points(dataset.raw_points), dataset.catalog, study
    )
    return Warehouse.scratch(spark).publish_tested(
        layout.DAILY_GENERATION, generation_df
    )


def daily_prices_base(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Build the base price mart of day-ahead prices with their country and period."""
    dataset = Dataset(spark, data_dir)
    prices_df = marts.daily_prices_base(
        staging.clean_points(dataset.raw_points), dataset.catalog, study
    )
    return Warehouse.scratch(spark).publish_tested(layout.DAILY_PRICES_BASE, prices_df)


def generation_mix(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Build the mart of daily output and share per source, a year before and after the cut-off."""
    dataset = Dataset(spark, data_dir)
    generation_df = marts.daily_generation(
        staging.clean_points(dataset.raw_points), dataset.catalog, study
    )
    mix_df = marts.generation_mix(generation_df, study)
    published_df = Warehouse.scratch(spark).publish_tested(
        layout.GENERATION_MIX, mix_df
    )
    return published_df.orderBy("comparison_window", "category", "energy_source")


def daily_prices(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Build the mart of both countries' daily prices, spread and trailing 30-row averages."""
    clean_df = staging.clean_points(Dataset(spark, data_dir).raw_points)
    prices_df = marts.daily_prices(marts.price_points(clean_df, study), study)
    return (
        Warehouse.scratch(spark)
        .publish_tested(layout.DAILY_PRICES, prices_df)
        .orderBy("date")
    )


def data_tests(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Run all 24 null and uniqueness tests and report failures without overwriting any table."""
    dataset = Dataset(spark, data_dir)
    return build.run_data_tests(
        build.trial_build(dataset.raw_points, dataset.catalog, study)
    )


def warehouse_build(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Build and test the lookup table, staging view and four marts, and return their row counts."""
    dataset = Dataset(spark, data_dir)
    relations = build.rebuild(
        Warehouse.scratch(spark), dataset.raw_points, dataset.catalog, study
    )
    return build.count_relation_rows(relations)


def range_by_source(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 1, 1),
    last: date = date(2023, 6, 30),
) -> DataFrame:
    """Write generation partitioned by date, then sum by source over only the partitions in range."""
    dataset = Dataset(spark, data_dir)
    clean_df = staging.clean_points(
        staging.filter_energy_rows(dataset.raw_points, dataset.catalog)
    )
    table = Warehouse.scratch(spark).table_of(layout.REGIONAL_GENERATION)
    table.replace(marts.regional_generation(clean_df, dataset.catalog, PHASE_OUT))
    dates = [
        first + timedelta(days=offset) for offset in range((last - first).days + 1)
    ]
    return marts.totals_by_source(table.read(dates), first, last)


def incremental_price_refresh(
    spark: SparkSession,
    data_dir: str,
    study: Study = PHASE_OUT,
    first_load_through: date = date(2026, 11, 30),
) -> DataFrame:
    """Build the price mart from the initial loads, then refresh it incrementally from the rest."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt_raw_points(Dataset(spark, data_dir))
    raw = warehouse.raw
    mart = warehouse.incremental_prices
    price_refresh.refresh_prices(mart, raw, study, through=first_load_through)
    price_refresh.refresh_prices(mart, raw, study)
    was_refreshed = col("refreshed_through") > first_load_through
    return (
        price_refresh.read_prices(mart)
        .withColumn("touched", was_refreshed)
        .drop("refreshed_through")
    )
