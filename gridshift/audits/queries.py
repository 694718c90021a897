"""Entry points that run each audit query against a dataset."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gridshift.audits import coverage, landing, revisions, sketches, values
from gridshift.domain import PHASE_OUT, Study
from gridshift.plans import staging
from gridshift.sources.dataset import Dataset
from gridshift.warehouse.layout import Warehouse


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file's partition values, line counts and lines that mismatch its path."""
    return landing.build_manifest(Dataset(spark, data_dir).uploads)


def missing_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose daily file is absent or empty, which a load would silently skip."""
    dataset = Dataset(spark, data_dir)
    return landing.find_missing_daily_files(dataset.uploads, dataset.catalog)


def landing_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2027, 1, 6, tzinfo=UTC),
) -> DataFrame:
    """Report each landing file's load status and whether it is past its retention period."""
    dataset = Dataset(spark, data_dir)
    return landing.reconcile_uploads(dataset.uploads, dataset.raw_points, as_of)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each point's value with its validity interval."""
    return revisions.history(Dataset(spark, data_dir).raw_points)


def points_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the staging view with later revisions and additions."""
    return revisions.as_of(Dataset(spark, data_dir).raw_points, as_of)


def mix_restatement(
    spark: SparkSession,
    data_dir: str,
    study: Study = PHASE_OUT,
    as_of: datetime = datetime(2024, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Measure how revisions and late data have changed the before/after means since a report."""
    dataset = Dataset(spark, data_dir)
    return revisions.restated_mix(dataset.raw_points, dataset.catalog, study, as_of)


def duplicate_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, revised, confirmed, null and duplicate rows per ingestion date and series id."""
    return revisions.load_classes(Dataset(spark, data_dir).raw_points)


def resolution_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps where one resolution overwrites another in the staging view."""
    return revisions.find_resolution_collisions(Dataset(spark, data_dir).raw_points)


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every series in the raw table with its catalog name, size and date range."""
    dataset = Dataset(spark, data_dir)
    return coverage.build_inventory(dataset.raw_points, dataset.catalog)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps within each time series."""
    return coverage.find_gaps(Dataset(spark, data_dir).raw_points)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fetch requests, as UTC date ranges, needed to backfill every gap."""
    return coverage.build_refetch_requests(
        coverage.find_gaps(Dataset(spark, data_dir).raw_points)
    )


def misfiled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with an unknown id, a misspelled region or misaligned timestamps."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_invalid_keys(dataset.raw_points, dataset.catalog)


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay until points get a non-null value, per region, resolution and month."""
    return coverage.arrival_delays(Dataset(spark, data_dir).raw_points)


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily outliers relative to the surrounding days, such as unit errors and spikes."""
    return values.find_outliers(
        staging.daily_values(Dataset(spark, data_dir).raw_points)
    )


def stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of identical values in a series, which can indicate a stale feed."""
    return values.find_flatlines(
        staging.current_points(Dataset(spark, data_dir).raw_points)
    )


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct points per series id from stored HLL sketches."""
    sketch_table = Warehouse.scratch(spark).table("point_sketches")
    sketch_table.replace(
        sketches.build_monthly_sketches(Dataset(spark, data_dir).raw_points)
    )
    return sketches.estimate_distinct_points(sketch_table.read())
