"""Run each streaming job over a dataset's available input, using a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from gridshift.domain import PHASE_OUT, Study
from gridshift.sources import jsonl
from gridshift.sources.dataset import Dataset
from gridshift.streaming import ingest, marts, monitors
from gridshift.warehouse.layout import Warehouse


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each incoming JSON Lines file into the raw table exactly once."""
    job = ingest.LandingIngest(Warehouse.scratch(spark))
    return job.catch_up(
        jsonl.split_upload_lines(Dataset(spark, data_dir).stream("landing_files"))
    )


def stream_payload_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming bucket payloads and deduplicate their point values."""
    job = ingest.PayloadPoints(Warehouse.scratch(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("bucket_responses"))


def stream_latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming raw rows into a table of the latest value per point."""
    job = marts.LatestPoints(Warehouse.scratch(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("raw_points"))


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily statistics per series, with revised values replacing earlier ones."""
    job = marts.DailyRollup(Warehouse.scratch(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("raw_points"))


def stream_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming DE and FR prices and update their spread when either is revised."""
    job = marts.PriceSpread(Warehouse.scratch(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("raw_points"))


def stream_generation_mix(
    spark: SparkSession, data_dir: str, study: Study = PHASE_OUT
) -> DataFrame:
    """Update each region's before/after generation mix as points and revisions arrive."""
    dataset = Dataset(spark, data_dir)
    job = marts.GenerationMix(Warehouse.scratch(spark), dataset.catalog, study)
    return job.catch_up(dataset.stream("raw_points"))


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report points whose value changes between fetches as new data arrives."""
    job = monitors.RevisionAlerts(Warehouse.scratch(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("raw_points"))


def stream_series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect series that lag behind others in the same region."""
    job = monitors.SeriesFreshness(Warehouse.scratch(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("raw_points"))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming rows per region and fetch hour to detect low-volume or empty loads."""
    job = monitors.LoadMonitor(Warehouse.scratch(spark))
    return job.catch_up(Dataset(spark, data_dir).stream("raw_points"))
