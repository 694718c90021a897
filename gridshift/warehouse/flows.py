"""End-to-end pipelines for the one-time backfill and the scheduled daily refresh."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from gridshift.domain import Study
from gridshift.ingest import fetch, load
from gridshift.ingest.archive import Archive
from gridshift.plans import marts, staging
from gridshift.sources import jsonl
from gridshift.warehouse import build, layout
from gridshift.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


class RefreshFailed(RuntimeError):
    """Raised when a stage of the daily refresh fails. Downstream stages are skipped."""


def backfill(
    warehouse: Warehouse, archive: Archive, catalog_df: DataFrame, study: Study
) -> DataFrame:
    """Ingest the archived runs, build the regional generation and mix marts, and return the mix."""
    _load(warehouse, _land_runs(warehouse, archive, catalog_df))
    raw_df = staging.filter_energy_rows(warehouse.raw.read(), catalog_df)
    clean_df = staging.clean_points(raw_df.filter(raw_df["resolution"] == "day"))
    generation_df = marts.regional_generation(clean_df, catalog_df, study)
    published_df = warehouse.publish_tested(layout.REGIONAL_GENERATION, generation_df)
    return warehouse.publish_tested(
        layout.REGIONAL_MIX, marts.window_averages(published_df, study)
    )


def refresh(
    warehouse: Warehouse, archive: Archive, catalog_df: DataFrame, study: Study
) -> build.RelationFrames:
    """Ingest the archived runs, usually for a single day, then rebuild and test the marts.

    Failed runs and empty series are logged, and any data received is still loaded. Safe to
    retry after a failure: rows loaded twice are deduplicated in staging.
    """
    first_day, last_day = archive.days()
    days = (
        str(first_day or "no run")
        if first_day == last_day
        else f"{first_day} to {last_day}"
    )
    with _stage("fetch", days):
        landing_path = _land_runs(warehouse, archive, catalog_df)
    with _stage("load", days):
        _load(warehouse, landing_path)
    with _stage("transform", days):
        return build.rebuild(warehouse, warehouse.raw.read(), catalog_df, study)


def _land_runs(warehouse: Warehouse, archive: Archive, catalog_df: DataFrame) -> str:
    """Write runs to a unique landing folder, so each flow lists and loads only its own files."""
    landing_path = f"{warehouse.root}/landing/{uuid.uuid4().hex}"
    fetch.land(archive.narrowed(), landing_path, catalog_df)
    return landing_path


def _load(warehouse: Warehouse, landing_path: str) -> None:
    lines_df = jsonl.read_folder_lines(warehouse.spark, landing_path)
    load.load_lines(lines_df, warehouse.raw, warehouse.quarantine)


@contextmanager
def _stage(name: str, days: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        message = f"the refresh for {days} failed in its {name} stage"
        log.error(message)
        raise RefreshFailed(message) from error
