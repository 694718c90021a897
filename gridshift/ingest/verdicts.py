"""Compute the fetch status of each series in each run and log any problems."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    format_string,
    sort_array,
    when,
)

from gridshift.ingest.archive import (
    Archive,
    asked_series,
    open_requests,
    planned_buckets,
)
from gridshift.sources import payloads
from gridshift.sources.storage import materialize

log = logging.getLogger(__name__)

RUN_SERIES_KEY = ["run_id", "filter_id"]

_MAX_LOGGED_EXAMPLES = 10


def compute_fetch_status(
    archive: Archive, catalog: DataFrame, points: DataFrame
) -> DataFrame:
    """Materialize one status row per run and requested series, given the fetched ``points``.

    ``status`` is the first match among 'failed' (a request has no final response), 'not_found'
    (no valid index), 'empty' (no records), 'incomplete' (a required bucket is missing) and 'ok'.
    ``run_failed`` is true for every row of a run that has a failed series.
    """

    def count_per_series(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(RUN_SERIES_KEY).agg(count("*").alias(name))

    count_sources = {
        "records": points,
        "open_requests": open_requests(archive, catalog),
        "missing_buckets": _find_missing_buckets(archive),
        "good_indexes": archive.indexes.filter(payloads.is_good()),
    }
    series = asked_series(archive, catalog).select(
        *RUN_SERIES_KEY, "region", "start_date", "end_date"
    )
    for name, df in count_sources.items():
        series = series.join(count_per_series(df, name), RUN_SERIES_KEY, "left").fillna(
            {name: 0}
        )
    status = (
        when(col("open_requests") > 0, "failed")
        .when(col("good_indexes") == 0, "not_found")
        .when(col("records") == 0, "empty")
        .when(col("missing_buckets") > 0, "incomplete")
        .otherwise("ok")
    )
    run_failed = F.max("open_requests").over(Window.partitionBy("run_id")) > 0
    status_df = series.withColumns({"status": status, "run_failed": run_failed})
    return materialize(status_df.drop("good_indexes"), "fetch-verdicts")


def log_fetch_status(status_df: DataFrame) -> None:
    """Log warnings for not-found, empty or incomplete series, and errors for failed runs."""
    warnings_df = status_df.filter(~col("status").isin("ok", "failed"))
    message = format_string(
        "run %d: series %d/%s is %s", *RUN_SERIES_KEY, "region", "status"
    )
    log_warnings(
        warnings_df.select(message), "series are not found, empty or incomplete"
    )

    failed = status_df.filter(col("status") == "failed").groupBy(
        "run_id", "start_date", "end_date"
    )
    failed_runs = failed.agg(
        F.sum("open_requests"), sort_array(collect_list("filter_id"))
    )
    for run in failed_runs.toLocalIterator():
        log.error(
            "run %d for %s to %s failed: %d requests of the ids %s are unanswered", *run
        )


def log_warnings(messages: DataFrame, summary: str) -> None:
    """Log the first few messages of a single-column DataFrame, plus the total if truncated."""
    examples = messages.orderBy(messages[0]).take(_MAX_LOGGED_EXAMPLES + 1)
    for (message,) in examples[:_MAX_LOGGED_EXAMPLES]:
        log.warning(message)
    if len(examples) > _MAX_LOGGED_EXAMPLES:
        log.warning("in all, %d %s", messages.count(), summary)


def _find_missing_buckets(archive: Archive) -> DataFrame:
    """Return planned buckets that the source reported as not found and no retry delivered."""
    keys = [*RUN_SERIES_KEY, "bucket_ms"]
    not_found = archive.buckets.filter(payloads.is_not_found()).select(keys).distinct()
    # Materialize so Spark knows this side of the join is small and avoids shuffling every payload.
    not_found = materialize(not_found, "denied-buckets")
    attempts = archive.buckets.join(not_found, keys, "left_semi").groupBy(keys)
    missing = attempts.agg(bool_or(payloads.is_good()).alias("delivered")).filter(
        "NOT delivered"
    )
    return missing.join(planned_buckets(archive), keys, "left_semi")
