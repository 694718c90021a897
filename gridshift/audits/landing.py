"""Landing area audits: file manifest, missing daily files and load reconciliation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    when,
)

from gridshift.domain import SERIES_KEY
from gridshift.functions.parsing import iso_date, parse_long
from gridshift.ingest.load import mark_loaded
from gridshift.sources import jsonl
from gridshift.sources.dataset import RAW_COLUMNS
from gridshift.sources.storage import materialize

# Landing files are deleted after this period, leaving the raw table as the only copy.
RETENTION = timedelta(days=365)


def build_manifest(uploads: DataFrame) -> DataFrame:
    """Summarize each upload's partition values, line counts and lines that mismatch its path."""
    partition_cols = {
        "path_filter_id": parse_long(jsonl.extract_partition_value("filter")),
        "path_region": jsonl.extract_partition_value("region"),
        "path_resolution": jsonl.extract_partition_value("resolution"),
        "path_date": iso_date(jsonl.extract_partition_value("dt")),
    }
    is_valid = col("reason").isNull()
    valid_timestamp_ms = when(is_valid, col("timestamp_ms"))
    series_stats = (
        jsonl.parse_lines(jsonl.split_upload_lines(uploads))
        .groupBy("file_id", *SERIES_KEY)
        .agg(
            count("*").alias("lines"),
            count_if(is_valid).alias("valid_lines"),
            F.min(valid_timestamp_ms).alias("first_ms"),
            F.max(valid_timestamp_ms).alias("last_ms"),
        )
    )
    matches_path = least(
        *(col(key).eqNullSafe(col(f"path_{key}")) for key in SERIES_KEY)
    )
    mismatched_lines = when(matches_path, 0).otherwise(col("valid_lines"))
    return (
        uploads.withColumns(partition_cols)
        .join(series_stats, "file_id", "left")
        .fillna(0, ["lines", "valid_lines"])
        .groupBy("file_id", *partition_cols)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("valid_lines").alias("valid_lines"),
            F.sum(mismatched_lines).alias("mismatched_lines"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
    )


def find_missing_daily_files(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find series whose daily file is absent or empty on dates when their region has daily files.

    A catalog id is expected in every region that has ever had a daily file for it. The collected
    id sets are bounded by the size of the catalog.
    """
    is_valid_path = col("file_path").rlike(
        r"\Araw/filter=[^/]+/region=[^/]+(/[^/]+){3}\z"
    )
    daily_files = uploads.filter(
        is_valid_path & jsonl.daily_file_date().isNotNull()
    ).select(
        jsonl.extract_partition_value("filter").alias("folder"),
        jsonl.extract_partition_value("region").alias("region"),
        jsonl.daily_file_date().alias("run_date"),
        jsonl.has_text("content").alias("has_lines"),
    )
    catalog_ids = catalog.select(
        "filter_id", col("filter_id").cast("string").alias("folder")
    )
    ids_by_day = (
        daily_files.join(catalog_ids, "folder", "left")
        .groupBy("region", "run_date")
        .agg(
            collect_set("filter_id").alias("uploaded"),
            collect_set(when(col("has_lines"), col("filter_id"))).alias("filled"),
        )
    )
    expected_ids = (
        daily_files.join(catalog_ids, "folder")
        .groupBy("region")
        .agg(collect_set("filter_id").alias("expected"))
    )
    reason = when(array_contains("uploaded", col("filter_id")), "empty").otherwise(
        "absent"
    )
    return (
        ids_by_day.join(expected_ids, "region")
        .withColumn("filter_id", explode(array_except("expected", "filled")))
        .select("region", "run_date", "filter_id", reason.alias("reason"))
    )


def reconcile_uploads(uploads: DataFrame, raw: DataFrame, now: datetime) -> DataFrame:
    """Reconcile each upload's valid lines against the raw table and flag expired uploads."""
    parsed = jsonl.parse_lines(jsonl.split_upload_lines(uploads))
    valid_records = (
        parsed.filter(col("reason").isNull()).groupBy("file_id", *RAW_COLUMNS).count()
    )
    line_counts = (
        mark_loaded(materialize(valid_records, "valid-lines"), raw)
        .groupBy("file_id")
        .agg(
            F.sum("count").alias("valid_lines"),
            F.sum(when(col("loaded"), col("count"))).alias("loaded_lines"),
        )
    )
    valid_lines = col("valid_lines")
    loaded_lines = col("loaded_lines")
    status = (
        when(valid_lines == 0, "empty")
        .when(loaded_lines == valid_lines, "loaded")
        .when(loaded_lines == 0, "pending")
        .otherwise("partial")
        .alias("status")
    )
    is_expired = (col("landed_at") <= now - RETENTION).alias("expired")
    return (
        uploads.join(line_counts, "file_id", "left")
        .fillna(0, ["valid_lines", "loaded_lines"])
        .select("file_id", valid_lines, loaded_lines, status, is_expired)
    )
