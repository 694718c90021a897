"""Coverage audits for the raw table: series inventory, gaps and ingestion latency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    median,
    timestamp_millis,
    unix_date,
    unix_micros,
    upper,
    when,
)

from gridshift.domain import POINT_KEY, RESOLUTIONS, SERIES_KEY
from gridshift.functions.clock import (
    HOUR_MS,
    local_date,
    local_midnight_ms,
    local_month,
    interval_ms,
    utc_date,
)
from gridshift.operators.gaps import absent_runs
from gridshift.operators.latest import drop_null_values
from gridshift.plans.staging import with_catalog


def build_inventory(raw_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """List each series with its catalog name (null if uncatalogued), row counts and date range."""
    points_df = raw_df.groupBy(*POINT_KEY).agg(
        count("*").alias("rows"),
        count("value").alias("valued_rows"),
        F.max("fetched_at").alias("fetched_at"),
    )
    observed_ms = when(col("valued_rows") > 0, col("timestamp_ms"))
    measures = {
        "raw_rows": F.sum("rows"),
        "null_rows": F.sum(col("rows") - col("valued_rows")),
        "points": count("*"),
        "valued_points": count(observed_ms),
        "first_date": local_date(F.min(observed_ms)),
        "last_date": local_date(F.max(observed_ms)),
        "last_fetched_at": F.max("fetched_at"),
    }
    series_df = points_df.groupBy(*SERIES_KEY).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return with_catalog(series_df, catalog_df).select(
        *SERIES_KEY, col("energy_source").alias("series_name"), "category", *measures
    )


def find_gaps(raw_df: DataFrame) -> DataFrame:
    """Find runs of missing values within each series.

    A slot is a market date for 'day' and a UTC hour or quarter hour otherwise, so DST transitions
    do not create gaps. ``gap_end_ms`` is the start of the next slot with a value.
    """
    is_daily = col("resolution") == "day"
    intraday_slot = floor(col("timestamp_ms") / interval_ms())
    slots_df = (
        drop_null_values(raw_df)
        .filter(col("resolution").isin(*RESOLUTIONS))
        .withColumn(
            "slot", when(is_daily, unix_date(local_date())).otherwise(intraday_slot)
        )
    )

    def slot_start_ms(slot: Column) -> Column:
        midnight = local_midnight_ms(date_from_unix_date(slot.cast("int")))
        return when(is_daily, midnight).otherwise(slot * interval_ms())

    first_absent = col("first_absent")
    next_present = col("next_present")
    return absent_runs(slots_df, SERIES_KEY).select(
        *SERIES_KEY,
        slot_start_ms(first_absent).alias("gap_start_ms"),
        slot_start_ms(next_present).alias("gap_end_ms"),
        (next_present - first_absent).alias("missing_slots"),
    )


def build_refetch_requests(gaps_df: DataFrame) -> DataFrame:
    """Build UTC date ranges to refetch from the output of ``find_gaps``, merging adjacent days.

    Gaps are pre-aggregated by day, so each window partition holds at most one row per day.
    """
    # Local midnight falls late on the previous UTC day, in both standard time and DST.
    last_slot_ms = col("gap_end_ms") - interval_ms()
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    is_contiguous = datediff("day", lag("end_date").over(date_window)) <= 1
    return (
        gaps_df.groupBy(
            *SERIES_KEY, utc_date(timestamp_millis("gap_start_ms")).alias("day")
        )
        .agg(
            utc_date(timestamp_millis(F.max(last_slot_ms))).alias("end_date"),
            count("*").alias("gaps"),
            F.sum("missing_slots").alias("missing_slots"),
        )
        .withColumn("opening_day", when(is_contiguous, None).otherwise(col("day")))
        .withColumn("start_date", F.max("opening_day").over(date_window))
        .groupBy(*SERIES_KEY, "start_date")
        .agg(
            F.max("end_date").alias("end_date"),
            F.sum("gaps").alias("gaps"),
            F.sum("missing_slots").alias("missing_slots"),
        )
    )


def find_invalid_keys(raw_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count rows whose invalid keys break joins or deduplication, per series and ``problem``.

    The marts omit unknown ids and lowercase regions, and double-count misaligned timestamps.
    """
    timestamp_ms = col("timestamp_ms")
    is_aligned = when(
        col("resolution") == "day", timestamp_ms == local_midnight_ms(local_date())
    )
    checks = {
        "uncatalogued_id": col("category").isNull(),
        "region_not_upper_case": col("region") != upper("region"),
        "off_grid_timestamp": ~is_aligned.otherwise(timestamp_ms % interval_ms() == 0),
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        with_catalog(raw_df, catalog_df)
        .filter(greatest(*checks.values()))
        .withColumn("problem", explode(violations))
        .groupBy(*SERIES_KEY, "problem")
        .agg(
            count("*").alias("raw_rows"),
            F.min(timestamp_ms).alias("first_ms"),
            F.max(timestamp_ms).alias("last_ms"),
        )
    )


def arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Summarise hours from event time to first non-null fetch, per region, resolution and month.

    The exact median uses one delay per point, regardless of refetches. Each group therefore holds
    at most 2,980 rows per series id, the maximum number of quarter hours in a month.
    """
    first_arrival_us = F.min(when(col("value").isNotNull(), unix_micros("fetched_at")))
    delay_hours = (first_arrival_us - col("timestamp_ms") * 1000) / (HOUR_MS * 1000)
    return (
        raw_df.groupBy(*POINT_KEY)
        .agg(delay_hours.alias("delay"))
        .groupBy("region", "resolution", local_month().alias("month"))
        .agg(
            count("*").alias("points"),
            count_if(col("delay").isNull()).alias("never_valued"),
            median("delay").alias("median_delay_hours"),
            F.max("delay").alias("max_delay_hours"),
        )
    )
