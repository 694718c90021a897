"""Revision audits that track how point values change between fetches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from gridshift.domain import (
    DAILY_SERIES_KEY,
    INSTANT_KEY,
    POINT_KEY,
    RESOLUTIONS,
    Study,
)
from gridshift.functions.clock import in_date_range
from gridshift.functions.labels import comparison_window
from gridshift.functions.numeric import MWH_PER_GWH, null_to_zero
from gridshift.operators.hot_keys import (
    SLICE,
    SLICE_ROWS,
    apply_with_skew_handling,
    with_window_columns,
)
from gridshift.operators.latest import latest_fetch_agg, drop_null_values
from gridshift.plans.staging import day_points, filter_energy_rows


def history(raw: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return one row per version of a point's value, with its validity interval (SCD Type 2)."""
    return apply_with_skew_handling(
        drop_null_values(raw), POINT_KEY, ["fetched_at"], _versions, slice_rows
    )


def _versions(sliced: DataFrame) -> DataFrame:
    fetches = sliced.groupBy(*POINT_KEY, SLICE, "fetched_at").agg(
        F.max("value").alias("value")
    )
    version_starts = (
        with_window_columns(fetches, POINT_KEY, ["fetched_at"], carried=["value"])
        .filter(~col("value").eqNullSafe(col("previous.value")))
        .withColumn("fetches_left", col("total") - col("position") + 1)
        .select(*fetches.columns, "fetches_left")
    )
    return with_window_columns(
        version_starts, POINT_KEY, ["fetched_at"], carried=["fetches_left"]
    ).select(
        *POINT_KEY,
        col("position").cast("int").alias("version"),
        "value",
        col("fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
        (col("fetches_left") - null_to_zero("next.fetches_left")).alias("fetches"),
    )


def as_of(raw: DataFrame, as_of_time: datetime) -> DataFrame:
    """Compare each current staged value with its value at ``as_of_time`` and label the change."""
    as_of_value = col("value_then")
    latest_value = col("value_now")
    change_type = (
        when(as_of_value.isNull(), "added")
        .when(as_of_value != latest_value, "revised")
        .otherwise("same")
    )
    return _as_of_and_latest_values(
        drop_null_values(raw), INSTANT_KEY, as_of_time
    ).withColumn("change", change_type)


def restated_mix(
    raw: DataFrame, catalog: DataFrame, study: Study, as_of_time: datetime
) -> DataFrame:
    """Compare each source's mean per comparison window at ``as_of_time`` with its current mean."""
    points = day_points(
        raw.filter(in_date_range(study.windows_start, study.windows_end))
    )
    return (
        _as_of_and_latest_values(
            filter_energy_rows(points, catalog), [*DAILY_SERIES_KEY, "date"], as_of_time
        )
        .groupBy("region", "filter_id", comparison_window(col("date"), study))
        .agg(
            count("value_then").alias("days_then"),
            count("value_now").alias("days_now"),
            (avg("value_then") / MWH_PER_GWH).alias("gwh_per_day_then"),
            (avg("value_now") / MWH_PER_GWH).alias("gwh_per_day_now"),
        )
        .withColumn("restated_by", col("gwh_per_day_now") - col("gwh_per_day_then"))
    )


def _as_of_and_latest_values(
    non_null_points: DataFrame, keys: Sequence[str], as_of_time: datetime
) -> DataFrame:
    return non_null_points.groupBy(*keys).agg(
        latest_fetch_agg(among=col("fetched_at") <= as_of_time)["value"].alias(
            "value_then"
        ),
        latest_fetch_agg()["value"].alias("value_now"),
    )


def load_classes(raw: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Count duplicate, null, new, confirmed and revised rows per ingestion date and series id."""
    # Sort null rows first so that they never fall between two non-null values of the same point.
    order_cols = ["has_value", "fetched_at", "value", "ingestion_date"]

    def with_previous_fetch(sliced: DataFrame) -> DataFrame:
        # Sorting makes duplicates adjacent, so pre-aggregation is only worth a shuffle for hot keys.
        columns = [*POINT_KEY, SLICE, *order_cols]
        is_hot_key = col(SLICE).isNotNull()
        hot_key_counts = (
            sliced.filter(is_hot_key).groupBy(columns).agg(count("*").alias("copies"))
        )
        regular_rows = sliced.filter(~is_hot_key).select(
            *columns, lit(1).alias("copies")
        )
        return with_window_columns(
            hot_key_counts.unionByName(regular_rows), POINT_KEY, order_cols
        )

    points = raw.withColumn("has_value", isnotnull("value"))
    value = col("value")
    previous_value = col("previous.value")
    is_first_occurrence = ~col("previous").eqNullSafe(struct(*order_cols))
    return (
        apply_with_skew_handling(
            points, POINT_KEY, order_cols, with_previous_fetch, slice_rows
        )
        .groupBy("ingestion_date", "filter_id")
        .agg(
            F.sum("copies").alias("raw_rows"),
            (F.sum("copies") - count_if(is_first_occurrence)).alias("repeat_rows"),
            count_if(is_first_occurrence & value.isNull()).alias("null_rows"),
            count_if(
                is_first_occurrence & value.isNotNull() & previous_value.isNull()
            ).alias("new_rows"),
            count_if(is_first_occurrence & (value == previous_value)).alias(
                "confirmed_rows"
            ),
            count_if(value != previous_value).alias("revised_rows"),
        )
    )


def find_resolution_collisions(raw: DataFrame) -> DataFrame:
    """Find timestamps where values from multiple resolutions collide in the staging view."""
    resolutions = sorted(RESOLUTIONS)
    latest_aggs = (
        latest_fetch_agg(among=col("resolution") == name).alias(name)
        for name in resolutions
    )
    present_resolutions = concat_ws(
        ",", *(when(isnotnull(name), name) for name in resolutions)
    )
    latest_fetch = greatest(*resolutions)
    latest_resolution = coalesce(
        *(when(col(name) == latest_fetch, name) for name in resolutions)
    )
    return (
        drop_null_values(raw)
        .groupBy(*INSTANT_KEY)
        .agg(*latest_aggs)
        .filter(present_resolutions.contains(","))
        .select(
            *INSTANT_KEY,
            present_resolutions.alias("resolutions"),
            latest_resolution.alias("kept_resolution"),
            latest_fetch["value"].alias("kept_value"),
            col("day.value").alias("day_value"),
            (isnotnull("day") & (latest_resolution != "day")).alias("day_value_lost"),
        )
    )
