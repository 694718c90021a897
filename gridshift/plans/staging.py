"""Cleaned views of the raw table, at the three grains that the analyses need.

All views deduplicate the same way: drop null values, keep the latest fetch, and break ties by
the greatest value. Filters on a view's key columns are pushed down to the raw table scan.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    month,
    struct,
    timestamp_millis,
    when,
    year,
)

from gridshift.domain import (
    BASELINE_PRICE_ID,
    CONSUMPTION_ID,
    DAILY_SERIES_KEY,
    HOME_PRICE_ID,
    INSTANT_KEY,
    POINT_KEY,
    Study,
)
from gridshift.functions.clock import local_date, in_date_range
from gridshift.functions.labels import comparison_window, is_energy, is_generation
from gridshift.operators.latest import (
    first_per_key,
    keep_latest,
    latest_first_order,
    latest_fetch_agg,
    drop_null_values,
)
from gridshift.operators.small_groups import small_groups


def clean_points(raw_df: DataFrame) -> DataFrame:
    """Build the staging view: one value per id, region and timestamp, with its market date.

    Resolution is not part of the key, so a daily total and its midnight hour count as duplicates.
    Remaining ties are broken by resolution (alphabetically), then by latest ingestion date.
    For price series, ``mwh`` holds EUR/MWh.
    """
    order = [*latest_first_order(), asc("resolution"), desc("ingestion_date")]
    deduplicated_df = first_per_key(drop_null_values(raw_df), INSTANT_KEY, order)
    return deduplicated_df.withColumn("date", local_date()).select(
        "filter_id",
        "region",
        "resolution",
        "timestamp_ms",
        timestamp_millis("timestamp_ms").alias("ts_utc"),
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        # Nulls are already dropped; coalesce only marks the column non-nullable. The optimizer can
        # then eliminate null checks on it and push those on the keys below the deduplication.
        coalesce("value", lit(math.nan)).alias("mwh"),
        "ingestion_date",
        "fetched_at",
    )


def current_points(raw_df: DataFrame) -> DataFrame:
    """Return the latest ``value`` per series and timestamp, keeping resolutions separate."""
    return keep_latest(raw_df, POINT_KEY).drop("fetched_at")


def day_points(raw_df: DataFrame) -> DataFrame:
    """Return the raw 'day' rows with a non-null value, adding their market ``date``."""
    return (
        drop_null_values(raw_df)
        .filter(col("resolution") == "day")
        .withColumn("date", local_date())
    )


def daily_values(raw_df: DataFrame) -> DataFrame:
    """Deduplicate the 'day' series to one ``value`` per filter_id, region and market ``date``.

    The result has at most 366 rows per series and year, regardless of refetches. This bound lets
    the analyses process a whole daily series in a single window partition or group.
    """
    return keep_latest(day_points(raw_df), [*DAILY_SERIES_KEY, "date"]).drop(
        "fetched_at"
    )


def window_values(raw_df: DataFrame, study: Study) -> DataFrame:
    """Return the daily values in the study's two windows, labelled with ``comparison_window``."""
    daily_df = daily_values(
        raw_df.filter(in_date_range(study.windows_start, study.windows_end))
    )
    return daily_df.select("*", comparison_window(col("date"), study))


def daily_columns(raw_df: DataFrame, column_ids: Mapping[str, int]) -> DataFrame:
    """Pivot the daily values of the given ids into one row per region and date with any data.

    ``column_ids`` maps output column names to ids. A single aggregation deduplicates and pivots.
    """
    filter_id = col("filter_id")
    agg_exprs = [
        latest_fetch_agg(filter_id == id_)["value"].alias(name)
        for name, id_ in column_ids.items()
    ]
    points = day_points(raw_df).filter(filter_id.isin(*column_ids.values()))
    return points.groupBy("region", "date").agg(*agg_exprs)


def daily_price_sides(raw_df: DataFrame) -> DataFrame:
    """Return ``de_price`` and ``fr_price`` per region and date; a missing price is null."""
    return daily_columns(
        raw_df, {"de_price": HOME_PRICE_ID, "fr_price": BASELINE_PRICE_ID}
    )


def daily_price_pairs(raw_df: DataFrame) -> DataFrame:
    """Return the regions and dates that have both prices, with their ``spread`` (DE minus FR)."""
    pairs = daily_price_sides(raw_df).withColumn(
        "spread", col("de_price") - col("fr_price")
    )
    return pairs.filter(col("spread").isNotNull())


def filter_generation_rows(raw_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter to generation ids. Apply before a staging view, as Spark can't push this join down."""
    return raw_df.join(catalog.filter(is_generation()), "filter_id", "left_semi")


def filter_energy_rows(raw_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter to catalogued non-price ids. See ``filter_generation_rows`` for when to apply it."""
    return raw_df.join(catalog.filter(is_energy()), "filter_id", "left_semi")


def with_catalog(
    df: DataFrame, catalog: DataFrame, only: Column | None = None
) -> DataFrame:
    """Add ``energy_source``, ``energy_source_de`` and ``category`` from the series catalog.

    If ``only`` is given, keep just the ids whose catalog row matches that condition. Otherwise
    keep all rows, with nulls for uncatalogued ids. There is no broadcast hint: Spark broadcasts
    the catalog based on its size on disk, and falls back to a shuffle above the threshold.
    """
    lookup = catalog.select(
        "filter_id",
        col("filter_name_en").alias("energy_source"),
        col("filter_name_de").alias("energy_source_de"),
        "category",
    )
    if only is None:
        return df.join(lookup, "filter_id", "left")
    return df.join(lookup.filter(only), "filter_id")


def market_days(daily_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate daily values to home ``price``, ``consumption`` and generation per region and date.

    Metrics that a region did not report on a date are null. Generation is summed overall and by
    kind, over the series that reported. ``reported`` counts those series, and ``expected`` counts
    the active ones. A series is active from its first value through its last.
    """
    day, category = col("date"), col("category")
    kind_filters = {"generation": is_generation()}
    kind_filters |= {
        kind: category == f"generation_{kind}"
        for kind in ("renewable", "fossil", "nuclear")
    }

    def get_series_value(filter_id: int) -> Column:
        return F.max(when(col("filter_id") == filter_id, col("value")))

    def count_by_kind(condition: Column) -> Column:
        return struct(
            *(
                count_if(condition & is_kind).alias(kind)
                for kind, is_kind in kind_filters.items()
            )
        )

    def count_active_series(kind: str) -> Column:
        opened = col("opened")[kind]
        closed = col("closed")[kind]
        return (
            F.sum(opened - closed).over(Window.partitionBy("region").orderBy(day))
            + closed
        )

    series_window = Window.partitionBy(*DAILY_SERIES_KEY)
    date_bounds = {
        "first_date": F.min(day).over(series_window),
        "last_date": F.max(day).over(series_window),
    }
    return (
        small_groups(
            with_catalog(daily_df.withColumns(date_bounds), catalog), "region", "date"
        )
        .agg(
            get_series_value(HOME_PRICE_ID).alias("price"),
            get_series_value(CONSUMPTION_ID).alias("consumption"),
            *(
                F.sum(when(is_kind, col("value"))).alias(kind)
                for kind, is_kind in kind_filters.items()
            ),
            count_by_kind(lit(True)).alias("reported"),
            count_by_kind(day == col("first_date")).alias("opened"),
            count_by_kind(day == col("last_date")).alias("closed"),
        )
        .withColumn(
            "expected",
            struct(*(count_active_series(kind).alias(kind) for kind in kind_filters)),
        )
        .drop("opened", "closed")
    )


def nullify_partial_totals(market_df: DataFrame) -> DataFrame:
    """Set totals that are missing an active series to null, so gaps are not treated as zero."""
    kinds = market_df.schema["expected"].dataType.names
    is_complete = {
        kind: col("reported")[kind] == col("expected")[kind] for kind in kinds
    }
    return market_df.withColumns(
        {kind: when(is_complete[kind], col(kind)) for kind in kinds}
    )


def filter_priced_days(market_df: DataFrame) -> DataFrame:
    """Filter to market days with non-null price, consumption and renewable output."""
    return market_df.dropna(subset=["price", "consumption", "renewable"])
