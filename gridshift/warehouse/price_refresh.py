"""Incrementally refresh the daily price averages from new loads."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, max_by, struct, when

from gridshift.domain import PRICE_IDS, Study
from gridshift.functions.clock import local_date, in_date_range
from gridshift.functions.numeric import round_half_away
from gridshift.operators.latest import drop_null_values
from gridshift.plans import marts, staging
from gridshift.sources.table import Table

_SIDES = ("de", "fr")


def refresh_prices(
    mart: Table,
    raw: Table,
    study: Study,
    through: date | None = None,
    full: bool = False,
) -> None:
    """Apply unprocessed raw rows to the mart, optionally only those ingested up to ``through``.

    The mart tracks two watermarks: the last ingestion date applied and the last raw table version
    seen. A row is new if it exceeds either, so late-arriving files and repeat loads for the same
    day are also picked up. Setting ``full`` or changing the study's date range triggers a full
    refresh. Means are stored unrounded because the trailing averages are recomputed from them.
    """
    mart, raw = mart.pinned(), raw.pinned()
    ingestion_date = col("ingestion_date")
    study_range = f"{study.start}/{study.end}"
    watermark = (
        None
        if full or mart.mark("dates") != study_range
        else mart.mark("last_ingestion_date")
    )
    watermark = watermark and date.fromisoformat(watermark)
    is_eligible = (
        ingestion_date <= max(through, watermark or through) if through else lit(True)
    )
    source_df = new_df = drop_null_values(raw.read().filter(is_eligible))
    if watermark:
        appended_df = drop_null_values(raw.read(after=mart.mark("raw_writes", 0)))
        new_df = source_df.filter(ingestion_date > watermark).union(
            appended_df.filter(ingestion_date <= watermark)
        )

    is_price = col("filter_id").isin(*PRICE_IDS) & in_date_range(study.start, study.end)
    price_date = when(is_price, local_date())
    new_watermark, min_date, max_date = new_df.agg(
        F.max(ingestion_date), F.min(price_date), F.max(price_date)
    ).head()
    if watermark and new_watermark is None:
        return

    if watermark:
        new_watermark = max(new_watermark, watermark)
        # Safe to broadcast: there is at most one affected date per day in the study's range.
        affected_dates_df = broadcast(
            new_df.select(price_date.alias("touched")).distinct()
        )
        in_range_df = source_df.filter(
            in_date_range(min_date, max_date) if min_date else lit(False)
        )
        source_df = in_range_df.join(
            affected_dates_df, local_date() == col("touched"), "left_semi"
        )
    refresh_id = mart.writes() + 1
    means_df = marts.daily_price_means(
        marts.price_points(staging.clean_points(source_df), study)
    ).select(
        "date",
        *(f"{country}_mean" for country in _SIDES),
        *(lit(None).cast("double").alias(f"{country}_trailing") for country in _SIDES),
        lit(new_watermark).cast("date").alias("refreshed_through"),
        lit(refresh_id).alias("refresh"),
    )
    if watermark:
        latest_row = max_by(struct(*means_df.columns), "refresh").alias("row")
        means_df = (
            means_df.unionByName(mart.read())
            .groupBy("date")
            .agg(latest_row)
            .select("row.*")
        )
    mart.replace(
        means_df.withColumns(
            {
                f"{country}_trailing": _trailing_average(country, refresh_id)
                for country in _SIDES
            }
        ),
        dates=study_range,
        last_ingestion_date=new_watermark and new_watermark.isoformat(),
        raw_writes=raw.writes(),
    )


def _trailing_average(country: str, refresh_id: int) -> Column:
    """Recompute the average if this refresh affects its window; otherwise keep the stored value."""
    window = marts.trailing_window()
    is_affected = F.max("refresh").over(window) == refresh_id
    return when(is_affected, avg(f"{country}_mean").over(window)).otherwise(
        col(f"{country}_trailing")
    )


def read_prices(mart: Table) -> DataFrame:
    """Read prices rounded for presentation, with the watermark of each date's last refresh."""

    def round_columns(input_suffix: str, output_suffix: str) -> list[Column]:
        return [
            round_half_away(col(f"{c}_{input_suffix}"), 2).alias(f"{c}_{output_suffix}")
            for c in _SIDES
        ]

    return mart.read().select(
        "date",
        *round_columns("mean", "avg_price_eur_mwh"),
        *round_columns("trailing", "price_30d_avg"),
        "refreshed_through",
    )
