"""Streaming marts that upsert raw rows, so revised values replace earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from gridshift.domain import (
    BASELINE_PRICE_ID,
    HOME_PRICE_ID,
    INSTANT_KEY,
    POINT_KEY,
    PRICE_IDS,
    SERIES_KEY,
    Study,
)
from gridshift.functions.clock import local_date, in_date_range
from gridshift.functions.labels import comparison_window
from gridshift.functions.numeric import MWH_PER_GWH
from gridshift.operators.latest import keep_latest, drop_null_values
from gridshift.operators.merge import SHARD
from gridshift.plans.marts import share_of_generation
from gridshift.plans.staging import filter_generation_rows, with_catalog
from gridshift.sources.table import Table
from gridshift.streaming.job import DerivingJob, MergingJob
from gridshift.warehouse.layout import Warehouse


class LatestPoints(MergingJob):
    """Maintains the latest value per ID, region and timestamp, so readers need not deduplicate."""

    name = "latest_points"
    keys = INSTANT_KEY

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_values(stream_df).select(*INSTANT_KEY, "value", "fetched_at")

    def combine(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, self.keys)

    def result(self) -> DataFrame:
        date_col = local_date().alias("date")
        mwh_col = col("value").alias("mwh")
        return super().result().select(*INSTANT_KEY, date_col, mwh_col, "fetched_at")


class DailyRollup(DerivingJob):
    """Maintains daily statistics per series.

    They are recomputed from each point's latest value, so a superseded min or max is discarded.
    """

    name = "daily_rollup"
    keys = POINT_KEY

    @property
    def output(self) -> Table:
        """The output table, without rebalancing: ``derive`` already range-partitions by shard."""
        return super().output.unshuffled()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_values(stream_df).select(*POINT_KEY, "value", "fetched_at")

    def combine(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, self.keys)

    def derive(self, state_df: DataFrame) -> DataFrame:
        partitioned_df = state_df.repartitionByRange(SHARD, *SERIES_KEY)
        return partitioned_df.groupBy(
            *SERIES_KEY, local_date().alias("date"), SHARD
        ).agg(
            count("*").alias("points"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count_if(col("value") < 0).alias("negative_points"),
        )


class PriceSpread(DerivingJob):
    """Maintains the DE-FR price spread. A price is buffered in state until both sides arrive."""

    name = "price_spread"
    keys = ("region", "resolution", "timestamp_ms")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        filter_id = col("filter_id")
        observation = struct("fetched_at", "value")
        return (
            drop_null_values(stream_df)
            .filter(filter_id.isin(*PRICE_IDS))
            .select(
                *self.keys,
                when(filter_id == HOME_PRICE_ID, observation).alias("de"),
                when(filter_id == BASELINE_PRICE_ID, observation).alias("fr"),
            )
        )

    def combine(self, df: DataFrame) -> DataFrame:
        latest_prices = (F.max(country).alias(country) for country in ("de", "fr"))
        return df.groupBy(*self.keys).agg(*latest_prices)

    def derive(self, state_df: DataFrame) -> DataFrame:
        de, fr = col("de.value"), col("fr.value")
        price_cols = (
            de.alias("de_price"),
            fr.alias("fr_price"),
            (de - fr).alias("spread"),
        )
        return state_df.filter(de.isNotNull() & fr.isNotNull()).select(
            *self.keys, *price_cols, SHARD
        )


class GenerationMix(DerivingJob):
    """Maintains each region's generation mix for a study's two comparison windows."""

    keys = INSTANT_KEY

    def __init__(self, warehouse: Warehouse, catalog_df: DataFrame, study: Study):
        super().__init__(warehouse)
        # The state covers only this cutoff's windows, so each cutoff needs separate tables.
        self.name = f"generation_mix_{study.cutoff:%Y%m%d}"
        self.catalog = catalog_df
        self.study = study

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        in_windows = in_date_range(self.study.windows_start, self.study.windows_end)
        return (
            drop_null_values(filter_generation_rows(stream_df, self.catalog))
            .filter((col("resolution") == "day") & in_windows)
            .select(*INSTANT_KEY, "value", "fetched_at")
        )

    def day(self) -> None:
        """Disable date sharding, because a region's mix needs all of its dates in one shard."""

    def combine(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, self.keys)

    def derive(self, state_df: DataFrame) -> DataFrame:
        window_label = comparison_window(local_date(), self.study)
        means_df = state_df.groupBy("region", "filter_id", window_label, SHARD).agg(
            count("*").alias("points"),
            (avg("value") / MWH_PER_GWH).alias("avg_gwh_per_day"),
        )
        share = share_of_generation(
            "avg_gwh_per_day", within=["region", "comparison_window"]
        )
        return with_catalog(means_df, self.catalog).select(
            "region",
            "filter_id",
            "comparison_window",
            "energy_source",
            "points",
            "avg_gwh_per_day",
            share.alias("pct_of_generation_mix"),
            SHARD,
        )
