"""Warehouse relation definitions, including their storage layout and data tests."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gridshift.domain import DAILY_SERIES_KEY
from gridshift.operators import assertions
from gridshift.operators.merge import SHARD, Sharding
from gridshift.sources.dataset import Dataset
from gridshift.sources.storage import new_scratch_path
from gridshift.sources.table import Table


@dataclass(frozen=True)
class Relation:
    """A warehouse table or view, with its storage layout and data tests."""

    name: str
    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()
    materialized: str = "table"
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    def test(
        self, df: DataFrame, null_counts: dict[str, int] | None = None
    ) -> DataFrame:
        """Evaluate this relation's data tests on ``df`` and return the results."""
        return assertions.evaluate_data_tests(
            self.name, df, self.not_null, self.unique, null_counts
        )


SERIES_CATALOG = Relation(
    "series_catalog",
    not_null=("filter_id", "filter_name_en", "category"),
    unique=("filter_id",),
)
CLEAN_POINTS = Relation(
    "clean_points", not_null=("filter_id", "region", "date", "mwh"), materialized="view"
)
DAILY_GENERATION = Relation(
    "daily_generation",
    not_null=(
        "filter_id",
        "energy_source",
        "date",
        "mwh",
        "phaseout_period",
        "comparison_window",
    ),
    partition_by="date",
    cluster_by=("filter_id",),
)
DAILY_PRICES_BASE = Relation(
    "daily_prices_base",
    not_null=("date", "country", "eur_per_mwh"),
    partition_by="date",
    cluster_by=("filter_id",),
)
GENERATION_MIX = Relation(
    "generation_mix", not_null=("energy_source", "comparison_window", "avg_gwh_per_day")
)
DAILY_PRICES = Relation(
    "daily_prices",
    not_null=("date", "de_avg_price_eur_mwh", "fr_avg_price_eur_mwh"),
    unique=("date",),
    cluster_by=("date",),
)

MARTS = (DAILY_GENERATION, DAILY_PRICES_BASE, GENERATION_MIX, DAILY_PRICES)

# The generation and mix marts for all regions instead of the home region.
REGIONAL_GENERATION = Relation(
    "regional_generation",
    not_null=DAILY_GENERATION.not_null,
    partition_by="date",
    cluster_by=DAILY_SERIES_KEY,
)
REGIONAL_MIX = Relation(
    "regional_mix", not_null=GENERATION_MIX.not_null, cluster_by=("region",)
)


@dataclass(frozen=True)
class Warehouse:
    """The tables under a shared storage root. ``sharding`` applies to new streaming tables."""

    spark: SparkSession
    root: str
    sharding: Sharding = Sharding()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def adopt_raw_points(self, dataset: Dataset) -> None:
        """Initialize the raw table from a dataset's raw points without copying them."""
        self.raw.adopt(dataset.path_of("raw_points"), dataset.raw_points.schema)

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        cluster_by: tuple[str, ...] = (),
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", partition_by, cluster_by)

    @property
    def raw(self) -> Table:
        """The append-only raw table."""
        return self.table("raw_points", "ingestion_date", cluster_by=DAILY_SERIES_KEY)

    @property
    def quarantine(self) -> Table:
        """Rejected input lines, each with its source file and rejection reason."""
        return self.table("quarantine")

    @property
    def backfill_ledger(self) -> Table:
        """The audit table that maps backfill runs to loads."""
        return self.table("backfill_ledger")

    @property
    def latest_points(self) -> Table:
        """The latest value per ID, region and timestamp, upserted from new files."""
        return self.table("latest_points", SHARD, cluster_by=DAILY_SERIES_KEY)

    @property
    def generation_points(self) -> Table:
        """The latest generation values for all regions, refreshed by date partition."""
        return self.table("generation_points", "date", cluster_by=DAILY_SERIES_KEY)

    @property
    def incremental_prices(self) -> Table:
        """The daily price averages, updated incrementally after each load."""
        return self.table("incremental_prices", cluster_by=("date",))

    @property
    def catalog(self) -> DataFrame:
        """The most recently loaded series lookup table."""
        return self.table_of(SERIES_CATALOG).read()

    def table_of(self, relation: Relation) -> Table:
        """Return the table that backs ``relation``."""
        table = self.table(relation.name, relation.partition_by, relation.cluster_by)
        return replace(table, count_nulls_in=relation.not_null)

    def publish(self, relation: Relation, df: DataFrame) -> DataFrame:
        """Replace the relation's table or temp view with ``df`` and return the published data."""
        if relation.materialized == "view":
            df.createOrReplaceTempView(relation.name)
            return df
        table = self.table_of(relation)
        table.replace(df)
        return table.read()

    def test_published(self, relation: Relation, df: DataFrame) -> DataFrame:
        """Run data tests on the output of ``publish``. Tables reuse write-time null counts."""
        if relation.materialized == "view":
            return relation.test(df)
        return relation.test(df, self.table_of(relation).nulls_of_last_write())

    def publish_tested(self, relation: Relation, df: DataFrame) -> DataFrame:
        """Publish the relation, then run its data tests and log any failures."""
        published_df = self.publish(relation, df)
        assertions.report_test_results(self.test_published(relation, published_df))
        return published_df
