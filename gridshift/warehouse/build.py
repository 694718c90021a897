"""Build the lookup table, the staging view and the four marts in dependency order."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from gridshift.domain import Study
from gridshift.operators import assertions
from gridshift.plans import marts, staging
from gridshift.sources import catalog_csv
from gridshift.sources.storage import materialize
from gridshift.warehouse import layout
from gridshift.warehouse.layout import Relation, Warehouse

RelationFrames = dict[Relation, DataFrame]


def load_catalog(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Reload the lookup table from the manually maintained CSV, test it and return it."""
    catalog_df = catalog_csv.read_catalog(warehouse.spark, csv_path)
    return warehouse.publish_tested(layout.SERIES_CATALOG, catalog_df)


def derive(
    raw_df: DataFrame,
    catalog_df: DataFrame,
    study: Study,
    publish: Callable[[Relation, DataFrame], DataFrame],
) -> RelationFrames:
    """Build all six relations, passing each through ``publish`` before it is used downstream."""
    catalog_df = publish(layout.SERIES_CATALOG, catalog_df)
    clean_df = publish(layout.CLEAN_POINTS, staging.clean_points(raw_df))
    generation_df = publish(
        layout.DAILY_GENERATION, marts.daily_generation(clean_df, catalog_df, study)
    )
    base_prices_df = publish(
        layout.DAILY_PRICES_BASE, marts.daily_prices_base(clean_df, catalog_df, study)
    )
    mix_df = publish(layout.GENERATION_MIX, marts.generation_mix(generation_df, study))
    prices_df = publish(layout.DAILY_PRICES, marts.daily_prices(base_prices_df, study))
    return {
        layout.SERIES_CATALOG: catalog_df,
        layout.CLEAN_POINTS: clean_df,
        layout.DAILY_GENERATION: generation_df,
        layout.DAILY_PRICES_BASE: base_prices_df,
        layout.GENERATION_MIX: mix_df,
        layout.DAILY_PRICES: prices_df,
    }


def rebuild(
    warehouse: Warehouse, raw_df: DataFrame, catalog_df: DataFrame, study: Study
) -> RelationFrames:
    """Fully refresh every relation, then run all data tests and log any failures."""
    relations = derive(raw_df, catalog_df, study, warehouse.publish)
    test_results = (
        warehouse.test_published(relation, df) for relation, df in relations.items()
    )
    assertions.report_test_results(reduce(DataFrame.union, test_results))
    return relations


def trial_build(
    raw_df: DataFrame, catalog_df: DataFrame, study: Study
) -> RelationFrames:
    """Build the marts in scratch space so they can be tested before publishing."""

    def materialize_if_mart(relation: Relation, df: DataFrame) -> DataFrame:
        return materialize(df, relation.name) if relation in layout.MARTS else df

    return derive(raw_df, catalog_df, study, materialize_if_mart)


def read_relations(warehouse: Warehouse) -> RelationFrames:
    """Read the tables from the last build, plus the staging view over the current raw table."""
    return {
        layout.SERIES_CATALOG: warehouse.catalog,
        layout.CLEAN_POINTS: staging.clean_points(warehouse.raw.read()),
        **{mart: warehouse.table_of(mart).read() for mart in layout.MARTS},
    }


def register_views(warehouse: Warehouse) -> None:
    """Register current snapshots of the raw table and all six relations as temporary views."""
    warehouse.raw.read().createOrReplaceTempView("raw_points")
    for relation, df in read_relations(warehouse).items():
        df.createOrReplaceTempView(relation.name)


def run_data_tests(relations: RelationFrames) -> DataFrame:
    """Return one row per declared data test, with its failure count."""
    return reduce(
        DataFrame.union, (relation.test(df) for relation, df in relations.items())
    )


def count_relation_rows(relations: RelationFrames) -> DataFrame:
    """Return one row per relation, with its materialization type and row count."""
    counts = (
        df.select(
            lit(relation.name).alias("relation"),
            lit(relation.materialized).alias("materialized"),
            count("*").alias("row_count"),
        )
        for relation, df in relations.items()
    )
    return reduce(DataFrame.union, counts)
