"""Tests for building, refreshing and maintaining warehouse tables."""

import gzip
from datetime import date, timedelta
from pathlib import Path

import pytest

from gridshift import PHASE_OUT, Study
from gridshift.plans import marts, staging
from gridshift.sources import catalog_csv
from gridshift.warehouse import build, layout, price_refresh
from tests.compare import assert_same_rows, list_data_files, to_sorted_tuples
from tests.failures import SimulatedCrash, crash_before_commit
from tests.rows import (
    BASELINE_PRICE,
    CUTOFF,
    GAS,
    HOME_PRICE,
    days,
    make_df,
    point,
)

SAMPLE_POINTS = [
    point("2023-04-14", 1),
    point("2023-04-15", 2),
    point("2023-04-15", 3, GAS),
    point("2023-04-15", 50, HOME_PRICE),
]


def test_rebuild_writes_all_marts_and_reports_failed_data_tests(odd, warehouse, caplog):
    warehouse.raw.append(make_df(odd.spark, SAMPLE_POINTS))
    build.rebuild(warehouse, warehouse.raw.read(), odd.catalog, PHASE_OUT)

    generation_files = list_data_files(warehouse.table_of(layout.DAILY_GENERATION).path)
    assert {file.parent.name for file in generation_files} == {
        "date=2023-04-14",
        "date=2023-04-15",
    }
    assert odd.spark.table("clean_points").count() == 4
    results_df = build.run_data_tests(build.read_relations(warehouse))
    assert results_df.count() == 24
    assert to_sorted_tuples(
        results_df.filter("not passed"), "relation", "column_name", "failures"
    ) == [
        ("daily_generation", "energy_source", 1),
        ("daily_prices", "fr_avg_price_eur_mwh", 1),
        ("generation_mix", "energy_source", 1),
    ]
    assert "daily_generation.energy_source fails not_null" in caplog.text


def test_rebuild_after_crash_overwrites_marts_using_new_study_dates(odd, warehouse):
    raw_df = make_df(odd.spark, SAMPLE_POINTS)
    with pytest.raises(SimulatedCrash), crash_before_commit(
        warehouse.table_of(layout.GENERATION_MIX)
    ):
        build.rebuild(warehouse, raw_df, odd.catalog, PHASE_OUT)
    study = Study(cutoff=date(2023, 5, 1), start=CUTOFF, end=date(2023, 12, 31))
    relations = build.rebuild(warehouse, raw_df, odd.catalog, study)
    generation = to_sorted_tuples(
        relations[layout.DAILY_GENERATION], "mwh", "comparison_window"
    )
    assert generation == [(2.0, "year_before"), (3.0, "year_before")]
    assert to_sorted_tuples(relations[layout.DAILY_PRICES], "phaseout_period") == [
        ("before",)
    ]


def test_load_catalog_is_idempotent(odd, warehouse, tmp_path):
    catalog_csv.write_catalog(odd.catalog, str(tmp_path / "csv"))
    for _ in range(2):
        build.load_catalog(warehouse, str(tmp_path / "csv"))
    assert_same_rows(warehouse.catalog, odd.catalog)


def test_incremental_price_refresh_matches_full_rebuild_after_each_load(
    spark, warehouse
):
    every_other_day = days(CUTOFF, 160)[::2]
    loads = {
        "2024-01-01": [(day, day.day, HOME_PRICE) for day in every_other_day],
        "2024-01-02": [(every_other_day[3], 500, HOME_PRICE)],
        "2024-01-03": [(every_other_day[40] + timedelta(days=1), -7, BASELINE_PRICE)],
        "2024-01-04": [(CUTOFF, 1, GAS), (CUTOFF, None, HOME_PRICE)],
        # A second load on the latest ingestion date, then a backfill of a much older file.
        "2024-01-04 18:00": [(every_other_day[70], 900, HOME_PRICE)],
        "2023-12-01": [
            (CUTOFF + timedelta(days=1), 40, HOME_PRICE),
            (CUTOFF, 77, HOME_PRICE),
        ],
    }
    mart = warehouse.incremental_prices
    raw_table = warehouse.raw
    for fetched_at, values in loads.items():
        raw_table.append(
            make_df(spark, [point(*value, fetched=fetched_at) for value in values])
        )
        price_refresh.refresh_prices(mart, raw_table, PHASE_OUT)
        refreshed_df = price_refresh.read_prices(mart).drop("refreshed_through")
        points_df = marts.price_points(
            staging.clean_points(raw_table.read()), PHASE_OUT
        )
        assert_same_rows(
            refreshed_df,
            marts.daily_prices(points_df, PHASE_OUT).select(refreshed_df.columns),
        )

    files = list_data_files(mart.path)
    price_refresh.refresh_prices(mart, raw_table, PHASE_OUT)
    assert list_data_files(mart.path) == files
    assert mart.mark("last_ingestion_date") == "2024-01-04"


def test_prices_are_fully_refreshed_on_request_or_date_range_change(spark, warehouse):
    mart = warehouse.incremental_prices
    initial_row = point(CUTOFF, 1, HOME_PRICE)
    late_row = point("2023-01-01", 2, HOME_PRICE)
    raw_table = warehouse.raw
    other_raw_table = warehouse.table("other_raw")
    raw_table.append(make_df(spark, [initial_row]))
    other_raw_table.append(make_df(spark, [initial_row, late_row]))
    price_refresh.refresh_prices(mart, raw_table, PHASE_OUT)
    price_refresh.refresh_prices(mart, other_raw_table, PHASE_OUT, full=True)
    assert to_sorted_tuples(mart.read(), "de_mean") == [(1,), (2,)]
    winter_study = Study(date(2023, 1, 1), date(2022, 12, 1), date(2023, 2, 28))
    price_refresh.refresh_prices(mart, other_raw_table, winter_study)
    assert to_sorted_tuples(mart.read(), "de_mean") == [(2,)]


def test_null_counts_observed_during_write_match_full_scan(odd, warehouse):
    relations = build.derive(odd.raw_points, odd.catalog, PHASE_OUT, warehouse.publish)
    for relation, df in relations.items():
        assert_same_rows(warehouse.test_published(relation, df), relation.test(df))
    generation = layout.DAILY_GENERATION
    assert not warehouse.test_published(generation, relations[generation]).inputFiles()
