"""Tests for the staging view and mart logic, using small inputs with hand-computed results."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridshift import PHASE_OUT
from gridshift.plans import marts, staging
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.rows import (
    BASELINE_PRICE,
    CATALOG,
    CUTOFF,
    GAS,
    HOME_PRICE,
    HOUR_MS,
    LOAD,
    NUCLEAR,
    WIND,
    days,
    make_df,
    midnight_ms,
    point,
)

EARLY = "2024-01-01 00:00"
LATE = "2024-06-01 00:00"


def build_clean_points(spark, *rows):
    return staging.clean_points(make_df(spark, rows))


def build_daily_generation(spark, *rows):
    catalog = make_df(spark, CATALOG, "series_catalog")
    return marts.daily_generation(build_clean_points(spark, *rows), catalog, PHASE_OUT)


def build_daily_prices(spark, *rows):
    return marts.daily_prices(
        marts.price_points(build_clean_points(spark, *rows), PHASE_OUT), PHASE_OUT
    )


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        (
            point(CUTOFF, 1, fetched=LATE, ingested=EARLY),
            point(CUTOFF, 2, ingested=LATE),
        ),
        (point(CUTOFF, 1, fetched=EARLY), point(CUTOFF, None, fetched=LATE)),
        (point(CUTOFF, -1), point(CUTOFF, -2)),
        (point(CUTOFF, 2, resolution="hour"), point(CUTOFF, 1, resolution="day")),
        (
            point(CUTOFF, 1, resolution="day"),
            point(CUTOFF, 1, resolution="hour", ingested=LATE),
        ),
        (point(CUTOFF, 1, ingested=LATE), point(CUTOFF, 1, ingested=EARLY)),
    ],
    ids=[
        "later fetch",
        "later null",
        "greater value",
        "any resolution",
        "day first",
        "later load",
    ],
)
def test_deduplication_precedence(spark, winner, loser):
    actual = to_sorted_tuples(
        build_clean_points(spark, loser, winner, loser),
        "mwh",
        "resolution",
        "ingestion_date",
    )
    assert actual == [(winner.value, winner.resolution, winner.ingestion_date)]


@given(
    rows=st.lists(
        st.builds(
            point,
            at=st.sampled_from(days(CUTOFF, 2)),
            value=st.none() | st.integers(-1, 1),
            region=st.sampled_from(["DE", "de"]),
            resolution=st.sampled_from(["day", "hour"]),
            fetched=st.sampled_from([EARLY, LATE]),
            ingested=st.sampled_from([EARLY, LATE]),
        ),
        min_size=12,
    )
)
def test_clean_points_ignores_row_order_and_duplicate_loads(spark, rows):
    assert_same_rows(
        build_clean_points(spark, *reversed(rows), *rows),
        build_clean_points(spark, *rows),
    )


def test_daily_values_deduplicates_by_date_not_timestamp(spark):
    raw_df = make_df(
        spark, [point(CUTOFF, 1), point(midnight_ms(CUTOFF) + HOUR_MS, 2, fetched=LATE)]
    )
    assert to_sorted_tuples(staging.daily_values(raw_df), "date", "value") == [
        (CUTOFF, 2.0)
    ]
    assert staging.clean_points(raw_df).count() == 2


def test_daily_generation_keeps_ids_missing_from_catalog(spark):
    excluded_rows = [
        point(CUTOFF, 3, region="de"),
        point(CUTOFF, 4, HOME_PRICE),
        point("2021-12-31", 5),
    ]
    generation_df = build_daily_generation(
        spark, point(CUTOFF, 1, WIND), point(CUTOFF, 2, GAS), *excluded_rows
    )
    assert to_sorted_tuples(generation_df, "mwh", "energy_source") == [
        (1.0, "Turbines"),
        (2.0, None),
    ]


def test_generation_mix_averages_observed_days_and_excludes_consumption_from_total(
    spark,
):
    wind_rows = [point(day, 3000) for day in days(CUTOFF, 4)]
    generation_df = build_daily_generation(
        spark, *wind_rows, point(CUTOFF, 1000, NUCLEAR), point(CUTOFF, 4500, LOAD)
    )
    columns = [
        "avg_gwh_per_day",
        "total_gwh_period",
        "days_in_period",
        "pct_of_generation_mix",
    ]
    assert to_sorted_tuples(
        marts.generation_mix(generation_df, PHASE_OUT), "filter_id", *columns
    ) == [
        (LOAD, 4.5, 5.0, 1, 112.5),
        (NUCLEAR, 1.0, 1.0, 1, 25.0),
        (WIND, 3.0, 12.0, 4, 75.0),
    ]


def test_generation_mix_share_is_null_when_total_is_zero(spark):
    mix_df = marts.generation_mix(
        build_daily_generation(spark, point(CUTOFF, 0)), PHASE_OUT
    )
    assert to_sorted_tuples(mix_df, "avg_gwh_per_day", "pct_of_generation_mix") == [
        (0.0, None)
    ]


def test_price_spread_uses_unrounded_means(spark):
    prices_df = build_daily_prices(
        spark, point(CUTOFF, 1.006, HOME_PRICE), point(CUTOFF, 0.004, BASELINE_PRICE)
    )
    columns = ["de_avg_price_eur_mwh", "fr_avg_price_eur_mwh", "de_fr_price_spread"]
    assert to_sorted_tuples(prices_df, *columns) == [(1.01, 0.0, 1.0)]


def test_daily_prices_aggregate_across_regions_and_are_null_for_missing_series(spark):
    prices_df = build_daily_prices(
        spark, point(CUTOFF, -4, HOME_PRICE), point(CUTOFF, 0, HOME_PRICE, "FR")
    )
    columns = [
        "de_avg_price_eur_mwh",
        "de_negative_days",
        "fr_negative_days",
        "de_fr_price_spread",
    ]
    assert to_sorted_tuples(prices_df, *columns) == [(-2.0, 1, None, None)]


def test_rolling_average_uses_row_based_window_across_date_gaps(spark):
    every_third_day = days(date(2023, 1, 1), 93)[::3]
    rows = [point(day, price, HOME_PRICE) for price, day in enumerate(every_third_day)]
    averages = [
        average
        for _, average in to_sorted_tuples(
            build_daily_prices(spark, *rows), "date", "de_price_30d_avg"
        )
    ]
    assert averages[:2] + averages[-2:] == [0.0, 0.5, 14.5, 15.5]
