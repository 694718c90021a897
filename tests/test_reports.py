"""Test audits and analyses on small inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from gridshift import PHASE_OUT
from gridshift.registry import QUERIES
from tests.compare import to_sorted_tuples
from tests.rows import (
    BASELINE_PRICE,
    CUTOFF,
    HOME_PRICE,
    HOUR_MS,
    LIGNITE,
    LOAD,
    SOLAR,
    WIND,
    days,
    midnight_ms,
    point,
    parse_utc,
    write_dataset,
)

DAY_BEFORE_CUTOFF = CUTOFF - timedelta(days=1)
CUTOFF_MS = midnight_ms(CUTOFF)


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a query on a dataset built from the given raw rows."""

    def run_query(name, rows, **tables):
        return QUERIES[name](
            spark, write_dataset(tmp_path / name, raw_points=rows, **tables)
        )

    return run_query


def make_hourly_points(values, first=CUTOFF_MS, **point_kwargs):
    timestamps = range(first, first + len(values) * HOUR_MS, HOUR_MS)
    return [
        point(*row, resolution="hour", **point_kwargs)
        for row in zip(timestamps, values, strict=True)
    ]


def test_reverting_to_earlier_value_starts_new_version(report):
    values = [1, 1, None, 2, 1]
    rows = [
        point(CUTOFF, value, fetched=f"2024-01-0{n}")
        for n, value in enumerate(values, 1)
    ]
    assert to_sorted_tuples(
        report("revision_history", rows), "version", "value", "valid_to", "fetches"
    ) == [
        (1, 1, parse_utc("2024-01-04"), 2),
        (2, 2, parse_utc("2024-01-05"), 1),
        (3, 1, None, 1),
    ]


def test_null_value_is_a_gap_but_dst_transition_is_not(report):
    rows = list(map(point, days(date(2023, 10, 28), 5), [1, 1, 1, None, 1]))
    gaps = to_sorted_tuples(
        report("series_gaps", rows), "gap_start_ms", "gap_end_ms", "missing_slots"
    )
    assert gaps == [(midnight_ms("2023-10-31"), midnight_ms("2023-11-01"), 1)]


def test_refetch_plan_includes_utc_day_before_missing_market_date(report):
    daily = [point("2023-03-24", 1), point("2023-03-28", 1)]
    hourly = make_hourly_points(
        [None if hour in (5, 6, 30, 100) else 1 for hour in range(120)]
    )
    plan = report("refetch_plan", daily + hourly)
    assert to_sorted_tuples(
        plan, "start_date", "end_date", "gaps", "missing_slots"
    ) == [
        (date(2023, 3, 24), date(2023, 3, 26), 1, 3),
        (date(2023, 4, 15), date(2023, 4, 16), 2, 3),
        (date(2023, 4, 19), date(2023, 4, 19), 1, 1),
    ]


def test_stuck_values_flags_only_long_nonzero_runs(report):
    rows = make_hourly_points([5, 5, 5, 5, 0, 0, 0, 0, 7, 7, None, 7, 7])
    assert to_sorted_tuples(
        report("stuck_values", rows), "first_ms", "points", "value"
    ) == [(CUTOFF_MS, 4, 5)]


def test_misfiled_series_reports_multiple_problems_per_row(report):
    rows = [
        point(CUTOFF, 1),
        point(CUTOFF_MS + HOUR_MS, 1, region="de"),
        point(CUTOFF, 1, 9999),
    ]
    assert to_sorted_tuples(
        report("misfiled_series", rows), "filter_id", "problem"
    ) == [
        (WIND, "off_grid_timestamp"),
        (WIND, "region_not_upper_case"),
        (9999, "uncatalogued_id"),
    ]


def test_late_arriving_points_restate_generation_mix(report):
    rows = [point(CUTOFF, 1000), point("2023-04-16", 3000, fetched="2025-01-01")]
    columns = ["days_then", "days_now", "restated_by"]
    assert to_sorted_tuples(report("mix_restatement", rows), *columns) == [(1, 2, 1.0)]


def test_droughts_and_merit_order_reflect_renewable_share_of_load(report):
    rows = []
    for day, wind in zip(days(CUTOFF, 7), [10, 20, 29, 30, 0, 0, 150], strict=True):
        rows += [
            point(day, wind),
            point(day, 100, LOAD),
            point(day, 100 - wind, HOME_PRICE),
        ]
    droughts = to_sorted_tuples(
        report("renewable_droughts", rows), "first_date", "days", "residual_load_mwh"
    )
    assert droughts == [(CUTOFF, 3, 241)]
    curve = to_sorted_tuples(
        report("merit_order_curve", rows), "residual_pct", "days", "negative_days"
    )
    assert curve == [(0, 1, 1), (70, 2, 0), (80, 1, 0), (90, 3, 0)]


def test_carbon_intensity_distinguishes_retired_source_from_data_gap(report):
    calendar = days(CUTOFF - timedelta(days=365), 730)
    rows = [point(day, 1000, LIGNITE) for day in calendar[:100] + calendar[160:375]]
    rows += [point(day, 1000, WIND) for day in calendar[:500] + calendar[560:]]
    intensities = to_sorted_tuples(
        report("carbon_intensity", rows), "comparison_window", "g_co2_per_kwh"
    )
    after = pytest.approx(1100 * 10 / 375)
    before = pytest.approx(550)
    assert intensities == [("year_after", after), ("year_before", before)]


@pytest.mark.parametrize("gap_days", [5, 12, 60])
def test_gap_in_one_feed_causes_no_drought_band_shift_or_anomaly(report, gap_days):
    rows = []
    for index, day in enumerate(days(CUTOFF, 200)):
        jitter = index % 7
        rows += [point(day, 1000 + jitter, LOAD), point(day, 50 + jitter, HOME_PRICE)]
        rows.append(point(day, 100 + jitter, SOLAR))
        if not 70 <= index < 70 + gap_days:
            rows.append(point(day, 550, WIND))
    assert to_sorted_tuples(report("renewable_droughts", rows)) == []
    curve = to_sorted_tuples(report("merit_order_curve", rows), "residual_pct", "days")
    assert curve == [(30, 200 - gap_days)]
    scores = to_sorted_tuples(report("anomaly_scores", rows), "measures", "is_anomaly")
    assert scores == [(2, False)] * gap_days + [(4, False)] * (200 - gap_days)


def test_interval_valuation_uses_finest_resolution_price_in_effect(report):
    prices = [
        point(CUTOFF, 1, HOME_PRICE),
        *make_hourly_points([10, 20], filter_id=HOME_PRICE),
    ]
    prices.append(point(CUTOFF_MS, 100, HOME_PRICE, resolution="quarterhour"))
    energy = make_hourly_points([1, 1, 1]) + make_hourly_points(
        [1], first=CUTOFF_MS + 24 * HOUR_MS
    )
    values = to_sorted_tuples(
        report("interval_valuation", prices + energy), "unpriced_points", "value_eur"
    )
    assert values == [(0, 121), (1, None)]


def test_dst_end_day_requires_25_hours_to_be_complete(report):
    rows = make_hourly_points([1] * 24, midnight_ms("2023-10-29")) + make_hourly_points(
        [1] * 23, midnight_ms("2023-03-26")
    )
    rolled_up = to_sorted_tuples(
        report("subdaily_to_daily", rows), "points", "expected_points", "complete"
    )
    assert rolled_up == [(23, 23, True), (24, 25, False)]


def test_ramps_are_not_computed_across_gaps(report):
    ramps = report("ramp_rates", make_hourly_points([1, 4, 3, None, 90]))
    assert to_sorted_tuples(
        ramps, "ramps", "mean_abs_ramp", "min_ramp", "max_ramp"
    ) == [(2, 2, -1, 3)]


def test_gaps_of_up_to_a_week_are_filled(report):
    rows = [point("2023-01-01", 0), point("2023-01-09", 8), point("2023-01-18", 1)]
    values = [
        value
        for _, value in to_sorted_tuples(
            report("gap_filled_daily", rows), "date", "value"
        )
    ]
    assert values == [*range(9), *[None] * 8, 1]


def test_detects_spread_change_at_cutoff_despite_common_price_trend(report):
    rows = []
    for trend, day in enumerate(days(CUTOFF - timedelta(days=56), 84)):
        spread = 7 if day >= CUTOFF else 2
        rows += [
            point(day, trend, BASELINE_PRICE),
            point(day, trend + spread, HOME_PRICE),
        ]
    studies = [(1, "DE", CUTOFF, PHASE_OUT.start, PHASE_OUT.end)]
    effect = report("study_price_effect", rows, study_settings=studies)
    assert to_sorted_tuples(effect) == [(1, 56, 28, 5, 0)]
    curve = report("study_event_curve", rows, study_settings=studies)
    assert to_sorted_tuples(curve, "period", "days", "change") == [
        (-2, 28, 0),
        (-1, 28, 0),
        (0, 28, 5),
    ]
