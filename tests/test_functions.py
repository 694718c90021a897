from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from gridshift import PHASE_OUT, Study
from gridshift.functions import clock, labels, numeric, parsing
from tests.rows import HOUR_MS, make_df, midnight_ms, parse_utc


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply(function, values, data_type):
        df = make_df(
            spark, enumerate(values), f"position int, timestamp_ms {data_type}"
        )
        results = df.orderBy("position").select(function(col("timestamp_ms")))
        return dict(zip(values, results.toArrow()[0].to_pylist(), strict=True))

    return apply


def test_market_dates_follow_daylight_saving(evaluate):
    expected = {
        1640991599999: date(2021, 12, 31),
        1640991600000: date(2022, 1, 1),
        1679868000000: date(2023, 3, 27),
        1698530400000: date(2023, 10, 29),
        1698620399000: date(2023, 10, 29),
    }
    assert evaluate(clock.local_date, expected, "bigint") == expected


def test_market_days_last_23_to_25_hours(evaluate):
    def hours_in_day(day):
        return (clock.next_midnight_ms(day) - clock.local_midnight_ms(day)) / HOUR_MS

    expected = {date(2023, 3, 26): 23, date(2023, 3, 12): 24, date(2023, 10, 29): 25}
    assert evaluate(hours_in_day, expected, "date") == expected


def test_hour_two_is_skipped_in_spring_and_repeated_in_autumn(evaluate):
    spring = midnight_ms("2023-03-26")
    autumn = midnight_ms("2023-10-29")
    expected = {
        spring + HOUR_MS: 1,
        spring + 2 * HOUR_MS: 3,
        autumn + 2 * HOUR_MS: 2,
        autumn + 3 * HOUR_MS: 2,
    }
    assert evaluate(clock.local_hour, expected, "bigint") == expected


def test_date_range_bounds_are_inclusive(evaluate):
    start = midnight_ms("2023-01-01")
    end = midnight_ms("2023-07-01")
    expected = {start - 1: False, start: True, end - 1: True, end: False}
    in_range = clock.in_date_range(date(2023, 1, 1), date(2023, 6, 30))
    assert evaluate(lambda _: in_range, expected, "bigint") == expected


def test_comparison_windows_span_365_days_with_cutoff_in_after_period(evaluate):
    def get_period_and_window(day):
        period = labels.phaseout_period(day, PHASE_OUT)
        return array(period, labels.comparison_window(day, PHASE_OUT))

    expected = {
        date(2022, 4, 14): ["before", "outside_comparison_window"],
        date(2022, 4, 15): ["before", "year_before"],
        date(2023, 4, 14): ["before", "year_before"],
        date(2023, 4, 15): ["after", "year_after"],
        date(2024, 4, 13): ["after", "year_after"],
        date(2024, 4, 14): ["after", "outside_comparison_window"],
    }
    assert evaluate(get_period_and_window, expected, "date") == expected


def test_period_labels_are_derived_from_cutoff(evaluate):
    study = Study(date(2022, 1, 1), date(2021, 1, 1), date(2022, 12, 31))
    expected = {
        "year_before": "Jan 2021 – Dec 2021 (Before phase-out)",
        "year_after": "Jan 2022 – Dec 2022 (After phase-out)",
        "outside_comparison_window": None,
    }
    assert (
        evaluate(lambda name: labels.period_label(name, study), expected, "string")
        == expected
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(evaluate):
    expected = {
        1.005: 1.01,
        -2.675: -2.68,
        0.12499999999999: 0.13,
        0.12499: 0.12,
        None: None,
    }
    assert (
        evaluate(lambda x: numeric.round_half_away(x, 2), expected, "double")
        == expected
    )


def test_percent_is_null_for_zero_denominator(evaluate):
    expected = {4.0: 25.0, 0.0: None, None: None}
    assert (
        evaluate(lambda total: numeric.percent(lit(1), total), expected, "double")
        == expected
    )


def test_iso_date_parses_only_valid_dates(evaluate):
    expected = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024", " 2024-02-29", "2024-02-29T00:00"]
    )
    expected["2024-02-29"] = date(2024, 2, 29)
    assert evaluate(parsing.iso_date, expected, "string") == expected


def test_iso_instant_requires_utc_offset(evaluate):
    expected = {
        "2024-01-01T12:00:00.000001Z": parse_utc("2024-01-01 12:00:00.000001"),
        "2024-01-01T00:30:00+01:00": parse_utc("2023-12-31 23:30"),
        "2024-01-01T12:00-05:30": parse_utc("2024-01-01 17:30"),
        "2024-01-01T12:00:00": None,
        "2024-01-01T25:00:00Z": None,
        "now": None,
    }
    assert evaluate(parsing.iso_instant, expected, "string") == expected


def test_parse_json_object_requires_single_strict_json_object(evaluate):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        '[{"a": 1}]',
        "",
        "null",
    ]
    malformed += [
        '{"a": 1,}',
        '{"a": 1}]',
        '{"a": 1},{"_seal":0}]}',
        '{"a": 1, "b": NaN}',
    ]
    expected = {'{"a": 1}': 1, ' {"b": [], "a": 2}\n': 2, **dict.fromkeys(malformed)}
    parsed = evaluate(
        lambda text: parsing.parse_json_object(text, "a: int")["a"], expected, "string"
    )
    assert parsed == expected
