"""Compare partitioned operators with reference implementations. Tiny blocks force many boundaries."""

import random
from collections import defaultdict
from datetime import timedelta
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import avg, col, count, lit, nullif

from gridshift import PHASE_OUT
from gridshift.analysis.shapes import duration_curves
from gridshift.audits import revisions
from gridshift.domain import POINT_KEY, SERIES_KEY
from gridshift.operators import assertions, hot_keys, sequences
from gridshift.operators.gaps import absent_runs, count_distinct_slots
from gridshift.operators.quantiles import exact_percentiles
from gridshift.operators.ranges import compute_range_statistics
from gridshift.operators.sieve import BloomFilter
from gridshift.operators.regression import fit_least_squares
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.rows import CUTOFF, HOUR_MS, days, make_df, midnight_ms, point


@pytest.fixture(scope="module")
def hourly_rows():
    """Return rows for a dense series, a sparse series and a single-point series."""
    rng = random.Random(1)
    rows = [point(CUTOFF, -1, region="AT", resolution="hour")]
    for region, density in (("DE", 0.97), ("FR", 0.1)):
        value = 0
        for hour in range(400):
            value = rng.randrange(-3, 3) if rng.random() < 0.15 else value
            if rng.random() < density:
                ts = midnight_ms(CUTOFF) + hour * HOUR_MS
                rows.append(point(ts, value, region=region, resolution="hour"))
    return rows


@pytest.mark.parametrize("block_steps", [3, 50, sequences.BLOCK_STEPS])
def test_rolling_mean_matches_single_window_per_series(spark, hourly_rows, block_steps):
    points = make_df(spark, hourly_rows).select(*POINT_KEY, "value")
    trailing_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("timestamp_ms").rowsBetween(-9, 0)
    )
    expected = points.select(
        "*",
        count("*").over(trailing_window).alias("frame_points"),
        avg("value").over(trailing_window).alias("rolling_mean"),
    )
    assert_same_rows(sequences.with_rolling_mean(points, 10, block_steps), expected)


@pytest.mark.parametrize(
    ("span", "block_steps"), [(30, 3), (30, 50), (2, sequences.BLOCK_STEPS)]
)
def test_exponential_mean_matches_pandas_ewm(spark, hourly_rows, span, block_steps):
    smoothed = sequences.with_exponential_mean(
        make_df(spark, hourly_rows), span, block_steps
    ).toPandas()
    assert len(smoothed) == len(hourly_rows)
    for _, series in smoothed.sort_values("timestamp_ms").groupby("region"):
        expected = series["value"].ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(series["smoothed"], expected, atol=1e-11)


@pytest.mark.parametrize("block_steps", [1, 7])
def test_previous_value_lags_by_exactly_one_time_step(spark, hourly_rows, block_steps):
    off_grid = [
        row._replace(timestamp_ms=row.timestamp_ms + 60_000)
        for row in hourly_rows[5:30]
    ]
    values = {
        (row.region, row.timestamp_ms): row.value for row in hourly_rows + off_grid
    }
    actual = sequences.with_previous_value(
        make_df(spark, hourly_rows + off_grid), block_steps
    )
    expected = [
        (region, ts, values.get((region, ts - HOUR_MS)))
        for region, ts in sorted(values)
    ]
    assert to_sorted_tuples(actual, "region", "timestamp_ms", "previous") == expected


@pytest.mark.parametrize(("min_points", "block_steps"), [(1, 2), (4, 3), (4, 50)])
def test_consecutive_runs_are_merged_across_blocks(
    spark, hourly_rows, min_points, block_steps
):
    runs = [[hourly_rows[0]]]
    for previous, row in pairwise(hourly_rows):
        if row != previous._replace(timestamp_ms=previous.timestamp_ms + HOUR_MS):
            runs.append([])
        runs[-1].append(row)
    expected = [
        (run[0].region, run[0].timestamp_ms, run[-1].timestamp_ms, len(run))
        for run in runs
        if run[0].value != 0 and len(run) >= min_points
    ]
    label = nullif("value", lit(0.0))
    actual = sequences.find_consecutive_runs(
        make_df(spark, hourly_rows), label, min_points, block_steps
    )
    assert (
        to_sorted_tuples(actual, "region", "first_ms", "last_ms", "points") == expected
    )


@given(
    slots=st.lists(st.tuples(st.integers(0, 2), st.integers(-130, 260)), min_size=30)
)
def test_absent_runs_match_gaps_between_sorted_slots(spark, slots):
    expected = [
        (key, slot + 1, next_slot)
        for (key, slot), (next_key, next_slot) in pairwise(sorted(set(slots)))
        if key == next_key and next_slot > slot + 1
    ]
    assert (
        to_sorted_tuples(
            absent_runs(make_df(spark, slots, "key int, slot bigint"), ["key"])
        )
        == expected
    )


def test_full_bitmap_words_have_no_gaps(spark):
    slots = [(1, slot) for slot in range(200) if slot not in (62, 126)]
    actual = absent_runs(make_df(spark, slots, "key int, slot bigint"), ["key"])
    assert to_sorted_tuples(actual) == [(1, 62, 63), (1, 126, 127)]


@pytest.mark.parametrize("slice_rows", [10, hot_keys.SLICE_ROWS])
def test_percentiles_are_exact(spark, slice_rows):
    rng = np.random.default_rng(2)
    groups = {
        "single": [7.0],
        "constant": [0.0] * 50,
        "far apart": [-1e9, 1e9],
        "crowded": rng.normal(1000, 0.5, 500).round(1),
        "both signs": rng.standard_cauchy(333),
    }
    rows = [
        (key, *indexed_value)
        for key, group in groups.items()
        for indexed_value in enumerate(group)
    ]
    df = make_df(spark, rows, "key string, id int, value double")
    order = ["value", "id"]
    percents = [0, 10, 33, 50, 100]
    transform = partial(exact_percentiles, keys=["key"], order=order, percents=percents)
    actual = hot_keys.apply_with_skew_handling(
        df, ["key"], order, transform, slice_rows
    )
    assert to_sorted_tuples(actual) == [
        (
            key,
            percent,
            len(groups[key]),
            pytest.approx(np.percentile(groups[key], percent)),
        )
        for key in sorted(groups)
        for percent in percents
    ]


def test_range_statistics_match_direct_aggregation(spark):
    rng = random.Random(3)
    calendar = days(CUTOFF, 400)
    values = {day: 1e9 + rng.random() for day in calendar if rng.random() < 0.8}
    ranges = {
        (first, first + timedelta(rng.randrange(-5, 300))) for first in calendar[::9]
    }
    duplicated_ranges = [(1, *bounds) for bounds in ranges] * 2
    actual = compute_range_statistics(
        make_df(
            spark,
            [(1, *item) for item in values.items()],
            "key int, date date, value double",
        ),
        make_df(spark, duplicated_ranges, "key int, first_date date, last_date date"),
        on=["key"],
    )
    expected = []
    for first, last in sorted(ranges):
        if range_values := [
            value for day, value in values.items() if first <= day <= last
        ]:
            variance = (
                pytest.approx(np.var(range_values, ddof=1), rel=1e-5)
                if range_values[1:]
                else None
            )
            mean = pytest.approx(np.mean(range_values), abs=1e-5)
            expected += [(1, first, last, len(range_values), mean, variance)] * 2
    assert to_sorted_tuples(actual) == expected


def test_least_squares_matches_numpy_and_returns_null_for_collinear_inputs(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(1e4, 3, 60)
    b = rng.normal(0, 1, 60)
    y = 2 * a - 5 * b + rng.normal(0, 1, 60)
    inputs = {"fine": b, "collinear": 3 * a + 1, "constant": np.full(60, 0.1)}
    groups = pd.concat(
        pd.DataFrame({"key": k, "a": a, "b": x, "y": y}) for k, x in inputs.items()
    )
    fits = to_sorted_tuples(
        fit_least_squares(spark.createDataFrame(groups), ["key"], "y", ["a", "b"])
    )

    weights, (residual,), *_ = np.linalg.lstsq(np.column_stack([np.ones(60), a, b]), y)
    assert fits[:2] == [
        (key, 60, None, None, None, None) for key in ("collinear", "constant")
    ]
    assert fits[2][2:] == pytest.approx([*weights, 1 - residual / (60 * y.var())])


@pytest.fixture(scope="module")
def refetched(spark):
    """Return skewed data: one point fetched 600 times, and others fetched once or twice."""
    rng = random.Random(5)
    rows = [point(day, 1) for day in days(CUTOFF, 50)]
    rows += [point(day, 2, fetched="2024-03-01") for day in days(CUTOFF, 20)]
    for minute in range(600):
        # The value is constant for the first five hours, which is longer than any slice.
        values = [7] if minute < 300 else rng.choices([None, 1, 2], k=2)
        fetched_at = f"2024-02-01 {minute // 60:02}:{minute % 60:02}"
        rows += [point(CUTOFF, value, fetched=fetched_at) for value in values]
    return make_df(spark, rows)


@pytest.mark.parametrize("size", [3000, 60_000])
def test_slice_size_is_bounded_regardless_of_table_size(spark, size):
    df = spark.range(size).withColumn("key", lit("hot"))
    sliced_df = hot_keys.apply_with_skew_handling(
        df, ["key"], ["id"], lambda part: part, slice_rows=1000
    )
    assert max(to_sorted_tuples(sliced_df.groupBy("slice").count(), "count")) < (2000,)


def test_hot_key_is_split_into_ordered_slices(refetched):
    sliced_df = hot_keys.apply_with_skew_handling(
        refetched, POINT_KEY, ["fetched_at"], lambda df: df, slice_rows=50
    )
    hot_key_df = sliced_df.where(col("slice").isNotNull())
    assert set(to_sorted_tuples(hot_key_df, "timestamp_ms")) == {(midnight_ms(CUTOFF),)}
    slices = defaultdict(list)
    for slice_id, fetched_at in to_sorted_tuples(hot_key_df, "slice", "fetched_at"):
        slices[slice_id].append(fetched_at)
    assert max(map(len, slices.values())) < 100
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(slices.values()))


@pytest.mark.parametrize(
    "report",
    [
        revisions.history,
        revisions.load_classes,
        partial(duration_curves, study=PHASE_OUT),
    ],
)
def test_hot_key_slicing_does_not_change_result(refetched, report):
    assert_same_rows(report(refetched, slice_rows=25), report(refetched))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, how):
    skewed_df = make_df(
        spark, enumerate([1] * 9 + [2] * 9 + [None] * 9 + [3, 4]), "id int, key int"
    )
    lookup_df = make_df(
        spark, [(1, "a"), (1, "b"), (3, "c"), (5, "d")], "key int, result string"
    )
    actual = hot_keys.skew_join(skewed_df, lookup_df, ["key"], how, hot_rows=5)
    assert_same_rows(actual, skewed_df.join(lookup_df, "key", how))


def test_data_tests_count_null_rows_and_duplicate_values(spark):
    rows = [(1, None), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, None)]
    results = assertions.evaluate_data_tests(
        "t", make_df(spark, rows, "id int, name string"), ["name"], ["id"]
    )
    assert to_sorted_tuples(results) == [
        ("t", "id", "unique", 1, False),
        ("t", "name", "not_null", 2, False),
    ]
    assert len(assertions.report_test_results(results)) == 2


@pytest.mark.parametrize(("words", "most_passed"), [(2, 3000), (1024, 310)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_passed
):
    bloom_filter = BloomFilter(spark.range(0, 3000, 10), ["id"], words)
    passed, rejected = (
        [row.id for row in df.collect()] for df in bloom_filter.split(spark.range(3000))
    )
    assert sorted(passed + rejected) == list(range(3000))
    assert set(range(0, 3000, 10)) <= set(passed)
    assert len(passed) <= most_passed


def test_counts_distinct_slots_across_bitmap_word_boundaries(spark):
    groups = {
        "all": [*range(130)] * 2,
        "ends": [0, 62, 62, 63, 125, 126, 129],
        "none": [None],
    }
    rows = [(key, slot) for key, slots in groups.items() for slot in slots]
    slots = make_df(spark, rows, "key string, slot int")
    counts = slots.groupBy("key").agg(
        count_distinct_slots(col("slot"), 130).alias("slots")
    )
    assert to_sorted_tuples(counts) == [("all", 130), ("ends", 6), ("none", 0)]
