"""Compare the approximate queries with exact counts and ranks."""

import pandas as pd
import pytest

from gridshift.analysis.queries import approx_value_quantiles
from gridshift.audits.queries import approx_distinct_points
from tests.compare import run_sql_file, to_sorted_tuples

pytestmark = pytest.mark.parametrize("dataset", ["odd_dir", "medium_dir"])


def test_approx_distinct_counts_are_within_five_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    raw_points = run_sql_file("dated_points", data_dir).to_pandas()
    raw_points["month"] = [day.replace(day=1) for day in raw_points["ingestion_date"]]
    expected = []
    for filter_id, filter_rows in raw_points.groupby("filter_id"):
        seen = set()
        for month, rows in filter_rows.groupby("month"):
            points = set(
                pd.MultiIndex.from_frame(rows[["region", "resolution", "timestamp_ms"]])
            )
            seen |= points
            estimates = (
                pytest.approx(len(keys), rel=0.05, abs=2) for keys in (points, seen)
            )
            expected.append((filter_id, month, len(rows), *estimates))
    assert to_sorted_tuples(approx_distinct_points(spark, data_dir)) == expected


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    points = run_sql_file("current_points", data_dir).to_pandas()
    groups = points.groupby(["filter_id", "resolution", "phaseout_period"])["value"]
    actual = to_sorted_tuples(approx_value_quantiles(spark, data_dir))
    for row, (key, values) in zip(actual, groups, strict=True):
        assert row[:4] == (*key, len(values))
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[4:], strict=True):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1
