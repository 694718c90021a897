"""Hash aggregate sizes and shuffle row counts of the jobs, measured on synthetic data."""

from statistics import fmean

import pytest
from pyspark.sql.functions import count

from gridshift import PHASE_OUT
from gridshift.models import regimes
from gridshift.operators import sequences
from gridshift.plans import marts, staging
from gridshift.registry import QUERIES
from gridshift.session import tune_for_points
from gridshift.sources import jsonl
from gridshift.sources.dataset import Dataset
from gridshift.streaming.marts import DailyRollup
from gridshift.streaming.monitors import RevisionAlerts
from tests.compare import to_sorted_tuples
from tests.rows import (
    CATALOG,
    CUTOFF,
    days,
    make_df,
    to_json_line,
    point,
    make_fetch_run,
    write_dataset,
)
from tests.shuffles import shuffles_without_broadcasts

DATES = days(CUTOFF.replace(year=2022), 500)
POINTS = [
    point(day, 1 + filter_id + offset, filter_id)
    for filter_id, *_ in CATALOG
    for offset, day in enumerate(DATES)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    studies = [(1, "DE", CUTOFF, DATES[0], DATES[-1])]
    return write_dataset(
        tmp_path_factory.mktemp("full"), raw_points=POINTS, study_settings=studies
    )


@pytest.fixture
def many_tasks(spark):
    """Return a session with AQE disabled, so even small tables are spread over many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_executed_operators(df, node_name):
    """Execute the DataFrame and return the physical operators with the given node name."""

    def walk_plan(node):
        yield node
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return [node for node in walk_plan(plan) if node.nodeName() == node_name]


def max_hash_aggregate_rows(df):
    """Return the output row count of the largest hash aggregate, summed over its tasks."""
    aggregates = get_executed_operators(df, "HashAggregate")
    return max(node.metrics().apply("numOutputRows").value() for node in aggregates)


def test_merit_order_hash_aggregate_has_one_row_per_day(many_tasks, data_dir):
    assert max_hash_aggregate_rows(
        QUERIES["merit_order_curve"](many_tasks, data_dir)
    ) == len(DATES)


def test_droughts_hash_aggregate_has_one_row_per_day(many_tasks, data_dir):
    assert max_hash_aggregate_rows(
        QUERIES["renewable_droughts"](many_tasks, data_dir)
    ) == len(DATES)


def test_revision_alerts_shuffle_initial_batch_once(spark, data_dir, warehouse):
    batch_df = Dataset(spark, data_dir).raw_points
    job = RevisionAlerts(warehouse)
    with shuffles_without_broadcasts(spark) as shuffle_row_counts:
        job.apply(job.prepare(batch_df), 0)
    assert len(POINTS) <= sum(shuffle_row_counts) < 1.1 * len(POINTS)
    state_counts = job.state.read().agg(
        *map(count, ("first", "latest", "min_value", "max_value"))
    )
    assert tuple(state_counts.head()) == (len(POINTS), 0, 0, 0)


def test_stuck_values_hash_aggregate_skips_non_repeating_values(many_tasks, data_dir):
    assert max_hash_aggregate_rows(
        QUERIES["stuck_values"](many_tasks, data_dir)
    ) == 2 * len(CATALOG)


def test_daily_rollup_shuffles_once_per_table(spark, data_dir, warehouse):
    job = DailyRollup(warehouse)
    with shuffles_without_broadcasts(spark) as shuffle_row_counts:
        job.apply(job.prepare(Dataset(spark, data_dir).raw_points), 0)
    assert sum(shuffle_row_counts) < 2.1 * len(POINTS)
    assert job.result().count() == len(POINTS)


def test_duplicate_load_audit_shuffles_each_row_once(spark, tmp_path):
    data_dir = write_dataset(tmp_path, raw_points=POINTS + POINTS[:7])
    with shuffles_without_broadcasts(spark) as shuffle_row_counts:
        audit = QUERIES["duplicate_load_audit"](spark, data_dir).collect()
    count_columns = ("repeat_rows", "new_rows", "confirmed_rows")
    assert [sum(row[name] for row in audit) for name in count_columns] == [
        7,
        len(POINTS),
        0,
    ]
    assert sum(shuffle_row_counts) < 1.1 * len(POINTS)


@pytest.mark.parametrize("rows", [7, 30])
def test_rolling_mean_sums_full_frames_only_at_block_boundaries(many_tasks, rows):
    values = [
        1e30 if index == 40 else None if index == 90 else index / 7
        for index in range(150)
    ]
    points = make_df(many_tasks, map(point, DATES, values))
    means = sequences.with_rolling_mean(points, rows)
    full_frame_spec = f"RowFrame, {1 - rows}, currentrow"
    windows = [
        node.windowExpression().toString()
        for node in get_executed_operators(means, "Window")
    ]
    assert sum(full_frame_spec in window for window in windows) == 1

    frames = (values[max(0, end - rows) : end] for end in range(1, len(values) + 1))
    expected = [
        fmean(value for value in frame if value is not None) for frame in frames
    ]
    actual = [row.rolling_mean for row in means.orderBy("timestamp_ms").collect()]
    assert actual == pytest.approx(expected, rel=1e-12)


def test_season_matched_delta_hash_aggregate_has_one_row_per_series(
    many_tasks, data_dir
):
    assert max_hash_aggregate_rows(
        QUERIES["season_matched_delta"](many_tasks, data_dir)
    ) == len(CATALOG)


def test_daily_mixes_hash_aggregate_has_one_row_per_day(many_tasks, data_dir):
    dataset = Dataset(many_tasks, data_dir)
    mixes = regimes.compute_daily_mixes(
        staging.daily_values(dataset.raw_points), dataset.catalog
    )
    assert max_hash_aggregate_rows(mixes) == len(DATES)


def test_study_comparison_hash_aggregate_has_one_row_per_tile(many_tasks, data_dir):
    assert (
        max_hash_aggregate_rows(QUERIES["study_comparison"](many_tasks, data_dir))
        < len(POINTS) / 5
    )


def test_mix_hash_aggregate_has_one_row_per_source_and_window(many_tasks, data_dir):
    dataset = Dataset(many_tasks, data_dir)
    clean_df = staging.clean_points(dataset.raw_points).coalesce(1)
    generation = marts.regional_generation(clean_df, dataset.catalog, PHASE_OUT)
    mix = marts.window_averages(generation, PHASE_OUT)
    assert max_hash_aggregate_rows(mix) == mix.count()
    day_counts = set(to_sorted_tuples(mix, "comparison_window", "days_in_period"))
    assert day_counts == {("year_before", 365), ("year_after", len(DATES) - 365)}


def test_small_landing_files_are_packed_into_one_partition(many_tasks, tmp_path):
    many_tasks.conf.set("spark.sql.files.minPartitionNum", "1")
    tune_for_points(many_tasks)
    for index, row in enumerate(POINTS[:100]):
        (tmp_path / f"{index}.jsonl").write_text(to_json_line(row))
    lines = jsonl.read_folder_lines(many_tasks, str(tmp_path))
    assert lines.rdd.getNumPartitions() == 1
    assert lines.select("file_id").distinct().count() == 100


def test_parsing_without_filters_gives_same_rows_without_generate_node(many_tasks):
    row = POINTS[0]
    # The invalid lines are synthetic test data.
    texts = [
        to_json_line(row),
        to_json_line(row, note=1),
        to_json_line(row)[:-1],
        to_json_line(row, value="x"),
        "{}",
    ]
    lines = make_df(many_tasks, [(text,) for text in texts], "line string")
    parsed_df = jsonl.parse_lines(lines, for_filters=False)
    assert not get_executed_operators(parsed_df, "Generate")
    assert to_sorted_tuples(parsed_df) == to_sorted_tuples(jsonl.parse_lines(lines))
