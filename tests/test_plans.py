"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest

from gridshift import PHASE_OUT
from gridshift.plans import marts, staging
from gridshift.registry import QUERIES
from gridshift.warehouse import layout

ANALYSIS_QUERIES = [
    name for name, query in QUERIES.items() if "analysis" in query.__module__
]
AUDIT_QUERIES = [
    name for name, query in QUERIES.items() if "audits" in query.__module__
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_staging_deduplicates_before_its_only_shuffle(odd, plan_of):
    plan = plan_of(staging.clean_points(odd.raw_points))
    assert count("Exchange", plan) == 1
    assert plan.index("row_number(), 1, Partial") < plan.index(") Exchange")


def test_mart_filters_are_pushed_down_through_view_to_raw_scan(odd, plan_of):
    clean_df = staging.clean_points(odd.raw_points)
    plan = plan_of(marts.daily_generation(clean_df, odd.catalog, PHASE_OUT))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    for predicate in (
        "In(filter_id",
        "EqualTo(region,DE)",
        "LessThan(timestamp_ms",
        "IsNotNull(value",
    ):
        assert predicate in pushed_filters
    assert (count("Exchange", plan), count("BroadcastHashJoin", plan)) == (1, 1)


def test_date_range_read_prunes_partitions(odd, warehouse, plan_of):
    clean_df = staging.clean_points(odd.raw_points.filter("region = 'FR'"))
    generation = marts.regional_generation(clean_df, odd.catalog, PHASE_OUT)
    published_df = warehouse.publish(layout.REGIONAL_GENERATION, generation)
    plan = plan_of(
        marts.totals_by_source(published_df, date(2023, 4, 1), date(2023, 4, 30))
    )
    assert re.search("PartitionFilters: .*2023-04-01.*2023-04-30", plan)


def test_revision_history_skips_skew_handling_without_hot_keys(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["revision_history"](spark, odd_dir))
    assert (count("Scan", plan), count("Exchange", plan)) == (1, 2)


def test_view_null_checks_filter_before_sort_or_shuffle(odd, plan_of):
    plan = plan_of(layout.CLEAN_POINTS.test(staging.clean_points(odd.raw_points)))
    details = plan[plan.index("\n(1) Scan") :]
    assert details.index("isnull(region") < min(
        details.index(") Sort"), details.index(") Exchange")
    )


@pytest.mark.parametrize("name", ["smoothed_prices"])
def test_job_does_not_rescan_source_after_materializing(spark, odd_dir, name):
    assert not [
        file for file in QUERIES[name](spark, odd_dir).inputFiles() if odd_dir in file
    ]


def test_ramp_rates_use_one_scan_and_no_join(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["ramp_rates"](spark, odd_dir))
    assert count("Scan", plan) == 1
    assert "Join" not in plan


@pytest.mark.parametrize("name", ANALYSIS_QUERIES + AUDIT_QUERIES)
def test_reports_stay_distributed_and_in_the_jvm(spark, odd_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|Python|InArrow", plan
    )


@pytest.mark.parametrize("name", ["study_event_curve", "study_comparison"])
def test_study_ranges_and_tiles_are_not_broadcast(spark, odd_dir, plan_of, name):
    df = QUERIES[name](spark, odd_dir)
    df.collect()
    assert "Broadcast" not in plan_of(df)
