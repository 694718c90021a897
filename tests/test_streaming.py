"""Tests that streaming jobs match the batch SQL across micro-batches, restarts and failures."""

import random
from collections.abc import Callable
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from gridshift import PHASE_OUT
from gridshift.sources import jsonl
from gridshift.sources.dataset import Dataset
from gridshift.sources.table import Table
from gridshift.streaming import ingest, marts, monitors
from gridshift.streaming.job import StreamJob
from gridshift.warehouse.layout import Warehouse
from tests import odd_tables
from tests.compare import (
    assert_same_rows,
    list_data_files,
    run_sql_file,
    to_sorted_tuples,
)
from tests.failures import crash_before_commit
from tests.rows import (
    CATALOG,
    CUTOFF,
    add_file,
    make_bucket_response,
    make_df,
    to_json_line,
    midnight_ms,
    point,
)


def generation_mix(warehouse: Warehouse) -> StreamJob:
    catalog = make_df(warehouse.spark, CATALOG, "series_catalog")
    return marts.GenerationMix(warehouse, catalog, PHASE_OUT)


JOBS: dict[str, tuple[Callable[[Warehouse], StreamJob], str]] = {
    "stream_landing_ingest": (ingest.LandingIngest, "landing_files"),
    "stream_payload_points": (ingest.PayloadPoints, "bucket_responses"),
    "stream_latest_points": (marts.LatestPoints, "raw_points"),
    "stream_daily_rollup": (marts.DailyRollup, "raw_points"),
    "stream_price_spread": (marts.PriceSpread, "raw_points"),
    "stream_generation_mix": (generation_mix, "raw_points"),
    "stream_revision_alerts": (monitors.RevisionAlerts, "raw_points"),
    "stream_series_freshness": (monitors.SeriesFreshness, "raw_points"),
    "stream_load_monitor": (monitors.LoadMonitor, "raw_points"),
}


def crash_after_writes(job: StreamJob) -> StreamJob:
    """Make the job fail after applying a batch but before checkpointing, so Spark replays it."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise ConnectionError("lost before the checkpoint")

    job.apply = apply_and_fail
    return job


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_sql_despite_reordering_restarts_and_replays(
    odd, warehouse, tmp_path, name
):
    make_job, table = JOBS[name]

    def read_stream():
        stream = Dataset(odd.spark, str(tmp_path)).stream(table)
        return jsonl.split_upload_lines(stream) if table == "landing_files" else stream

    rows = odd_tables.make_edge_case_tables()[table]
    random.Random(name).shuffle(rows)
    add_file(tmp_path, table, rows[0::3])
    make_job(warehouse).catch_up(read_stream())

    add_file(tmp_path, table, rows[1::3])
    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        crash_after_writes(make_job(warehouse)).catch_up(read_stream())

    add_file(tmp_path, table, rows[2::3])
    make_job(warehouse).catch_up(read_stream())

    files = list_data_files(warehouse.root)
    assert_same_rows(
        make_job(warehouse).catch_up(read_stream()), run_sql_file(name, odd.folder)
    )
    assert list_data_files(warehouse.root) == files


def test_recovers_from_crash_between_state_and_output_commits(
    spark, warehouse, tmp_path
):
    def catch_up():
        return job.catch_up(Dataset(spark, str(tmp_path)).stream("raw_points"))

    job = marts.DailyRollup(warehouse)
    add_file(tmp_path, "raw_points", [point(CUTOFF, -900), point("2023-01-01", 1)])
    catch_up()
    add_file(tmp_path, "raw_points", [point(CUTOFF, 9, fetched="2025-01-01")])
    with pytest.raises(StreamingQueryException), crash_before_commit(job.output):
        catch_up()
    assert to_sorted_tuples(job.result(), "min_value") == [(-900.0,), (1.0,)]
    assert to_sorted_tuples(catch_up(), "min_value", "negative_points") == [
        (1.0, 0),
        (9.0, 0),
    ]
    assert to_sorted_tuples(job.output.read_last_write(), "date") == [(CUTOFF,)]


def test_payload_deduplication_reads_only_affected_region_group(spark, warehouse):
    def prepare_batch(regions, value):
        _, filter_id, _, *rest = make_bucket_response(
            1, 0, [[midnight_ms(CUTOFF), value]]
        )
        rows = [(1, filter_id, region, *rest) for region in regions]
        return job.prepare(make_df(spark, rows, "bucket_responses"))

    job = ingest.PayloadPoints(warehouse)
    job.apply(prepare_batch([f"GA-{n}" for n in range(40)], 1), 0)
    assert len(job.output.read().inputFiles()) > 8
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        job.apply(prepare_batch(["GA-7"], 1).union(prepare_batch(["GA-7"], 2)), 1)
    assert [len(call.args[1]) for call in read_spy.call_args_list] == [1]
    assert to_sorted_tuples(job.output.read_last_write(), "region", "value") == [
        ("GA-7", 2)
    ]


def test_freshness_is_recomputed_only_for_partitions_with_updated_series(
    spark, warehouse, tmp_path
):
    def ingest_and_get_stale_series(points):
        add_file(tmp_path, "raw_points", points)
        status_df = job.catch_up(Dataset(spark, str(tmp_path)).stream("raw_points"))
        return to_sorted_tuples(status_df.filter("stale"), "filter_id", "region")

    job = monitors.SeriesFreshness(warehouse)
    initial_rows = [
        (filter_id, f"GA-{n}", *point(CUTOFF, 1)[2:])
        for filter_id in (410, 1223)
        for n in range(40)
    ]
    assert ingest_and_get_stale_series(initial_rows) == []
    assert ingest_and_get_stale_series(
        [*initial_rows, (410, "GA-7", *point("2023-05-01", 1)[2:])]
    ) == [(1223, "GA-7")]
    assert len(job.output.read().inputFiles()) > 8
    assert len(job.output.read_last_write().inputFiles()) == 1


def test_rejects_new_checkpoint_for_existing_tables(
    odd, warehouse, tmp_path, monkeypatch
):
    monitors.LoadMonitor(warehouse).catch_up(odd.stream("raw_points"))
    monkeypatch.setattr(monitors.LoadMonitor, "checkpoint", str(tmp_path / "another"))
    with pytest.raises(StreamingQueryException, match="under another checkpoint"):
        monitors.LoadMonitor(warehouse).catch_up(odd.stream("raw_points"))


def test_stream_reads_partitioned_table(odd, warehouse, tmp_path):
    partitioned_dataset = Dataset(odd.spark, str(tmp_path))
    odd.raw_points.write.partitionBy("region").parquet(
        partitioned_dataset.path_of("raw_points")
    )
    counts_df = monitors.LoadMonitor(warehouse).catch_up(
        partitioned_dataset.stream("raw_points")
    )
    assert_same_rows(counts_df, run_sql_file("stream_load_monitor", odd.folder))


def test_landing_files_are_ingested_incrementally(spark, warehouse, tmp_path):
    def write_and_ingest(filter_id, *lines):
        folder = tmp_path / "landing" / f"filter={filter_id}"
        folder.mkdir(parents=True)
        (folder / "points.jsonl").write_text("\n".join(lines))
        stream = jsonl.read_folder_lines(spark, str(folder.parent), streaming=True)
        return to_sorted_tuples(ingest.LandingIngest(warehouse).catch_up(stream))

    first, second = point(CUTOFF, 1), point(CUTOFF, 2)
    assert write_and_ingest("1", to_json_line(first)) == [first]
    # Simulate a truncated upload.
    assert write_and_ingest("2", to_json_line(second), to_json_line(second)[:20]) == [
        first
    ]
    assert write_and_ingest("3", to_json_line(second)) == [first, second]
    ((quarantined_path,),) = to_sorted_tuples(warehouse.quarantine.read(), "file_path")
    assert quarantined_path.endswith("filter=2/points.jsonl")
