"""End-to-end tests that run the CLI commands in typical workflow order."""

import shlex
from datetime import date

from gridshift import cli
from gridshift.registry import QUERIES
from gridshift.sources import catalog_csv
from gridshift.streaming.monitors import LoadMonitor
from gridshift.warehouse import layout
from gridshift.warehouse.layout import Warehouse
from tests import odd_tables
from tests.compare import assert_same_rows, run_sql_file, to_sorted_tuples
from tests.rows import (
    BASELINE_PRICE,
    CUTOFF,
    HOME_PRICE,
    to_json_line,
    midnight_ms,
    point,
    write_dataset,
)


def gridshift(command: str) -> int:
    return cli.main(shlex.split(command))


def test_list_prints_one_line_per_query(capsys):
    assert gridshift("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_fetch_load_and_build(odd, warehouse, tmp_path, capsys):
    fetch_args = f"--data {odd.folder} --first-day 2023-04-14 --last-day 2023-04-14 --id {HOME_PRICE}"
    gridshift(f"preview {fetch_args}")
    assert str(midnight_ms(CUTOFF)) in capsys.readouterr().out

    catalog_csv.write_catalog(odd.catalog, f"{tmp_path}/lookup")
    gridshift(f"load-catalog --csv {tmp_path}/lookup --warehouse {warehouse.root}")
    gridshift(f"fetch {fetch_args} --landing {tmp_path}/landing")
    gridshift(f"load --landing {tmp_path}/landing --warehouse {warehouse.root}")
    assert gridshift(f"build --warehouse {warehouse.root} --cutoff 2023-05-01") == 0
    prices_df = warehouse.table_of(layout.DAILY_PRICES).read()
    assert to_sorted_tuples(prices_df, "de_avg_price_eur_mwh", "phaseout_period") == [
        (22.5, "before")
    ]
    assert gridshift(f"test --warehouse {warehouse.root}") == 1

    query = "SELECT price_area FROM daily_prices_base JOIN clean_points USING (filter_id, date)"
    gridshift(f"sql '{query}' --warehouse {warehouse.root}")
    assert "Price, home" in capsys.readouterr().out


def test_daily_refresh_loads_only_its_run_date(spark, warehouse, tmp_path):
    raw_rows = [point(CUTOFF, 1, HOME_PRICE), point(CUTOFF, 2, BASELINE_PRICE)]
    data_dir = write_dataset(
        tmp_path / "data",
        **odd_tables.make_edge_case_tables() | {"raw_points": raw_rows},
    )
    common_args = f"--data {data_dir} --warehouse {warehouse.root}"
    mart = warehouse.table_of(layout.DAILY_PRICES)

    gridshift(f"init {common_args}")
    gridshift(f"refresh {common_args}")
    assert to_sorted_tuples(mart.read(), "de_fr_price_spread") == [(-1.0,)]
    gridshift(f"refresh {common_args} --run-date 2023-04-14")
    assert to_sorted_tuples(mart.read(), "de_fr_price_spread") == [(20.5,)]
    assert gridshift(f"test --warehouse {warehouse.root}") == 0

    gridshift(f"refresh-prices --warehouse {warehouse.root}")
    assert to_sorted_tuples(warehouse.incremental_prices.read(), "de_mean") == [(22.5,)]


def test_scheduled_file_and_direct_loads_match(odd, warehouse, tmp_path):
    run_date_arg = "--run-date 2023-04-14"
    gridshift(f"land --data {odd.folder} --landing {tmp_path}/landing {run_date_arg}")
    gridshift(
        f"load-landed --landing {tmp_path}/landing --warehouse {warehouse.root} {run_date_arg}"
    )
    landed_rows = to_sorted_tuples(
        warehouse.raw.read(), "filter_id", "timestamp_ms", "value"
    )
    assert (HOME_PRICE, midnight_ms(CUTOFF), 22.5) in landed_rows

    gridshift(
        f"stream-landed --landing {tmp_path}/landing --warehouse {tmp_path}/streamed"
    )
    streamed_df = Warehouse(odd.spark, f"{tmp_path}/streamed").raw.read()
    assert (
        to_sorted_tuples(streamed_df, "filter_id", "timestamp_ms", "value")
        == landed_rows
    )

    exit_code = gridshift(
        f"load-runs --data {odd.folder} --warehouse {tmp_path}/direct {run_date_arg}"
    )
    direct_df = Warehouse(odd.spark, f"{tmp_path}/direct").raw.read()
    assert to_sorted_tuples(direct_df, "filter_id", "timestamp_ms", "value") == (
        [] if exit_code else landed_rows
    )


def test_load_compact_and_export(odd, warehouse, tmp_path):
    common_args = f"--data {odd.folder} --warehouse {warehouse.root}"
    row_counts = []
    for command in ("backfill", "load-day --run-date 2026-12-30", "catch-up"):
        gridshift(f"{command} {common_args}")
        row_counts.append(warehouse.raw.read().count())
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2]

    gridshift(f"compact --warehouse {warehouse.root}")
    gridshift(f"export --warehouse {warehouse.root} --landing {tmp_path}/export")
    gridshift(f"load --landing {tmp_path}/export --warehouse {tmp_path}/copy")
    reloaded_df = Warehouse(odd.spark, f"{tmp_path}/copy").raw.read()
    assert_same_rows(reloaded_df, warehouse.raw.read().select(reloaded_df.columns))
    assert reloaded_df.count() < row_counts[2]


def test_upsert_targets_are_initialized_from_raw_table(spark, warehouse, tmp_path):
    data_dir = write_dataset(
        tmp_path, raw_points=[point("2023-01-01", 1), point(CUTOFF, 2)]
    )
    gridshift(f"init --data {data_dir} --warehouse {warehouse.root}")
    (tmp_path / "new.jsonl").write_text(
        to_json_line(point(CUTOFF, 3, fetched="2025-01-01"))
    )
    for command in ("upsert", "refresh-generation"):
        gridshift(
            f"{command} --landing {tmp_path}/new.jsonl --warehouse {warehouse.root}"
        )
    for table in (warehouse.latest_points, warehouse.generation_points):
        assert to_sorted_tuples(table.read(), "value") == [(1,), (3,)]


def test_stream_processes_available_data_and_stops(odd, warehouse):
    gridshift(f"stream load_monitor --data {odd.folder} --warehouse {warehouse.root}")
    assert_same_rows(
        LoadMonitor(warehouse).result(), run_sql_file("stream_load_monitor", odd.folder)
    )


def test_query_accepts_study_date_options(odd, tmp_path):
    date_args = "--cutoff 2023-04-02 --start 2023-04-01 --end 2023-04-02"
    gridshift(
        f"query regional_daily_prices --data {odd.folder} {date_args} --output {tmp_path}/out"
    )
    periods = to_sorted_tuples(
        odd.spark.read.parquet(f"{tmp_path}/out"), "date", "phaseout_period"
    )
    assert set(periods) == {(date(2023, 4, 1), "before"), (date(2023, 4, 2), "after")}


def test_query_accepts_as_of_timestamp(odd, tmp_path):
    gridshift(
        f"query points_as_of --data {odd.folder} --as-of 2020-01-01 --output {tmp_path}/out"
    )
    assert set(
        to_sorted_tuples(odd.spark.read.parquet(f"{tmp_path}/out"), "change")
    ) == {("added",)}
