"""Factories for building synthetic input table rows in tests."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from typing import NamedTuple
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridshift.sources.dataset import SCHEMAS

LIGNITE = 1223
NUCLEAR = 1224
WIND = 4067
SOLAR = 4068
STORAGE = 4070
GAS = 4071
LOAD, HOME_PRICE, BASELINE_PRICE = 410, 4169, 254
CUTOFF = date(2023, 4, 15)
HOUR_MS = 3_600_000

CATALOG = [
    (BASELINE_PRICE, "Preis West", "Price, west", "price"),
    (LOAD, "Last", "Load", "consumption"),
    (LIGNITE, "Flözkraft", "Seam plants", "generation_fossil"),
    (NUCLEAR, "Meiler", "Reactors", "generation_nuclear"),
    (WIND, None, "Turbines", "generation_renewable"),
    (SOLAR, "Module", "Panels", "generation_renewable"),
    (STORAGE, 'Becken "oben"', "Basins", "generation_other"),
    (HOME_PRICE, "Preis Heimat", "Price, home", "price"),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Point(NamedTuple):
    filter_id: int
    region: str
    resolution: str
    timestamp_ms: int
    value: float | None
    ingestion_date: date
    fetched_at: datetime


def midnight_ms(day: date | str, timezone: str = "Europe/Berlin") -> int:
    """Return local midnight on the given date as epoch milliseconds."""
    midnight = datetime.combine(
        date.fromisoformat(str(day)), time(), ZoneInfo(timezone)
    )
    return int(midnight.timestamp()) * 1000


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def days(start_date: date, count: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(count)]


def point(
    at: date | str | int,
    value: float | None,
    filter_id: int = WIND,
    region: str = "DE",
    resolution: str = "day",
    fetched: str = "2024-01-01 00:00",
    ingested: str | None = None,
) -> Point:
    """Build a raw row; ``at`` is a date (midnight in the market time zone) or epoch milliseconds."""
    return Point(
        filter_id,
        region,
        resolution,
        at if isinstance(at, int) else midnight_ms(at),
        None if value is None else float(value),
        parse_utc(ingested or fetched).date(),
        parse_utc(fetched),
    )


def to_json_line(row: Point, without: str | None = None, **overrides: object) -> str:
    """Serialize a raw row as a JSON line, optionally omitting a field or overriding values."""
    fields = {name: value for name, value in row._asdict().items() if name != without}
    return json.dumps(fields | overrides, default=lambda dt: dt.isoformat())


def make_upload(
    file_id: int,
    content: str,
    day: str = "2026-12-30",
    filter_id: int | str = WIND,
    region: str = "DE",
    until: str | None = None,
    landed: str = "2026-12-31 12:00",
) -> tuple:
    partition_path = f"raw/filter={filter_id}/region={region}/resolution=day/dt={day}"
    return (
        file_id,
        f"{partition_path}/{day}_{until or day}.jsonl",
        parse_utc(landed),
        content,
    )


def make_fetch_run(
    run_id: int,
    start_date: str | None,
    end_date: str | None,
    run_type: str = "backfill",
    filter_id: int | None = WIND,
    resolution: str = "day",
    started: str = "2024-01-01 00:00",
) -> tuple:
    dates = (day and date.fromisoformat(day) for day in (start_date, end_date))
    return run_id, run_type, filter_id, "DE", resolution, *dates, parse_utc(started)


def index(
    run_id: int,
    timestamps: list | str | None,
    status: int = 200,
    filter_id: int = WIND,
    resolution: str = "day",
) -> tuple:
    """Build an index response row from a list of bucket timestamps or a raw payload string."""
    payload = (
        json.dumps({"timestamps": timestamps})
        if isinstance(timestamps, list)
        else timestamps
    )
    return (
        run_id,
        filter_id,
        "DE",
        resolution,
        status,
        payload,
        parse_utc("2024-01-01 00:00"),
    )


def make_bucket_response(
    run_id: int,
    bucket_ms: int,
    items: list | str | None,
    status: int = 200,
    filter_id: int = WIND,
    resolution: str = "day",
    fetched: str = "2024-01-01 00:00",
) -> tuple:
    """Build a bucket response row from a list of series items or a raw payload string."""
    payload = json.dumps({"series": items}) if isinstance(items, list) else items
    return (
        run_id,
        filter_id,
        "DE",
        resolution,
        bucket_ms,
        status,
        payload,
        parse_utc(fetched),
    )


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    columns = (column.split() for column in SCHEMAS.get(schema, schema).split(","))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "raw_points"
) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def add_file(data_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to a dataset table as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, table),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_dataset(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a complete dataset. The catalog defaults to ``CATALOG``; other omitted tables are empty."""
    tables = {"series_catalog": CATALOG, **tables}
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)
