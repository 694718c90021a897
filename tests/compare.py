"""Compare Spark results with DuckDB results, other DataFrames or tuples, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridshift.registry import load_sql


def run_sql_file(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL files against a dataset in DuckDB."""
    return run_statement(load_sql(name), data_dir)


def run_statement(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a dataset's Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as sorted tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    tables = [_as_arrow(actual), _as_arrow(expected)]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    frames = [_to_sorted_pandas(table) for table in tables]
    float_cols = [
        name for name, data_type in expected_schema if pa.types.is_floating(data_type)
    ]
    pd.testing.assert_frame_equal(
        *(f.drop(columns=float_cols) for f in frames), check_exact=True
    )
    pd.testing.assert_frame_equal(
        *(f[float_cols] for f in frames), rtol=1e-9, atol=1e-9
    )
    # pandas converts null floats to NaN, so compare null counts in Arrow.
    assert [tables[0][n].null_count for n in float_cols] == [
        tables[1][n].null_count for n in float_cols
    ]


def list_data_files(path: str | Path) -> set[Path]:
    """Recursively list the Spark part files under a directory."""
    return set(Path(path).rglob("part-*"))


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(date_as_object=False)
