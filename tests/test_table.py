from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import product
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from gridshift.sources import table as table_module
from gridshift.sources.storage import Folder
from gridshift.sources.table import Table
from tests.compare import list_data_files, to_sorted_tuples
from tests.failures import SimulatedCrash, crash_before_commit
from tests.rows import days, make_df

MON, TUE = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "day", cluster_by=["id"])


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "day date, id int")


def test_table_does_not_exist_before_first_write(table, rows):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.append(rows()) == 0
    assert table.read().dtypes == rows().dtypes
    assert table.read().isEmpty()


def test_append_adds_rows_and_replace_overwrites_table(table, rows):
    assert table.append(rows((MON, 1), (TUE, 2))) == 2
    table.append(rows((MON, 1)))
    snapshot_df = table.read()
    table.replace(rows((TUE, 3)))
    assert to_sorted_tuples(table.read()) == [(TUE, 3)]
    assert to_sorted_tuples(snapshot_df) == [(MON, 1), (MON, 1), (TUE, 2)]


def test_writes_one_sorted_file_per_partition(table, rows):
    table.append(rows((MON, 3), (TUE, 9), (MON, 1), (MON, 2)).repartition(4))
    files = [
        (f.parent.name, pq.read_table(f)["id"].to_pylist())
        for f in list_data_files(table.path)
    ]
    assert sorted(files) == [("day=2024-01-01", [1, 2, 3]), ("day=2024-01-02", [9])]


def test_many_small_partitions_are_written_by_multiple_tasks(table, rows):
    table.append(rows(*product(days(MON, 40), range(100))))
    assert len({file.name for file in list_data_files(table.path)}) > 1


def test_replace_partitions_preserves_files_of_other_partitions(table, rows):
    table.append(rows((MON, 1), (TUE, 2)))
    monday_files = table.read([MON]).inputFiles()
    table.replace_partitions(rows((TUE, 3)))
    assert to_sorted_tuples(table.read()) == [(MON, 1), (TUE, 3)]
    assert to_sorted_tuples(table.read_last_write()) == [(TUE, 3)]
    assert table.read([MON]).inputFiles() == monday_files
    unused_names = [Path(path).name for path in table.unused_paths()]
    assert unused_names == ["day=2024-01-02", "000000001.json"]


@pytest.mark.parametrize(
    "write", [Table.append, Table.replace, Table.replace_partitions]
)
def test_crash_before_commit_leaves_rows_and_metadata_unchanged(table, rows, write):
    table.append(rows((MON, 1)), batch=1)
    with pytest.raises(SimulatedCrash), crash_before_commit(table):
        write(table, rows((MON, 2)), batch=2)
    assert (to_sorted_tuples(table.read()), table.mark("batch")) == ([(MON, 1)], 1)


def test_concurrent_writer_that_commits_second_fails(table, rows, monkeypatch):
    original_write_files = table_module.write_files

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        table.append(rows((MON, 1)))
        return original_write_files(*args)

    monkeypatch.setattr(table_module, "write_files", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(rows((TUE, 2)))
    assert to_sorted_tuples(table.read()) == [(MON, 1)]


def test_rewrite_from_stale_snapshot_does_not_overwrite_newer_commit(table, rows):
    table.append(rows((MON, 1)))
    pinned_table = table.pinned()
    table.append(rows((TUE, 2)))
    with pytest.raises(FileExistsError):
        pinned_table.replace(pinned_table.read())
    assert to_sorted_tuples(table.read()) == [(MON, 1), (TUE, 2)]


def test_schema_evolution_allows_new_and_missing_columns_but_rejects_type_changes(
    table, rows
):
    table.append(rows((MON, 1)))
    table.append(rows((TUE, 2)).withColumnRenamed("id", "extra"))
    assert to_sorted_tuples(table.read()) == [(MON, 1, None), (TUE, None, 2)]
    with pytest.raises(ValueError, match="can't change its type"):
        table.append(rows((MON, 1)).withColumn("id", lit("one")))


def test_adopt_registers_external_files_without_copying_or_deleting_them(
    table, rows, tmp_path
):
    external_path = tmp_path / "existing"
    rows((MON, 1), (TUE, 2)).write.parquet(str(external_path))
    files = list_data_files(external_path)
    table.adopt(str(external_path), rows().schema)
    assert not list_data_files(table.path)

    table.append(rows((TUE, 3)))
    assert to_sorted_tuples(table.read([TUE])) == [(TUE, 2), (TUE, 3)]
    with pytest.raises(ValueError, match="outside partition folders"):
        table.replace_partitions(rows((TUE, 4)))
    with pytest.raises(FileExistsError):
        table.adopt(str(external_path), rows().schema)

    table.replace(rows((MON, 5)))
    assert to_sorted_tuples(table.read()) == [(MON, 5)]
    assert list_data_files(external_path) == files


def test_version_log_pages_and_entries_stay_bounded_across_appends(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "_PAGE_VERSIONS", 3)
    for row_id in range(1, 11):
        table.append(rows((MON if row_id % 2 else TUE, row_id)))
    pages = list(Path(table.path, "_versions").iterdir())
    assert max(len(list(page.glob("*.json"))) for page in pages) == 3
    versions = [file.read_text() for page in pages for file in page.glob("*.json")]
    assert max(version.count("write=") for version in versions) == 3
    assert to_sorted_tuples(table.read(), "id") == [
        (row_id,) for row_id in range(1, 11)
    ]
    assert to_sorted_tuples(table.read(after=7), "id") == [(8,), (9,), (10,)]
    assert {int(Path(path).stem) for path in table.unused_paths()} == {1, 3, 4, 6, 7, 9}

    table.replace_partitions(rows((MON, 0)))
    assert to_sorted_tuples(table.read(), "id") == [
        (row_id,) for row_id in range(0, 11, 2)
    ]


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    def try_commit(writer_id):
        folder = Folder(spark, str(tmp_path))
        start_barrier.wait()
        try:
            folder.create_text("version.json", str(writer_id))
        except FileExistsError:
            return None
        return str(writer_id)

    start_barrier = Barrier(8)
    with ThreadPoolExecutor(8) as pool:
        successful_writers = list(filter(None, pool.map(try_commit, range(8))))
    assert successful_writers == [(tmp_path / "version.json").read_text()]
