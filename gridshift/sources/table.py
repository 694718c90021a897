"""Partitioned Parquet tables with atomic commits.

Spark's native overwrite deletes the old files before writing the new ones, and an append exposes
its files one at a time, so a failed job can leave a table inconsistent. Instead, each write goes
to a new folder and is committed by a small version file that lists the active folders::

    raw_points/write=w2-3f9c.../ingestion_date=2026-12-31/part-00000.parquet
    raw_points/_versions/000000/000000002.json

The version log is paginated. An append lists and copies metadata only from its own page and links
to the previous page, so its cost does not grow with the table's history.

Files are never overwritten or deleted. A table supports one writer at a time; if two writes
overlap, the second to commit fails and leaves the table unchanged (see ``Folder.create_text``
for object stores).
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gridshift.session import tune_for_partitioned_tables
from gridshift.sources.storage import Folder, empty_dataframe, write_files

_PAGE_VERSIONS = 256


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict[str, Any] | None = None
    adopted_path: str | None = None
    kept_folders: list[str] = field(default_factory=list)
    new_folders: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)
    continues: int | None = None
    new_nulls: dict[str, int] = field(default_factory=dict)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_version_number(folder: str) -> int:
    return int(folder.removeprefix("write=w").partition("-")[0])


def _version_file_path(number: int) -> str:
    return f"{number // _PAGE_VERSIONS:06d}/{number:09d}.json"


@dataclass(frozen=True)
class Table:
    """A versioned table, optionally partitioned by a date or simple string and sorted within files.

    Every write returns its row count and may set ``marks``: small JSON metadata values, such as
    the last applied batch, that are committed atomically with the data. A restarted job uses them
    to determine exactly where to resume.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    count_nulls_in: Sequence[str] = ()
    _pinned: _Version | None = field(default=None, repr=False)
    _rebalance: bool = field(default=True, repr=False)

    def pinned(self) -> Self:
        """Return the table pinned to its current version, for a single read-modify-write.

        The write fails if another has committed in the meantime, which prevents lost updates.
        """
        return replace(self, _pinned=self._current())

    def unshuffled(self) -> Self:
        """Return the table with rebalancing on write disabled.

        Use this when tasks are already balanced and each holds only a few table partitions.
        """
        return replace(self, _rebalance=False)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.writes() > 0

    def writes(self) -> int:
        """Return the number of committed writes."""
        return self._current().number

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last committed value of a metadata key, or ``default`` if it is unset."""
        return self._current().marks.get(name, default)

    def read(
        self, partitions: Collection[object] | None = None, after: int = 0
    ) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame.

        ``partitions`` limits the read to those partition values, and ``after`` to writes after
        that version number. Pruned folders are never listed.
        """
        version = self._current()
        folders = [
            folder
            for folder in self._folders(version)
            if _parse_version_number(folder) > after
        ]
        if partitions is not None:
            requested = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in requested
            ]
        rows = self._scan(version, folders)
        if version.adopted_path is None or after:
            return rows
        external_df = self.spark.read.schema(rows.schema).parquet(version.adopted_path)
        if partitions is not None:
            external_df = external_df.filter(col(self.partition_by).isin(*partitions))
        return rows.unionByName(external_df)

    def read_last_write(self) -> DataFrame:
        """Read only the rows stored by the latest write."""
        version = self._current()
        return self._scan(version, version.new_folders)

    def nulls_of_last_write(self) -> dict[str, int]:
        """Return the latest write's null count for each column in ``count_nulls_in``."""
        return self._current().new_nulls

    def partitions_of(self, rows: DataFrame) -> list[object]:
        """Collect the distinct partition values in ``rows``, one per output folder."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def adopt(self, parquet_path: str, schema: StructType) -> None:
        """Initialize the table from existing Parquet files, read in place without copying."""
        if self.exists():
            raise FileExistsError(f"{self.path} has been written already")
        self._commit(
            _Version(number=1, schema=schema.jsonValue(), adopted_path=parquet_path)
        )

    def append(self, rows: DataFrame, **marks: Any) -> int:
        """Append ``rows`` to the table."""
        version, row_count = self._stage(self._current(), rows, marks)
        self._commit(version)
        return row_count

    def replace(self, rows: DataFrame, **marks: Any) -> int:
        """Replace the table's contents with ``rows``."""
        current = self._current()
        version, row_count = self._stage(
            _Version(current.number, marks=current.marks), rows, marks
        )
        self._commit(version)
        return row_count

    def replace_partitions(self, rows: DataFrame, **marks: Any) -> int:
        """Replace the partitions present in ``rows``, leaving all others untouched."""
        current = self._current()
        if self.partition_by is None or current.adopted_path is not None:
            raise ValueError(
                f"{self.path} has rows outside partition folders of its own"
            )
        version, row_count = self._stage(current, rows, marks)
        replaced = {_parse_partition_value(folder) for folder in version.new_folders}
        retained = [
            name
            for name in self._folders(current)
            if _parse_partition_value(name) not in replaced
        ]
        self._commit(replace(version, kept_folders=retained, continues=None))
        return row_count

    def unused_paths(self) -> list[str]:
        """List paths orphaned by superseded or incomplete writes, for storage retention to remove.

        In-progress writes are included, so only delete paths older than the longest job runtime.
        """
        current = self._current()
        version_files = (
            f"_versions/{_version_file_path(version.number)}"
            for version in self._chain(current)
        )
        referenced_paths = {*self._folders(current), *version_files}
        write_dirs = Folder(self.spark, self.path).names()
        paths = [
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        ]
        for page in self._versions().names():
            paths += (
                f"_versions/{page}/{name}" for name in self._versions(page).names()
            )
        return [f"{self.path}/{path}" for path in paths if path not in referenced_paths]

    def _versions(self, page: str = "") -> Folder:
        return Folder(self.spark, f"{self.path}/_versions/{page}")

    def _load(self, version_path: str) -> _Version:
        return _Version(**json.loads(self._versions().read_text(version_path)))

    def _current(self) -> _Version:
        if self._pinned is not None:
            return self._pinned
        for page in reversed(self._versions().names()):
            if names := self._versions(page).names():
                return self._load(f"{page}/{names[-1]}")
        return _Version()

    def _chain(self, version: _Version) -> Iterator[_Version]:
        yield version
        while version.continues:
            yield (version := self._load(_version_file_path(version.continues)))

    def _folders(self, version: _Version) -> list[str]:
        return [
            name
            for v in self._chain(version)
            for name in v.kept_folders + v.new_folders
        ]

    def _commit(self, version: _Version) -> None:
        page, name = _version_file_path(version.number).split("/")
        self._versions(page).create_text(name, json.dumps(asdict(version)))

    def _stage(
        self, base: _Version, rows: DataFrame, marks: dict
    ) -> tuple[_Version, int]:
        """Write ``rows`` on top of ``base``; return the uncommitted version and the row count."""
        if base.schema is not None:
            rows = self._conform(rows, StructType.fromJson(base.schema))
        number = base.number + 1
        write_dir = f"write=w{number}-{uuid.uuid4().hex}"
        layout = [self.partition_by] if self.partition_by else [], self.cluster_by
        path = f"{self.path}/{write_dir}"
        null_count_cols = self.count_nulls_in
        write_stats = write_files(
            rows, path, "parquet", *layout, null_count_cols, self._rebalance
        )
        starts_new_page = number % _PAGE_VERSIONS == 0 and base.schema is not None
        version = _Version(
            number=number,
            schema=rows.schema.jsonValue(),
            adopted_path=base.adopted_path,
            kept_folders=(
                [] if starts_new_page else base.kept_folders + base.new_folders
            ),
            new_folders=self._folders_of(write_dir),
            marks={**base.marks, **marks},
            continues=base.number if starts_new_page else base.continues,
            new_nulls=write_stats.nulls,
        )
        return version, write_stats.rows

    def _conform(self, rows: DataFrame, table_schema: StructType) -> DataFrame:
        """Align to the schema: allow new columns, null-fill missing ones, reject type changes."""
        dtypes = dict(rows.dtypes)
        for column in table_schema:
            if column.name not in dtypes:
                rows = rows.withColumn(column.name, lit(None).cast(column.dataType))
            elif dtypes[column.name] != column.dataType.simpleString():
                raise ValueError(
                    f"{column.simpleString()} in {self.path} can't change its type"
                )
        return rows.select(
            *table_schema.names,
            *(name for name in dtypes if name not in table_schema.names),
        )

    def _folders_of(self, write_dir: str) -> list[str]:
        if self.partition_by is None:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in Folder(self.spark, f"{self.path}/{write_dir}").names()
        ]

    def _scan(self, version: _Version, folders: list[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(version.schema)
        if not folders:
            return empty_dataframe(self.spark, schema)
        if version.new_folders and set(version.new_folders) <= set(folders):
            # Pass the latest write's root folder to avoid a separate lookup for each partition.
            write_dir = version.new_folders[0].partition("/")[0]
            folders = [
                write_dir,
                *(folder for folder in folders if not folder.startswith(write_dir)),
            ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        tune_for_partitioned_tables(self.spark)
        rows = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return rows.select(*schema.names)
