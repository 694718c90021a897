"""The eight input tables and their explicit schemas. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridshift.session import POINT_SPLIT_BYTES, get_split_bytes, tune_for_points
from gridshift.sources.storage import is_file, read_in_splits, get_stored_bytes

RAW_FIELDS = {
    "filter_id": "bigint",
    "region": "string",
    "resolution": "string",
    "timestamp_ms": "bigint",
    "value": "double",
    "ingestion_date": "date",
    "fetched_at": "timestamp",
}
RAW_COLUMNS = tuple(RAW_FIELDS)
REQUIRED_COLUMNS = tuple(name for name in RAW_FIELDS if name != "value")

_RAW_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in RAW_FIELDS.items())

SCHEMAS = {
    "raw_points": _RAW_SCHEMA,
    "provisional_points": _RAW_SCHEMA,
    "series_catalog": (
        "filter_id bigint, filter_name_de string, filter_name_en string, category string"
    ),
    "fetch_runs": (
        "run_id bigint, run_kind string, filter_id bigint, region string, resolution string, "
        "start_date date, end_date date, started_at timestamp"
    ),
    "index_responses": (
        "run_id bigint, filter_id bigint, region string, resolution string, "
        "http_status int, payload string, fetched_at timestamp"
    ),
    "bucket_responses": (
        "run_id bigint, filter_id bigint, region string, resolution string, bucket_ms bigint, "
        "http_status int, payload string, fetched_at timestamp"
    ),
    "landing_files": "file_id bigint, file_path string, landed_at timestamp, content string",
    "study_settings": (
        "study_id bigint, region string, cutoff_date date, start_date date, end_date date"
    ),
}

# Maximum input per core in each micro-batch while a stream processes a backlog.
_BATCH_BYTES_PER_CORE = 256 * 1024**2


@dataclass(frozen=True)
class Dataset:
    """A directory of input tables, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path_of(self, name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read one of the tables in ``SCHEMAS``.

        Staging sorts all points in a task, which takes many times their size on disk. Point tables
        are therefore read in small splits even if the session is configured for larger ones.
        """

        def scan(session: SparkSession) -> DataFrame:
            return session.read.schema(SCHEMAS[name]).parquet(self.path_of(name))

        max_split_bytes = min(self._size_tasks(name), get_split_bytes(self.spark))
        if SCHEMAS[name] == _RAW_SCHEMA and max_split_bytes > POINT_SPLIT_BYTES:
            return read_in_splits(self.spark, POINT_SPLIT_BYTES, scan)
        return scan(self.spark)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, including files added later."""
        self._size_tasks(name)
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(SCHEMAS[name])
        path = self.path_of(name)
        if is_file(self.spark, path):
            # The file stream source rejects a single file's path but accepts a matching glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)

    def _size_tasks(self, name: str) -> int:
        """Tune the session for the table and return its size on disk in bytes."""
        size_bytes = get_stored_bytes(self.spark, self.path_of(name))
        tune_for_points(self.spark, size_bytes)
        return size_bytes

    @property
    def raw_points(self) -> DataFrame:
        """The append-only raw table: one row per point per load."""
        return self.read("raw_points")

    @property
    def catalog(self) -> DataFrame:
        """The lookup table of series ids, with their names and categories."""
        return self.read("series_catalog")

    @property
    def bucket_responses(self) -> DataFrame:
        """The stored API responses, each containing a week or a year of points."""
        return self.read("bucket_responses")

    @property
    def uploads(self) -> DataFrame:
        """The JSON Lines files in the landing area: one row per upload."""
        return self.read("landing_files")

    @property
    def studies(self) -> DataFrame:
        """The saved before/after studies, each with its region and dates."""
        return self.read("study_settings")
