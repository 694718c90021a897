"""Read and write raw points as newline-delimited JSON, the format of the landing area.

Files are partitioned as in ``filter=410/region=DE/resolution=day/dt=2026-12-30``. Each line
contains all seven fields; partition values are used to locate files, never to populate fields.
"""

import os
import re
import uuid
from datetime import date
from urllib.parse import quote_plus

from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    greatest,
    is_variant_null,
    isnotnull,
    least,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    rtrim,
    schema_of_variant,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridshift.domain import SERIES_KEY
from gridshift.functions.evaluation import let_bind, prevent_pushdown
from gridshift.functions.parsing import (
    ISO_DATE_PATTERN,
    iso_date,
    iso_instant,
    parse_json_object,
)
from gridshift.session import tune_for_partitioned_tables
from gridshift.sources.dataset import RAW_COLUMNS, RAW_FIELDS, REQUIRED_COLUMNS, SCHEMAS
from gridshift.sources.named_files import write_named_files
from gridshift.sources.storage import (
    resolve_local_path,
    empty_dataframe,
    read_in_splits,
    write_files,
)

FILE_COLUMNS = ("file_id", "file_path")

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

# Gzip files are not splittable, so a long series is written as multiple files.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
}

# A JSON line is forty times the size of a stored point. Splits sized for points would launch a
# task, and write a file of parsed lines, for roughly every ten thousand lines.
_LINE_SPLIT_BYTES = 128 * 1024**2

_UNSAFE_PARTITION_CHARS = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

# Matches strict JSON with the raw fields in schema order, with one capture group per field.
_STANDARD_LINE_PATTERN = (
    r'\{"filter_id": ?([1-9]\d*), ?"region": ?"([\w-]+)", ?"resolution": ?"(\w+)", ?'
    r'"timestamp_ms": ?([1-9]\d*), ?'
    r'"value": ?(?:null|(-?(?:0|[1-9]\d{0,17})(?:\.\d{1,20})?(?:[eE][+-]?\d\d?)?)), ?'
    rf'"ingestion_date": ?"({ISO_DATE_PATTERN})", ?'
    rf'"fetched_at": ?"({ISO_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?[+-]\d\d:\d\d)"\}}'
)


def write_points(
    points: DataFrame, path: str, compress: bool = False, **extra_partitions: Column
) -> int:
    """Append the points to ``path``, partitioned by series, and return the number of rows written.

    ``extra_partitions`` adds partition columns. An empty series produces no file. ``compress``
    enables gzip; ``read_points`` and ``read_folder_lines`` read both plain and gzipped files.
    """
    partition_cols = ["filter", "region", "resolution", *extra_partitions]
    rows = points.withColumns({"filter": col("filter_id"), **extra_partitions})
    rows = rows.select(*RAW_COLUMNS, "filter", *extra_partitions)
    line = to_json(struct(*RAW_COLUMNS), _JSON_OPTIONS)
    if not compress and (local_path := resolve_local_path(points.sparkSession, path)):
        return _write_to_disk(rows, partition_cols, line, local_path)
    options = _COMPRESSION_OPTIONS if compress else None
    return write_files(
        rows, path, "text", partition_cols, content=line, options=options
    ).rows


def _write_to_disk(
    rows: DataFrame, partition_cols: list[str], line: Column, path: str
) -> int:
    """Write directly to local disk, using the same layout as Spark's text writer.

    On local disks, Spark's writer spawns a process per file and directory. Here each file is
    written atomically, but completed files are not rolled back if the job fails.
    """
    write_id = uuid.uuid4().hex

    def escape_value(value: str | None) -> str:
        escaped = re.sub(
            _UNSAFE_PARTITION_CHARS, lambda match: f"%{ord(match[0]):02X}", value or ""
        )
        return escaped or "__HIVE_DEFAULT_PARTITION__"

    def build_file_path(*values: str | None) -> str:
        segments = (
            f"{name}={escape_value(value)}"
            for name, value in zip(partition_cols, values, strict=True)
        )
        return "/".join(
            [*segments, f"part-{TaskContext.get().partitionId():05d}-{write_id}.txt"]
        )

    tune_for_partitioned_tables(rows.sparkSession)
    os.makedirs(path, exist_ok=True)
    rebalanced_df = rows.hint("rebalance", *partition_cols)
    return write_named_files(
        rebalanced_df, partition_cols, line, build_file_path, path, replace=True
    )


def write_range_files(points: DataFrame, path: str, replace: bool = False) -> int:
    """Write one file per series and UTC date range, and return the number of records written.

    ``points`` must include ``range_start`` and ``range_end``, which determine the file path:
    ``raw/filter=F/region=R/resolution=X/dt=START/START_END.jsonl``. Existing files are
    overwritten only if ``replace`` is set.
    """

    def build_file_path(*values: str | None) -> str:
        encoded = (
            "null" if value is None else quote_plus(value, safe="*") for value in values
        )
        file_path = (
            "raw/filter={0}/region={1}/resolution={2}/dt={3}/{3}_{4}.jsonl".format(
                *encoded
            )
        )
        return file_path.replace("~", "%7E")

    keys = [*SERIES_KEY, "range_start", "range_end"]
    line = to_json(struct(*RAW_COLUMNS), _JSON_OPTIONS)
    return write_named_files(
        points.repartition(*keys), keys, line, build_file_path, path, replace
    )


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read points from files written by ``write_points``.

    A line that does not match the schema fails the job. For external files, use ``parse_lines``,
    which flags invalid lines instead.
    """
    tune_for_partitioned_tables(spark)
    reader = spark.read.schema(SCHEMAS["raw_points"])
    return reader.json(path, mode="FAILFAST", recursiveFileLookup=True)


def extract_partition_value(name: str) -> Column:
    """Extract the value of partition column ``name`` from ``file_path``, or null if absent."""
    return nullif(regexp_extract("file_path", f"(?:^|/){name}=([^/]*)/", 1), lit(""))


def daily_file_date() -> Column:
    """Extract the run date from a daily file's path (``dt=D/D_D.jsonl``); null for other files."""
    pattern = r"/resolution=day/dt=([^/]+)/\1_\1\.jsonl\z"
    return iso_date(regexp_extract("file_path", pattern, 1))


def has_text(col_name: str) -> Column:
    """Return whether the column contains a non-whitespace character."""
    return col(col_name).rlike(r"(?U)\S")


def split_upload_lines(uploads: DataFrame) -> DataFrame:
    """Split uploaded files into non-blank lines: file_id, file_path, line_no and line.

    The lines are repartitioned so that large files are parsed in parallel.
    """
    lines = uploads.select(
        *FILE_COLUMNS, posexplode(split("content", r"\r?\n")).alias("index", "line")
    )
    return (
        lines.filter(has_text("line"))
        .select(*FILE_COLUMNS, (col("index") + 1).alias("line_no"), "line")
        .repartition("file_id", floor(col("line_no") / 256))
    )


def read_folder_lines(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read the non-blank lines of all files under ``path``, with the ``split_upload_lines`` schema.

    ``line_no`` is null because Spark reads large files in splits. A rewritten file gets a new
    ``file_id``.
    """
    value = col("value")
    # rtrim scans the whole line, even if there is nothing to trim.
    line = when(value.endswith("\r"), rtrim(value, lit("\r"))).otherwise(value)

    def scan(session: SparkSession) -> DataFrame:
        reader = session.readStream if streaming else session.read
        text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
        return text_df.filter(has_text("value")).select(
            xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
                "file_id"
            ),
            "_metadata.file_path",
            lit(None).cast("int").alias("line_no"),
            line.alias("line"),
        )

    tune_for_partitioned_tables(spark)
    return scan(spark) if streaming else read_in_splits(spark, _LINE_SPLIT_BYTES, scan)


def read_daily_lines(
    spark: SparkSession, path: str, first: date, last: date
) -> DataFrame:
    """Read any daily files with run dates from ``first`` to ``last`` using ``read_folder_lines``.

    No other files are opened. For a single date, only that date's partitions are listed.
    """
    date_glob = first if first == last else "*"
    pattern = f"{path}/raw/filter=*/region=*/resolution=day/dt={date_glob}/{date_glob}_{date_glob}.jsonl"
    try:
        return read_folder_lines(spark, pattern).filter(
            daily_file_date().between(first, last)
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        schema_ddl = "file_id bigint, file_path string, line_no int, line string"
        return empty_dataframe(spark, StructType.fromDDL(schema_ddl))


def parse_lines(lines: DataFrame, for_filters: bool = True) -> DataFrame:
    """Parse each line, adding the seven raw fields and a rejection ``reason`` (null if valid).

    The reason is 'malformed' (not exactly one JSON object), 'missing_field' (a required field
    is absent or null) or 'bad_type', whichever applies first.

    Nearly all lines use the fetch job's standard format. A regex fast path handles those several
    times faster than a type-checking JSON parser; only the remaining lines fall back to the parser.

    ``for_filters`` blocks predicate pushdown so that downstream filters do not re-parse each line.
    This slows down parsing, so disable it when writing the result unfiltered.
    """
    replacement = "\n".join(
        f"${number}" for number, _ in enumerate(RAW_COLUMNS, start=1)
    )
    parts = split(
        regexp_replace(
            "line", rf"(?s)\A(?:{_STANDARD_LINE_PATTERN}|.*)\z", replacement
        ),
        "\n",
    )
    regex_fields = {
        name: get("parts", index).try_cast(data_type)
        for index, (name, data_type) in enumerate(RAW_FIELDS.items())
    }
    is_standard = least(*map(isnotnull, REQUIRED_COLUMNS))
    valid_record = struct(*RAW_COLUMNS, lit(None).cast("string").alias("reason"))
    variants = parse_json_object(
        col("line"), ", ".join(f"{name}: variant" for name in RAW_COLUMNS)
    )
    record = when(is_standard, valid_record).otherwise(
        let_bind(variants, _validate_fields)
    )
    return (
        lines.withColumn("parts", parts)
        .withColumns(regex_fields)
        .withColumn("record", prevent_pushdown(record) if for_filters else record)
        .select(*lines.columns, "record.*")
    )


def _validate_fields(variants: Column) -> Column:
    """Return the typed fields and rejection reason, without coercing between strings and numbers."""

    def cast_field(name: str, json_types: str, data_type: str) -> Column:
        has_valid_type = schema_of_variant(variants[name]).rlike(f"^({json_types})")
        return when(has_valid_type, variants[name].try_cast(data_type))

    def is_missing(name: str) -> Column:
        return variants[name].isNull() | is_variant_null(variants[name])

    def with_reason(fields: Column) -> Column:
        type_mismatches = [
            fields[name].isNull() & ~is_missing(name) for name in RAW_COLUMNS
        ]
        has_overflow = F.abs(fields["value"]) == float("inf")
        reason = (
            when(variants.isNull(), "malformed")
            .when(greatest(*map(is_missing, REQUIRED_COLUMNS)), "missing_field")
            .when(greatest(*type_mismatches, has_overflow), "bad_type")
        )
        return struct(
            *(fields[name].alias(name) for name in RAW_COLUMNS), reason.alias("reason")
        )

    typed_fields = struct(
        cast_field("filter_id", "BIGINT", "bigint").alias("filter_id"),
        cast_field("region", "STRING", "string").alias("region"),
        cast_field("resolution", "STRING", "string").alias("resolution"),
        cast_field("timestamp_ms", "BIGINT", "bigint").alias("timestamp_ms"),
        cast_field("value", "BIGINT|DECIMAL|DOUBLE", "double").alias("value"),
        iso_date(cast_field("ingestion_date", "STRING", "string")).alias(
            "ingestion_date"
        ),
        iso_instant(cast_field("fetched_at", "STRING", "string")).alias("fetched_at"),
    )
    return let_bind(typed_fields, with_reason)
