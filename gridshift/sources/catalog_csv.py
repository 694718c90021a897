"""The series catalog as a manually maintained CSV: UTF-8, header row, quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession

from gridshift.sources.dataset import SCHEMAS

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Export the catalog to CSV for editing. ``path`` must not exist yet."""
    catalog.write.options(**_CSV_OPTIONS).csv(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog from CSV. A mismatched header or a non-integer id fails the job.

    An unquoted empty field is read as null, and ``""`` as an empty string.
    """
    # Spark reads both as null unless nullValue is set to a non-empty string.
    options = {
        **_CSV_OPTIONS,
        "nullValue": "\0",
        "multiLine": True,
        "enforceSchema": False,
    }
    reader = spark.read.schema(SCHEMAS["series_catalog"]).options(**options)
    return reader.csv(path, mode="FAILFAST")
