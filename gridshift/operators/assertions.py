"""Declarative data quality tests that count failures without failing the job."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_if, isnull, lit

log = logging.getLogger(__name__)


def evaluate_data_tests(
    relation: str,
    df: DataFrame,
    not_null: Sequence[str],
    unique: Sequence[str] = (),
    null_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per test with relation, column_name, test, failures and passed.

    Null tests use ``null_counts`` if these were collected while writing ``df``. Otherwise they
    share a single scan, whose filter lets Parquet skip row groups without nulls. A uniqueness test
    counts the distinct non-null values that have duplicates.
    """
    if null_counts is None:
        null_rows = df.filter(reduce(or_, map(isnull, not_null)))
        counts = null_rows.agg(
            *(count_if(isnull(name)).alias(name) for name in not_null)
        )
        null_results = counts.unpivot([], list(not_null), "column_name", "failures")
    else:
        counts = {
            "column_name": not_null,
            "failures": [null_counts[name] for name in not_null],
        }
        null_results = df.sparkSession.createDataFrame(pa.table(counts))
    null_results = null_results.withColumn("test", lit("not_null"))
    uniqueness_results = [
        df.groupBy(col(name).alias("tested"))
        .count()
        .agg(count_if(col("tested").isNotNull() & (col("count") > 1)).alias("failures"))
        .withColumns({"column_name": lit(name), "test": lit("unique")})
        for name in unique
    ]
    return reduce(DataFrame.unionByName, uniqueness_results, null_results).select(
        lit(relation).alias("relation"),
        "column_name",
        "test",
        "failures",
        (col("failures") == 0).alias("passed"),
    )


def report_test_results(results: DataFrame) -> list[Row]:
    """Collect and log the test results, and return the failed tests."""
    outcomes = results.collect()
    failed = [outcome for outcome in outcomes if not outcome.passed]
    for relation, column_name, test, failures, _ in failed:
        log.warning("%s.%s fails %s %d times", relation, column_name, test, failures)
    log.info("%d of %d data tests passed", len(outcomes) - len(failed), len(outcomes))
    return failed
