"""Compare each query with its reference SQL on sample data, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridshift.registry import QUERIES, has_sql
from tests.compare import assert_same_rows, run_sql_file

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]


def run_on_datasets(spark, name, data_dirs):
    """Run the query on all datasets concurrently, because such small jobs leave most cores idle."""

    def run_query(data_dir):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor() as pool:
        return list(pool.map(run_query, data_dirs))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, name):
    data_dirs = [small_dir, odd_dir, empty_dir]
    for data_dir, result in zip(
        data_dirs, run_on_datasets(spark, name, data_dirs), strict=True
    ):
        assert_same_rows(result, run_sql_file(name, data_dir))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_are_deterministic_on_edge_cases_and_empty_on_empty_input(
    spark, odd_dir, empty_dir, name
):
    first_result, second_result, empty_result = run_on_datasets(
        spark, name, [odd_dir, odd_dir, empty_dir]
    )
    assert_same_rows(first_result, second_result)
    assert empty_result.num_rows == 0
