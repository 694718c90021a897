"""Registry of built-in queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from gridshift.analysis import queries as analysis
from gridshift.audits import queries as audits
from gridshift.ingest import queries as ingest
from gridshift.models import queries as models
from gridshift.streaming import queries as streaming
from gridshift.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (ingest, warehouse, audits, analysis, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and fitted models do not."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load a query's reference DuckDB SQL, which tests run on the input tables to verify Spark.

    The SQL files favour readability over performance. A ``$name`` placeholder expands to the
    file of that name as a subquery.
    """
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql(ref)})" for ref in template.get_identifiers()}
    )
