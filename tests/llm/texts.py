"""Small synthetic corpora and helpers for the LLM tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names that collide with the operators' intermediate columns or require escaping.
CONFLICTING_COLUMNS = [
    "row",
    "result",
    "doc",
    "size",
    "tokens",
    "node",
    "keeper",
    "variant",
    "claims",
]
CONFLICTING_COLUMNS += [
    "row_id",
    "original",
    "address",
    "first",
    "start",
    "repeat",
    "a.b",
    "c`d",
]

_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]


def random_words(seed: object, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random lowercase words, deterministically for a given seed."""
    word_ids = random.Random(str(seed)).choices(range(vocabulary), k=n_words)
    digits_to_letters = str.maketrans("0123456789", "aebikomuty")
    return [f"w{word_id:03}".translate(digits_to_letters) for word_id in word_ids]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples; text may be a list of words."""
    records = []
    for doc_id, text, *source in rows:
        text = " ".join(text) if isinstance(text, list) else text
        n_chars = None if text is None else len(text)
        records.append(
            dict(zip(COLUMNS, (doc_id, text, "en", *(source or ["web"]), n_chars)))
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(zip(COLUMNS, _TYPES)))
    )


LONG_TEXT = "\n".join(" ".join(random_words(line, 100)) for line in range(2500))

EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "one", None),
    (5, " ".join(random_words(5, 70)), "books"),
    (5, " ".join(random_words(5, 70)), "books"),
    (5, " ".join(random_words(6, 70)), "books"),
    (6, " ".join(random_words(5, 70)), "web"),
    (None, " ".join(random_words(6, 70)), "web"),
    (None, None, None),
    (-(2**63), "  ünï\u00a0cödé 日本語 🙂\x00\x1f\u2003x\r\n\r\nİΣ ", "Web"),
    (2**63 - 1, LONG_TEXT, "web"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blanks, duplicate rows and IDs, a 250k-word text and conflicting columns."""
    extra_columns = (lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return documents(spark, EDGE_CASE_ROWS).select("*", *extra_columns)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in collect_rows(df)}


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows
    assert all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
