"""Corpus table schemas and column expressions shared across operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    struct,
    to_json,
    translate,
    when,
)

from gridshift.operators.latest import first_per_key

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from ``<name>.parquet`` in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # Splitting on a single fixed character is several times faster than matching every word.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def binary_search(sorted_array: Column, value: Column) -> Column:
    """Return the zero-based index of ``value`` in a sorted array, or null if it is absent.

    ``sorted_array`` is evaluated at every step, so pass a plain column or use ``let_bind``.
    """

    def count_smaller(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_index - 1) < value, next_index).otherwise(
            index
        )

    def index_if_match(index: Column) -> Column:
        return when(get(sorted_array, index) == value, index)

    highest_bit = length(F.bin(array_size(sorted_array))) - 1
    return aggregate(
        sequence(highest_bit, lit(0)), lit(0), count_smaller, index_if_match
    )


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column, replacing any of the same name."""
    return unpack(df.select(struct("*").alias("row"), result.alias("result")))


def unpack(packed: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``result`` structs, preferring ``result`` on name collisions.

    Operators nest the caller's columns in ``row`` to avoid conflicts with intermediate columns.
    """
    added = {name.lower() for name in packed.schema["result"].dataType.names}
    retained = (
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added
    )
    return packed.select(
        *(col("row")[name].alias(name) for name in retained), "result.*"
    )


def deduplicate_by_key(packed: DataFrame, key: str) -> DataFrame:
    """Keep one ``row`` per value of the struct ``key``, which must determine the row's text.

    The key's fields are made nullable to match its type in a stored table. Otherwise, a join with
    such a table would cast the key and shuffle all texts a second time.
    """
    keyed = packed.withColumn(
        key, col(key).cast(packed.schema[key].dataType.toNullable())
    )
    return first_per_key(keyed, [key], [to_json(col("row").dropFields("text"))])
