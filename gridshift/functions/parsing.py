"""Strict parsers for JSON, integers and ISO 8601 strings. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from gridshift.functions.evaluation import let_bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Reject year 0: Spark accepts it, but Python and most other tools start at year 1.
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse text containing exactly one JSON object into a struct with the given ``fields``.

    ``from_json`` ignores trailing content and continues after field-level errors. To make it
    strict, any error nulls the result, and the text is wrapped in an array with a sentinel as the
    second element. The parser only reaches the sentinel if there is no trailing content. The
    sentinel holds a hash of the text so that the input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    prefix, separator, suffix = map(lit, ('{"pair":[', ',{"_seal":', "}]}"))
    wrapped_json = concat(prefix, text, separator, sentinel, suffix)
    # A string field accepts any JSON value, so the input can safely have its own "_seal" key.
    schema = f"pair array<struct<{fields}, _seal: string>>, corrupt string"

    def extract_if_valid(parsed: Column) -> Column:
        sentinel_matches = get(parsed["pair"], 1)["_seal"] == sentinel
        return when(
            sentinel_matches & parsed["corrupt"].isNull(), get(parsed["pair"], 0)
        )

    return let_bind(
        from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_if_valid
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_long(text: Column) -> Column:
    """Parse a base-10 string as a 64-bit integer."""
    return _cast_if_matches(text, r"-?\d+", "bigint")


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ISO format, such as ``2024-02-29``."""
    return _cast_if_matches(text, ISO_DATE_PATTERN, "date")


def iso_instant(text: Column) -> Column:
    """Parse an ISO timestamp. A UTC offset is required, as the time is ambiguous without one."""
    with_seconds = regexp_replace(text, r"\A(.{11}\d{2}:\d{2})(?=[Z+-])", "$1:00")
    return _cast_if_matches(
        with_seconds,
        f"{ISO_DATE_PATTERN}[T ]{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}",
        "timestamp",
    )
