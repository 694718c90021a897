"""Detect license notices and SPDX tags in a single Aho-Corasick pass over each text.

Phrases match as consecutive words, ignoring case and any punctuation, line breaks or comment
markers between them. A word is a run of ASCII letters, digits and non-ASCII characters. Scan time
is independent of the number of phrases, and no shuffle is required.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_position,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridshift.functions.evaluation import let_bind
from gridshift.llm.batches import map_texts
from gridshift.llm.corpus import text_or_empty, with_struct_fields
from gridshift.llm.license_expressions import (
    TERMS_BY_FAMILY,
    TERMS,
    evaluate_expression,
)

# Maps the names of the three most common licenses to their labels.
COMMON_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Extends COMMON_NAMES with more license names and phrases from their standard notices.
NOTICES = COMMON_NAMES | {
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache licence": "apache",
    "apache.org/licenses": "apache",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "business source license": "busl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "cc0": "cc0",
    "cc by 3.0": "cc-by",
    "cc by 4.0": "cc-by",
    "creative commons attribution": "cc-by",
    "cc by-sa": "cc-by-sa",
    "attribution-sharealike": "cc-by-sa",
    "cc by-nc": "cc-by-nc",
    "attribution-noncommercial": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "attribution-noderivatives": "cc-by-nd",
    "all rights reserved": "proprietary",
    "alle rechte vorbehalten": "proprietary",
    "tous droits réservés": "proprietary",
    "todos los derechos reservados": "proprietary",
}

SPDX_TAG = "spdx license identifier"

# Confidence that a single finding indicates a license statement, by finding type.
_TAG_CONFIDENCE = 1.0
_NOTICE_CONFIDENCE = 0.7
_BROKEN_TAG_CONFIDENCE = 0.3

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TAG_VALUE_PATTERN = re.compile(
    rb"""[ \t:="']*(.*?)(?=spdx[\W_]+license|[\r\n]|\Z)""", re.IGNORECASE
)
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 32 for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words long, findings array<struct<word long, phrase string, labels array<string>, "
    "terms string, confidence double>>"
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each text and add ``n_words``, ``findings``, ``labels``, ``terms`` and ``score``.

    Each finding holds the zero-based index of its first ``word``, plus its phrase, labels, terms
    and confidence. Overlapping matches are all reported. ``labels`` is a sorted, comma-separated
    list of distinct labels. ``score`` is the probability that at least one distinct phrase is a
    true positive. ``terms`` holds the most restrictive terms among the SPDX tags, falling back to
    the notices; "all rights reserved" applies only if no license is named. An unparseable tag has
    unknown terms.

    Null or empty text yields no findings, empty labels, null terms and a score of 0. Each row is
    scanned independently and in full, regardless of its id or any duplicates.
    """
    scanner = _LicenseScanner(notices)
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))
    scan = map_texts(
        lambda texts: pa.array(
            map(scanner, texts.cast(pa.binary()).to_pylist()), arrow_type
        ),
        _SCAN_SCHEMA,
        text_or_empty(),
    )
    return with_struct_fields(docs, let_bind(scan, _summarize_scan))


def format_labels(findings: Column) -> Column:
    """Return the distinct labels of ``findings`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(flatten(findings["labels"]))), ",")


def _summarize_scan(scan: Column) -> Column:
    findings = scan["findings"]

    def build_precedence_key(finding: Column) -> Column:
        return struct(
            finding["confidence"],
            finding["terms"] != "proprietary",
            array_position(lit(list(TERMS)), finding["terms"]),
            finding["terms"].alias("terms"),
        )

    distinct = array_distinct(
        transform(findings, lambda f: f.dropFields("word", "labels"))
    )
    p_no_license = aggregate(
        distinct, lit(1.0), lambda acc, f: acc * (1 - f["confidence"])
    )
    return (
        scan.withField("labels", format_labels(findings))
        .withField(
            "terms", array_max(transform(findings, build_precedence_key))["terms"]
        )
        .withField("score", 1 - p_no_license)
    )


class _LicenseScanner:
    def __init__(self, notices: Mapping[str, str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, SPDX_TAG: None}.items():
            words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
            if not words:
                raise ValueError(f"the phrase {phrase!r} has no words")
            self._automaton.add_word(_pad_words(words), (phrase, label, len(words)))
        self._automaton.make_automaton()

    def __call__(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        return len(words), sorted(self._findings(text, _pad_words(words)))

    def _findings(self, text: bytes, padded_text: str) -> Iterator[tuple]:
        # Both cursors only move forward, so the scan stays linear even with many matches.
        raw_words = _WORD_PATTERN.finditer(text)
        n_consumed = 0
        n_words, position = 0, 0
        for end, (phrase, label, length) in self._automaton.iter(padded_text):
            n_words = n_words + padded_text.count(" ", position, end)
            position = end
            if label is not None:
                evaluation = (
                    [label],
                    TERMS_BY_FAMILY.get(label, "unknown"),
                    _NOTICE_CONFIDENCE,
                )
            else:
                last_word = next(islice(raw_words, n_words - n_consumed - 1, None))
                n_consumed = n_words
                evaluation = _evaluate_spdx_tag(
                    _TAG_VALUE_PATTERN.match(text, last_word.end())[1]
                )
            yield n_words - length, phrase, *evaluation


def _pad_words(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so phrases match only at word boundaries."""
    return f" {b' '.join(words).decode('latin-1')} "


def _evaluate_spdx_tag(expression: bytes) -> tuple[list[str], str, float]:
    try:
        evaluation = evaluate_expression(expression.decode("latin-1"))
    except ValueError:
        return [], "unknown", _BROKEN_TAG_CONFIDENCE
    return list(evaluation.labels), evaluation.terms, _TAG_CONFIDENCE
