"""Tests for license detection. The notices and SPDX tags are synthetic and grant no license."""

import random
import re

import pytest

from gridshift.llm import licenses
from gridshift.llm.license_expressions import TERMS, evaluate_expression, to_postfix
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    collect_rows,
)

SPDX_TAG = "SPDX-License-Identifier:"


def test_postfix_conversion_respects_operator_precedence():
    assert (
        " ".join(to_postfix("A or B AND C With D OR E")) == "a b c d with and or e or"
    )
    assert " ".join(to_postfix("((A OR B)) AND C) */ or D")) == "a b or c and"


@pytest.mark.parametrize(
    ("expression", "labels", "terms"),
    [
        ("MIT OR GPL-3.0-only", ("gpl", "mit"), "permissive"),
        (
            "MIT AND (GPL-2.0+ OR CC-BY-NC-SA-4.0)",
            ("cc-by-nc", "gpl", "mit"),
            "copyleft",
        ),
        ("GPL-2.0 WITH Classpath-exception-2.0", ("gpl",), "weak-copyleft"),
        ("GPL-2.0 WITH Some-Other-Exception", ("gpl",), "copyleft"),
        ("Apache-2.0 WITH LLVM-exception-->", ("apache",), "permissive"),
        ("LicenseRef-ours AND MITRE", ("other",), "unknown"),
        ("(" * 5000 + "CC0-1.0" + ")" * 5000, ("cc0",), "public-domain"),
    ],
    ids=range(7),
)
def test_expression_resolves_to_least_restrictive_valid_terms(
    expression, labels, terms
):
    assert (
        evaluate_expression(expression).labels,
        evaluate_expression(expression).terms,
    ) == (labels, terms)


def test_random_expressions_match_tree_evaluation():
    rng = random.Random(1)
    leaves = {"CC0-1.0": 0, "MIT": 1, "MPL-2.0": 2, "GPL-3.0": 3, "BUSL-1.1": 5}

    def build_expression(depth, inside_and):
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(list(leaves.items()))
        is_and = rng.random() < 0.5
        texts, values = zip(
            build_expression(depth - 1, is_and), build_expression(depth - 1, is_and)
        )
        text = (" AND " if is_and else " OR ").join(texts)
        return f"({text})" if inside_and and not is_and else text, (
            max if is_and else min
        )(values)

    for expression, strictness in (build_expression(5, False) for _ in range(300)):
        assert evaluate_expression(expression).terms == TERMS[strictness]


@pytest.mark.parametrize(
    "broken", ["", "MIT OR", "AND MIT", "(MIT", "()", "(A OR B) WITH C", "(A B)"]
)
def test_rejects_malformed_expression(broken):
    with pytest.raises(ValueError):
        evaluate_expression(broken)


def test_finds_all_occurrences_of_notice_phrases(spark):
    rng = random.Random(2)
    keywords = [
        "MIT",
        "license",
        "License",
        "general public",
        "Lesser",
        "submit",
        "mİt",
        "apache",
    ]
    separators = [" ", " ", "-", "\n * ", "", "\u00a0", "\x00", "_"]
    fragments = [
        keyword + separator for keyword in keywords for separator in separators
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    for row in collect_rows(licenses.scan_licenses(documents(spark, enumerate(texts)))):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), row["text"])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        ngrams = [
            (i, " ".join(words[i:end]))
            for end in range(len(words) + 1)
            for i in range(end)
        ]
        expected = sorted(ngram for ngram in ngrams if ngram[1] in licenses.NOTICES)
        assert [
            (finding["word"], finding["phrase"]) for finding in row["findings"]
        ] == expected
        assert row["n_words"] == len(words)


def test_precedence_is_spdx_tag_then_notice_then_rights_reserved(spark):
    cases = {
        f"/* é {SPDX_TAG} MIT OR GPL-2.0 */\nGeneral Public License": (
            "gpl,mit",
            "permissive",
            1,
        ),
        f"# {SPDX_TAG} ISC\r\nOR more text\n# {SPDX_TAG} MPL-2.0 {SPDX_TAG} Zlib": (
            "isc,mpl,zlib",
            "weak-copyleft",
            1,
        ),
        "All rights reserved. MIT License, MIT license": (
            "mit,proprietary",
            "permissive",
            0.91,
        ),
        f"{SPDX_TAG} (MIT OR": ("", "unknown", 0.3),
        f"{LONG_TEXT} Tous droits réservés": ("proprietary", "proprietary", 0.7),
    }
    for row in collect_rows(licenses.scan_licenses(documents(spark, enumerate(cases)))):
        assert (row["labels"], row["terms"], round(row["score"], 9)) == cases[
            row["text"]
        ]


def test_edge_case_rows_have_no_findings(spark):
    rows = collect_rows(
        licenses.scan_licenses(
            make_edge_case_documents(spark).withColumnRenamed("lang", "score")
        )
    )
    summaries = [
        (row["findings"], row["labels"], row["terms"], row["score"]) for row in rows
    ]
    assert summaries == [([], "", None, 0)] * len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(rows)
    assert collect_rows(licenses.scan_licenses(documents(spark, []))) == []
