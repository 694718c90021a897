"""Test toxicity scoring, using nonsense words as placeholders for insults."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridshift.llm import ordinal, toxicity
from gridshift.llm.corpus import read_table
from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_words,
    collect_rows,
)
from tests.rows import make_df

INSULTS_BY_GRADE = [
    [],
    ["Grobble,", "snerk"],
    ["zorchlings", "ZORCHED!"],
    ["vexnash", "vexnashers"],
]
LABEL_SCHEMA = "doc_id bigint, grade int"


def make_graded_text(doc_id, grade):
    words = random_words(doc_id, 80) + INSULTS_BY_GRADE[grade] * 2
    random.Random(doc_id).shuffle(words)
    return words


@pytest.fixture(scope="module")
def graded(spark):
    return documents(spark, ((i, make_graded_text(i, i % 4)) for i in range(400)))


@pytest.fixture(scope="module")
def model(spark, graded):
    invalid_labels = [(1000, 3), (None, 3), (0, None), (4, -1)]
    return toxicity.fit(
        graded,
        make_df(spark, [(i, i % 4) for i in range(300)] + invalid_labels, LABEL_SCHEMA),
    )


def dense_to_sparse(matrix):
    return ordinal.SparseMatrix(
        matrix.shape, *np.nonzero(matrix), matrix[np.nonzero(matrix)]
    )


def test_cumulative_logit_recovers_true_parameters():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 3))
    latent = features @ [3, 1, 0] + rng.logistic(size=len(features))
    weights, thresholds = ordinal.fit_cumulative_logit(
        dense_to_sparse(features), np.digitize(latent, [1, 2, 4]), 0
    )
    assert [*weights, *thresholds] == pytest.approx([3, 1, 0, 1, 2, 4], abs=0.12)


def test_thresholds_stay_ordered_with_missing_grades():
    grades = np.array([0, 0, 3, 3])
    _, thresholds = ordinal.fit_cumulative_logit(
        dense_to_sparse(np.array([[0.0], [0], [1], [1]])), grades, 0.02
    )
    assert (np.diff(thresholds) > 0).all()


def test_predicts_grade_and_severity_on_holdout_set(graded, model):
    assert list(model.thresholds) == sorted(set(model.thresholds))
    for row in collect_rows(toxicity.score(graded.filter("doc_id >= 300"), model)):
        grade = row["doc_id"] % 4
        assert (row["grade"], row["toxic"]) == (grade, grade > 0)
        assert row["severity"] == pytest.approx(grade, abs=0.2)


def test_detects_unseen_inflection_at_end_of_long_document(spark, model):
    clean_words = random_words(1, 50_000)
    docs = documents(
        spark, [(1, clean_words + ["vexnashing"] * 300), (2, [*clean_words, "snerk"])]
    )
    assert collect_by_id(toxicity.score(docs, model), "toxic") == {1: True, 2: False}


def test_surrounding_clean_text_does_not_change_grade(spark, model):
    clean_words = random_words(1, 20_000)
    cases = dict(
        enumerate((grade, pos) for grade in range(4) for pos in (0, 10_007, 20_000))
    )
    texts = (
        (i, clean_words[:pos] + make_graded_text(i, g) + clean_words[pos:])
        for i, (g, pos) in cases.items()
    )
    actual = collect_by_id(toxicity.score(documents(spark, texts), model), "grade")
    assert actual == {i: grade for i, (grade, _) in cases.items()}


def test_max_passage_scores_match_brute_force():
    rng = np.random.default_rng(2)
    doc_weights = [
        rng.integers(1, 10**7, n) * (rng.random(n) < rng.random()) for n in range(60)
    ]
    offsets = np.cumsum([0, *map(len, doc_weights)])
    actual = (
        toxicity._max_passage_scores(np.concatenate(doc_weights), offsets, 7)
        / toxicity._WEIGHT_UNIT
    )
    for weights, max_score in zip(doc_weights, actual, strict=True):
        spans = (
            weights[start:stop]
            for stop in range(len(weights) + 1)
            for start in range(stop)
        )
        scores = (
            span.sum() / max(len(span), min(len(weights), 7)) ** 0.5 for span in spans
        )
        assert max_score == pytest.approx(max(scores, default=0))


def test_long_non_toxic_documents_calibrate_passage_length(spark):
    def make_text_quoting_insults(seed):
        return [*random_words(seed, 5000), *INSULTS_BY_GRADE[1] * 2]

    texts = [
        (i, random_words(i, 80) + INSULTS_BY_GRADE[1] * 3 * (i % 2)) for i in range(200)
    ]
    labels = make_df(spark, [(i, i % 2) for i in range(201)], LABEL_SCHEMA)
    model = toxicity.fit(
        documents(spark, [*texts, (200, make_text_quoting_insults(200))]), labels
    )
    docs = documents(
        spark,
        [
            (1, make_text_quoting_insults(1)),
            (2, make_text_quoting_insults(2) + INSULTS_BY_GRADE[1]),
        ],
    )
    assert model.passage_words > len(texts[1][1])
    assert collect_by_id(toxicity.score(docs, model), "toxic") == {1: False, 2: True}


def test_edge_case_rows_pass_through_unchanged(spark, model):
    docs = make_edge_case_documents(spark).withColumn("toxic", lit("own"))
    rows = collect_rows(toxicity.drop_toxic(docs, model))
    assert [(row["text"], row["toxic"]) for row in rows] == [
        (row[1], "own") for row in EDGE_CASE_ROWS
    ]
    assert_extra_columns_preserved(rows)
    assert collect_rows(toxicity.score(documents(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (4, 0)], [(1, None)]])
def test_flags_no_documents_without_positive_labels(spark, graded, labels):
    model = toxicity.fit_from_binary_labels(
        graded, make_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert set(
        to_sorted_tuples(toxicity.score(graded, model), "toxic", "severity")
    ) == {(False, 0)}


def test_binary_label_model_generalizes_to_holdout_set(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_from_binary_labels(docs, labels.filter("doc_id % 4 > 0"))
    assert len(model.thresholds) == 2
    holdout_df = labels.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "flag")
    outcomes = to_sorted_tuples(
        toxicity.score(docs.join(holdout_df, "doc_id"), model), "flag", "toxic"
    )
    true_positives = outcomes.count((1, True))
    false_negatives = outcomes.count((1, False))
    assert true_positives >= 0.85 * (true_positives + false_negatives)
    assert outcomes.count((0, True)) <= 0.01 * outcomes.count((0, False))
