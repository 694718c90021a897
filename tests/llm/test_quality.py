import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from gridshift.llm import quality
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    random_words,
    collect_rows,
    split_words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


@pytest.fixture(scope="module")
def ledger(spark):
    # One clean document, followed by synthetic examples of each quality issue.
    texts = [
        random_words(0, 100),
        random_words(1, 9),
        random_words(2, 10) * 10,
        [f"{word}###" for word in random_words(3, 100)],
        [f"{word.upper()}|" for word in random_words(4, 100)],
        [f"{n:05}" for n in range(100)],
        "\n".join(f"{n:05}" for n in range(100)),
    ]
    return quality.write_ledger(documents(spark, enumerate(texts)))


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "é#\t", "\n", "\r\n", "🙂\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    for row in collect_rows(
        quality.compute_text_metrics(documents(spark, enumerate(texts)))
    ):
        assert [row[name] for name in METRIC_COLUMNS] == compute_expected_metrics(
            row["text"]
        )


def test_computes_metrics_for_each_edge_case_row(spark):
    rows = collect_rows(
        quality.compute_text_metrics(
            make_edge_case_documents(spark).withColumnRenamed("lang", "N_Words")
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        [row[name] for name in METRIC_COLUMNS] == compute_expected_metrics(row["text"])
        for row in rows
    )
    assert "N_Words" not in rows[0]
    assert_extra_columns_preserved(rows)


def test_policies_use_stored_rule_bitmask(ledger):
    assert "text" not in ledger.columns
    standard_df = quality.apply_policy(ledger)
    assert collect_by_id(standard_df, "failed_rules") == {
        0: "",
        1: "too_short",
        2: "repetitive",
        3: "symbols",
        4: "symbols,shouting",
        5: "digits",
        6: "digits,short_lines",
    }
    assert set(collect_by_id(standard_df.filter("kept"), "kept")) == {0, 5}
    lenient_df = quality.apply_policy(ledger, quality.BASE_POLICY)
    assert set(collect_by_id(lenient_df.filter("kept"), "kept")) == {0, 3, 4, 5, 6}


def test_ablation_counts_match_policy_without_rule(ledger):
    policy = quality.STANDARD_POLICY
    report = {
        row["rule"]: row
        for row in collect_rows(quality.compute_ablations(ledger, [policy]))
    }
    for rule in policy.rules:
        other_rules = (
            tuple(r for r in group if r != rule)
            for group in (policy.required, policy.advisory)
        )
        n_kept = ledger.filter(
            quality.Policy(0, *other_rules, policy.tolerance).keeps()
        ).count()
        assert (
            report[rule.name]["kept_docs"] + report[rule.name]["regained_docs"]
            == n_kept
        )
    assert report["shouting"]["always_with_bits"] == quality.rule_bitmask(
        [quality.SYMBOLS]
    )
    assert (report["symbols"]["failing_docs"], report["symbols"]["regained_words"]) == (
        2,
        100,
    )


def test_new_rule_requires_evaluation_but_not_source_text(ledger):
    length_rule = quality.Rule(62, "long", "n_words > 50")
    policy = quality.Policy(3, (length_rule,))
    with pytest.raises(PySparkException, match="lacks rules of policy 3"):
        quality.apply_policy(ledger, policy).collect()
    extended_df = quality.evaluate_rules(ledger, [*quality.RULES, length_rule])
    assert set(
        collect_by_id(quality.apply_policy(extended_df, policy).filter("kept"), "kept")
    ) == {1}
    with pytest.raises(ValueError, match="bit of its own"):
        quality.evaluate_rules(ledger, [length_rule, length_rule])


def test_empty_input_returns_empty_ledger(spark):
    ledger = quality.write_ledger(documents(spark, []))
    assert (
        collect_rows(quality.apply_policy(ledger))
        == collect_rows(quality.compute_ablations(ledger))
        == []
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    plan = get_executed_plan(
        quality.compute_text_metrics(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
