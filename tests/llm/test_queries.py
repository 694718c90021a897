"""Test the predefined queries on sample data, comparing with reference SQL where available."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from gridshift.llm import queries
from tests.compare import assert_same_rows, run_sql_file, to_sorted_tuples
from tests.llm.texts import collect_rows, split_words


@pytest.fixture(scope="module")
def texts(medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.mark.parametrize(
    "name", ["url_verdicts", "quality_ledger", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, medium_dir), run_sql_file(name, medium_dir)
    )


def test_default_source_mix_uses_5_2_1_weights(spark, medium_dir, texts):
    rows = collect_rows(queries.source_mix(spark, medium_dir))
    sampled_words = Counter()
    for row in rows:
        assert row["size"] == len(split_words(texts[row["doc_id"]]))
        sampled_words[row["source"]] += row["taken"]
    sources = sorted(
        {(row["source"], row["source_size"], row["target"]) for row in rows}
    )
    words_per_weight = max(
        target / (5, 2, 1)[i % 3] for i, (_, _, target) in enumerate(sources)
    )
    for i, (source, size, _) in enumerate(sources):
        assert sampled_words[source] == pytest.approx(
            min(3 * size, words_per_weight * (5, 2, 1)[i % 3]), abs=1
        )
    assert sum(target for _, _, target in sources) == pytest.approx(
        sum(r["size"] for r in rows)
    )


def test_detects_common_license_notices(spark, medium_dir, texts):
    rows = collect_rows(queries.license_notices(spark, medium_dir))
    assert {row["doc_id"] for row in rows if "mit" in row["base_labels"]} == {
        doc_id for doc_id, text in texts.items() if "MIT License" in text
    }
    for row in rows:
        assert (
            (row["n_base"] == 0)
            == (row["first_word"] is None)
            == (row["base_labels"] == "")
        )
        assert set(filter(None, row["base_labels"].split(","))) <= set(
            row["labels"].split(",")
        )


@pytest.mark.parametrize(
    "name",
    ["toxicity_grades", "token_digests", "near_duplicate_classes", "surrogate_texts"],
)
def test_query_has_one_row_per_document(spark, medium_dir, texts, name):
    assert to_sorted_tuples(
        getattr(queries, name)(spark, medium_dir), "doc_id"
    ) == sorted(zip(texts))


def test_summaries_cover_all_documents(spark, medium_dir, texts):
    doc_counts = to_sorted_tuples(
        queries.source_fingerprints(spark, medium_dir), "n_docs"
    )
    assert sum(count for (count,) in doc_counts) == len(texts)
    too_short_df = queries.quality_ablations(spark, medium_dir).filter(
        "rule = 'too_short'"
    )
    n_short = sum(len(split_words(text)) < 10 for text in texts.values())
    assert to_sorted_tuples(too_short_df, "policy_version", "failing_docs") == [
        (1, n_short),
        (2, n_short),
    ]
