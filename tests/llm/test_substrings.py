import random

import pyarrow as pa
import pytest

from gridshift.llm import substrings
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    random_words,
    collect_rows,
    split_words,
)


def assert_equals_brute_force(rows, k):
    def hash_ngrams(row):
        words = split_words(row["text"]) if row["doc_id"] is not None else []
        return enumerate(
            hash(tuple(words[i : i + k])) for i in range(len(words) - k + 1)
        )

    min_doc_ids = {}
    for row in rows:
        for _, ngram_hash in hash_ngrams(row):
            min_doc_ids[ngram_hash] = min(
                min_doc_ids.get(ngram_hash, row["doc_id"]), row["doc_id"]
            )
    for row in rows:
        removed_positions = {
            i + j
            for i, h in hash_ngrams(row)
            if min_doc_ids[h] < row["doc_id"]
            for j in range(k)
        }
        words = split_words(row["text"])
        assert split_words(row["kept_text"]) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )


@pytest.mark.parametrize(("k", "vocabulary"), [(1, 3000), (8, 3), (50, 5000)])
def test_deduplication_matches_brute_force(spark, k, vocabulary):
    rng = random.Random(k)
    passages = [random_words(n, 130, vocabulary) for n in range(6)] + [
        ["la"] * 130,
        ["a", "b", "c"] * 44,
    ]
    rows = []
    for doc_id in rng.sample(range(-500, 500), 120):
        words = []
        for passage in rng.choices(passages, k=rng.randrange(4)):
            start = rng.randrange(60)
            words += passage[start : start + rng.choice([49, 50, 51, 120])]
            words += random_words(rng.random(), rng.choice([0, 1, 30]), vocabulary)
        rows.append((doc_id, "".join(word + rng.choice("   \n\t") for word in words)))
    rows += [(1000 + doc_id, text) for doc_id, text in rows[:20]]
    actual = collect_rows(substrings.deduplicate_substrings(documents(spark, rows), k))
    assert len(actual) == len(rows)
    assert_equals_brute_force(actual, k)

    words = {doc_id: split_words(text) for doc_id, text in rows}
    for row in actual:
        for span in row["repeats"]:
            span_words = words[row["doc_id"]][span["start"] :][: span["n_words"]]
            assert (
                span_words
                == words[span["origin_doc_id"]][span["origin_start"] :][
                    : span["n_words"]
                ]
            )


def test_compacts_graph_paths_up_to_branch_points(spark):
    long_passage = random_words("long", 3000)
    prefix = random_words("stem", 200)
    suffix = random_words("branch", 100)
    rows = [
        (1, ["intro", *long_passage]),
        (2, f"  My\ttitle\n{' '.join(long_passage)}\n\nThe  end\n"),
        (3, prefix + suffix),
        (4, prefix + suffix),
        (5, prefix + random_words("other", 100)),
    ]
    result_df = substrings.deduplicate_substrings(documents(spark, rows))
    rows_by_id = {row["doc_id"]: row for row in collect_rows(result_df)}
    assert {
        i: [tuple(span.values()) for span in row["repeats"]]
        for i, row in rows_by_id.items()
    } == {
        1: [],
        2: [(2, 3000, 1, 1, 2)],
        3: [],
        4: [(0, 200, 3, 0, 3), (151, 149, 3, 151, 2)],
        5: [(0, 200, 3, 0, 3)],
    }
    assert rows_by_id[2]["kept_text"] == "  My\ttitle\nThe  end\n"


def test_span_with_digest_mismatch_is_not_removed():
    span = {"start": 1, "n_words": 2}
    (digest,) = substrings._hash_spans(pa.array(["x b c"]), pa.array([[span]]))[
        0
    ].as_py()
    candidate_spans = pa.array([[{**span, "digest": digest}]] * 2)
    result = substrings._verify_and_remove_spans(
        pa.array(["a b  c d", "a b C d"]), candidate_spans
    )
    assert result.field("kept_text").to_pylist() == ["a d", "a b C d"]


def test_returns_all_edge_case_rows(spark):
    suffix_df = documents(spark, [(0, LONG_TEXT[-2000:])])
    rows = collect_rows(
        substrings.deduplicate_substrings(
            make_edge_case_documents(spark).unionByName(suffix_df, True)
        )
    )
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert_equals_brute_force(rows, 50)
    assert {row["doc_id"] for row in rows if row["kept_text"] != row["text"]} == {
        6,
        2**63 - 1,
    }
    assert_extra_columns_preserved([row for row in rows if row["doc_id"] != 0])


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(substrings.deduplicate_substrings(documents(spark, []))) == []
