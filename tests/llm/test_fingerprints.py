import pytest

from gridshift.llm import fingerprints
from gridshift.llm.fingerprints import fingerprint
from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_words,
    collect_rows,
)
from tests.rows import make_df


def make_paragraphs(*numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    equivalent_texts = ["a\nb\nb", "b\r\n\r\n  a\nb\n"]
    distinct_texts = ["a\nb", "a\na\nb", "a b\nb", "A\nb\nb", "a" + "\nb" * 65_538]
    distinct_texts += [LONG_TEXT, f"{LONG_TEXT}."]
    docs_df = documents(spark, enumerate(equivalent_texts + distinct_texts))
    hex_by_id = collect_by_id(
        docs_df.withColumn("hex", fingerprints.to_hex(fingerprint(docs_df.text))), "hex"
    )
    assert hex_by_id[0] == hex_by_id[1]
    assert len(set(hex_by_id.values())) == 1 + len(distinct_texts)
    assert {len(bytes.fromhex(digest)) for digest in hex_by_id.values()} == {
        4 * fingerprints.N_LANES
    }


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        (
            make_paragraphs(1, 2, 2, 3),
            make_paragraphs(2, 3),
            make_paragraphs(4, 1),
            make_paragraphs(1, 1, 2, 4),
        ),
        (make_paragraphs(1), make_paragraphs(1), None, ""),
        (
            None,
            "",
            make_paragraphs(*range(9000)),
            make_paragraphs(*reversed(range(9000))),
        ),
    ]
    df = make_df(
        spark, edits, "old string, deleted string, inserted string, new string"
    )
    updated = fingerprints.update_fingerprint(
        fingerprint(df.old), df.deleted, df.inserted
    )
    assert to_sorted_tuples(df.select(updated == fingerprint(df.new))) == [(True,)] * 3


def test_jaccard_estimate_approximates_paragraph_overlap(spark):
    pairs = [
        (make_paragraphs(*range(100)), make_paragraphs(*range(n, n + 100)))
        for n in (0, 10, 50, 100)
    ]
    df = make_df(spark, [*pairs, ("", None), ("", "a")], "a string, b string")
    similarity = fingerprints.estimate_jaccard(fingerprint(df.a), fingerprint(df.b))
    estimates = [row[0] for row in df.select(similarity).collect()]
    assert estimates[1:4] == pytest.approx([90 / 110, 50 / 150, 0], abs=0.12)
    assert (estimates[0], *estimates[4:]) == (1, 1, 0)
    assert min(estimates) >= 0


def test_jaccard_estimate_approximates_overlap_within_a_paragraph(spark):
    prefix_lengths = (290, 200, 100, 0)
    words = random_words("whole", 300)
    pairs = [
        (" ".join(words), " ".join(words[:n] + random_words(n, 300 - n)))
        for n in prefix_lengths
    ]
    df = make_df(spark, pairs, "a string, b string")
    similarity = fingerprints.estimate_jaccard(fingerprint(df.a), fingerprint(df.b))
    estimates = [row[0] for row in df.select(similarity).collect()]
    assert estimates == pytest.approx([n / (600 - n) for n in prefix_lengths], abs=0.12)


def test_fingerprint_sum_matches_fingerprint_of_concatenated_text(spark):
    def collect_fingerprint_sum(docs_df):
        return collect_rows(
            fingerprints.sum_fingerprints(fingerprints.with_fingerprints(docs_df))
        )

    (summed,) = collect_fingerprint_sum(make_edge_case_documents(spark).repartition(5))
    (concatenated,) = collect_fingerprint_sum(
        documents(spark, [(1, "\n".join(row[1] or "" for row in EDGE_CASE_ROWS))])
    )
    assert summed == {
        "n_docs": len(EDGE_CASE_ROWS),
        "fingerprint": concatenated["fingerprint"],
    }
    assert collect_fingerprint_sum(documents(spark, [])) == []


def test_preserves_edge_case_rows(spark):
    rows = collect_rows(fingerprints.with_fingerprints(make_edge_case_documents(spark)))
    has_text = [bool((text or "").strip()) for _, text, _ in EDGE_CASE_ROWS]
    assert [any(row["fingerprint"]) for row in rows] == has_text
    assert_extra_columns_preserved(rows)
