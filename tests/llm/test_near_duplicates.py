import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from gridshift.llm.bagminhash import build_shingle_bags, compute_signatures
from gridshift.llm.components import connected_components
from gridshift.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from gridshift.sources.scratch import ScratchSpace
from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_words,
    collect_rows,
)
from tests.rows import make_df


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(4)] = random_words(
            rng.random(), rng.randrange(3), vocabulary=3
        )
    return words


def brute_force_clusters(rows):
    bags = {i: Counter(zip(*(words[n:] for n in range(5)))) for i, words in rows}
    clusters = {i: {i} for i in bags}
    for a, b in combinations(bags, 2):
        overlap = sum(
            min(bags[a][s], bags[b][s]) for s in bags[a].keys() & bags[b].keys()
        )
        if 9 * overlap >= 4 * (bags[a].total() + bags[b].total()):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {i: min(members) for i, members in clusters.items()}


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({"a": 1}, {"a": 2}),
        ({"a": 5, "b": 700}, {"a": 7, "b": 600}),
        ({"a": 3, "b": 1, "c": 9}, {"a": 4, "c": 2, "d": 6}),
        (Counter(random_words(1, 3000, 500)), Counter(random_words(2, 3000, 500))),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    first, second, n_slots = Counter(first), Counter(second), 40_000
    texts = pa.array([" ".join(bag.elements()) for bag in (first, second)])
    signatures = compute_signatures(build_shingle_bags(texts, 1), n_slots)
    similarity = (first & second).total() / (first | second).total()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=2 / n_slots**0.5
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["a b", None, " ".join(random_words(1, 900, 3)), "", "x " * 99]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 160)
    for text, signature in zip(texts, batch_signatures, strict=True):
        assert (
            compute_signatures(
                build_shingle_bags(pa.array([text], pa.string()), 5), 160
            )
            == signature
        ).all()


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(100, 200)), (300, 300)]
    with ScratchSpace(spark, "test") as scratch:
        roots_df = connected_components(
            make_df(spark, edges, "node bigint, other bigint"), scratch
        )
        assert to_sorted_tuples(roots_df) == [(n, 0) for n in range(1, 40)] + [
            (n, 100) for n in range(101, 201)
        ]


def test_clusters_match_brute_force(spark):
    rng, texts = random.Random(2), []
    texts += [
        apply_random_edits(random_words("star", 120), rng, rng.randrange(8))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(random_words("no centre", 90), rng, 2) for _ in range(60)
    ]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng, rng.choice([1, 1, 3])))
    texts += [
        random_words("template", 100) + random_words(n, rng.randrange(8, 60))
        for n in range(80)
    ]
    texts += [
        random_words("refrain", 10) * n_repeats for n_repeats in (2, 4, 5, 10, 12, 30)
    ]
    # Boundary cases: sharing 80 of 100 shingles meets the similarity threshold; 79 does not.
    texts += [
        random_words("in", 104),
        random_words("in", 84),
        random_words("out", 104),
        random_words("out", 83),
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))

    actual_df = near_duplicate_classes(documents(spark, rows))
    expected = brute_force_clusters(rows)
    assert collect_by_id(actual_df, "class_id") == expected
    sizes = Counter(expected.values())
    assert collect_by_id(actual_df, "class_size") == {
        i: sizes[cluster_id] for i, cluster_id in expected.items()
    }


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    extra_df = documents(
        spark, [(7, None), (8, ""), (9, "one\n"), (10, LONG_TEXT[:-999])]
    )
    rows = collect_rows(
        drop_near_duplicates(
            make_edge_case_documents(spark).unionByName(extra_df, True)
        )
    )
    expected = [-(2**63), 1, 2, 3, 4, 5, 5, 7, 10, None]
    assert Counter(row["doc_id"] for row in rows) == Counter(expected)
    assert_extra_columns_preserved(
        [row for row in rows if row["doc_id"] not in (7, 10)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_classes(documents(spark, []))) == []
