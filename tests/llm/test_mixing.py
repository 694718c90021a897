import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, sequence

from gridshift.llm.mixing import CorpusMix, MixConfig, permute
from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    collect_rows,
    split_words,
)

RECIPE = MixConfig(
    {"big": 1, "mid": 2, "tiny": 5, None: 1}, block_tokens=16, shard_blocks=4
)
SOURCES = ["big"] * 200 + ["mid"] * 60 + ["tiny"] * 3 + [None] * 40 + ["unwanted"] * 10
SIZES = random.Random(1).choices(range(60), k=len(SOURCES))
ROWS = [
    (i, [f"{i}:{n}" for n in range(SIZES[i])], source)
    for i, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def mix(spark):
    return CorpusMix(documents(spark, ROWS), RECIPE)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_contains_each_index_once(size):
    def permute_indices(key):
        return permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()

    assert sorted(permute_indices(1)) == list(range(size))
    assert size < 16 or permute_indices(1) != permute_indices(2)


def test_redistributes_excess_budget_from_capped_sources():
    config = MixConfig({"a": 5, "b": 2, "c": 1, "d": 1})
    targets = config.targets(["a", "b", "c", "d"], np.array([10, 100, 400, 490]))
    assert targets.tolist() == [30, 300, 335, 335]


def test_sampled_word_count_matches_target_per_source(mix):
    rows = collect_rows(mix.usage())
    sampled_by_source = Counter()
    for row in rows:
        assert row["size"] == SIZES[row["doc_id"]]
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_by_source[row["source"]] += row["taken"]
    assert len(rows) == len(ROWS)
    assert sampled_by_source == {row["source"]: round(row["target"]) for row in rows}
    assert sampled_by_source["unwanted"] == 0
    assert abs(sampled_by_source.total() - sum(SIZES)) <= 2


def test_blocks_spans_and_documents_contain_same_tokens(mix):
    blocks = collect_rows(mix.blocks())
    token_counts = Counter(token for block in blocks for token in block["tokens"])
    spans = to_sorted_tuples(mix.spans(), "doc_id", "start", "n_tokens")
    assert token_counts == Counter(
        f"{i}:{start + n}" for i, start, size in spans for n in range(size)
    )
    texts = (row["text"] for row in collect_rows(mix.documents()))
    assert token_counts == Counter(word for text in texts for word in split_words(text))

    for source in RECIPE.weights:
        counts = [
            token_counts[word]
            for _, words, doc_source in ROWS
            if doc_source == source
            for word in words
        ]
        assert max(counts) - min(counts) <= 1
    partial_blocks = Counter(
        (b["source"], b["epoch"]) for b in blocks if len(b["tokens"]) != 16
    )
    assert max(partial_blocks.values()) == 1


def test_shards_are_balanced_with_varying_source_mix(mix):
    slots = to_sorted_tuples(mix.blocks(), "shard", "slot", "source")
    assert len({(shard, slot) for shard, slot, _ in slots}) == len(slots)
    sizes = Counter(shard for shard, _, _ in slots)
    assert len(sizes) > 128
    assert set(sizes.values()) <= {3, 4, 5}
    assert (
        len(
            set(
                Counter(shard for shard, _, source in slots if source == "mid").values()
            )
        )
        > 2
    )
    counts_by_half = Counter(
        shard < len(sizes) / 2 for shard, _, source in slots if source == "mid"
    )
    assert counts_by_half[True] == pytest.approx(counts_by_half[False], rel=0.2)


def test_single_block_sources_are_distributed_across_all_shards(spark):
    docs_df = documents(spark, [(i, "a b c", f"site {i}") for i in range(1000)])
    config = replace(RECIPE, weights=lambda sources: [1] * len(sources))
    sizes = Counter(to_sorted_tuples(CorpusMix(docs_df, config).spans(), "shard"))
    assert (sizes.total(), len(sizes)) == (1000, 250)
    assert max(sizes.values()) <= 5


def test_mix_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    shuffled_df = documents(spark, ROWS[::-1]).repartition(5)
    assert to_sorted_tuples(CorpusMix(shuffled_df, RECIPE).spans()) == to_sorted_tuples(
        mix.spans()
    )
    assert to_sorted_tuples(
        CorpusMix(shuffled_df, replace(RECIPE, seed=1)).spans()
    ) != to_sorted_tuples(mix.spans())


def test_token_ids_can_be_mixed_instead_of_words(spark):
    ids = sequence(col("doc_id") * 10, col("doc_id") * 10 + 9)
    blocks = collect_rows(CorpusMix(documents(spark, ROWS[:8]), RECIPE, ids).blocks())
    assert sorted(token for block in blocks for token in block["tokens"]) == list(
        range(80)
    )


def test_mixes_edge_case_rows_counting_duplicates_once(spark):
    mix = CorpusMix(
        make_edge_case_documents(spark),
        MixConfig(lambda sources: [1] * len(sources), budget=3),
    )
    usage = to_sorted_tuples(mix.usage(), "doc_id", "size", "taken")
    assert all(taken == 3 * size for _, size, taken in usage)
    assert [size for doc_id, size, _ in usage if doc_id in (1, 5, None)] == [
        0,
        70,
        70,
        0,
        70,
    ]
    rows = collect_rows(mix.documents())
    assert len(rows) == 3 * sum(size > 0 for _, size, _ in usage)
    assert all(len(row["text"]) == row["n_chars"] for row in rows)
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_produces_empty_mix(spark, rows):
    mix = CorpusMix(documents(spark, rows), RECIPE)
    assert to_sorted_tuples(mix.usage(), "taken", "target") == [(0, 0)] * len(rows)
    assert collect_rows(mix.blocks()) == collect_rows(mix.documents()) == []


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="more than 4 sources"):
        CorpusMix(documents(spark, ROWS), replace(RECIPE, max_sources=4))
