"""BagMinHash signatures of bags of word shingles (Ertl, "BagMinHash", 2018).

A shingle of weight w has one unit-rate Poisson process for each level from 1 to w. Each point is
assigned to a random slot, and each slot keeps its earliest point. The probability that two bags
match in a slot is then exactly their weighted Jaccard similarity.

Levels are never enumerated. They are grouped into tiers (1, 2, 3-4, 5-8 and so on), each with a
single process at the tier's total rate, and random bits assign each point to a level. Tiers above
a shingle's weight are skipped, and a process stops once it cannot improve any slot.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridshift.llm import batches
from gridshift.llm.hashing import GOLDEN_GAMMA, SpanHasher, mix64


@dataclass(frozen=True)
class ShingleBags:
    """The distinct shingles of ``n_texts`` texts, ordered by text, with their counts."""

    n_texts: int
    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    def elements(self) -> pa.ListArray:
        """Expand each bag into a set of (shingle, level) hashes, preserving multiset overlap."""
        entry_idx, level = batches.enumerate_lists(self.weight)
        hashes = self.shingle[entry_idx] + level.astype(np.uint64) * GOLDEN_GAMMA
        sizes = np.bincount(self.text[entry_idx], minlength=self.n_texts)
        return batches.to_list_array(hashes.view(np.int64), sizes)


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> ShingleBags:
    """Count shingles per text. Texts shorter than a shingle yield one; blank texts yield none."""
    words = batches.split_words(texts)
    length = np.clip(words.counts, 1, shingle_words)
    text_idx, start = batches.enumerate_lists(words.counts - length + 1)
    shingles = pa.array(
        SpanHasher(words.values)(words.offsets[text_idx] + start, length[text_idx])
    )
    encoded = shingles.dictionary_encode()
    entries, weight = np.unique(
        text_idx << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    shingle = encoded.dictionary.to_numpy()[entries & 0xFFFFFFFF]
    return ShingleBags(len(texts), entries >> 32, shingle, weight)


def compute_signatures(bags: ShingleBags, n_slots: int) -> np.ndarray:
    """Return a signature of ``n_slots`` values per text, all zeros for an empty bag.

    Slots store the point's hash rather than its arrival time, whose low bits can vary by machine.
    """
    entry_idx, tier = batches.enumerate_lists(np.frexp(bags.weight - 1)[1] + 1)
    levels_below = (1 << tier) >> 1
    rate = np.maximum(levels_below, 1)
    valid_levels = bags.weight[entry_idx] - levels_below
    text_idx = bags.text[entry_idx]
    seed = mix64(bags.shingle[entry_idx] + tier.astype(np.uint64))
    current_time = np.zeros(len(entry_idx))

    min_times = np.full(bags.n_texts * n_slots, np.inf)
    signatures = np.zeros(bags.n_texts * n_slots, np.uint64)
    n_drawn = 0
    while len(text_idx):
        # Most processes stop early, so draw increasingly large batches for the remaining ones.
        draw_idx = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        n_drawn += len(draw_idx)
        point_hash = mix64(seed[:, None] + draw_idx * GOLDEN_GAMMA)
        wait_times = -np.log(((point_hash >> 11) + 1) * 2.0**-53) / rate[:, None]
        arrival_times = current_time[:, None] + np.cumsum(wait_times, axis=1)
        random_bits = (mix64(point_hash) >> 1).view(np.int64)
        slot = text_idx[:, None] * n_slots + ((random_bits >> 32) * n_slots >> 31)
        is_valid = (random_bits & (rate[:, None] - 1)) < valid_levels[:, None]

        np.minimum.at(min_times, slot[is_valid], arrival_times[is_valid])
        is_min = is_valid & (min_times[slot] == arrival_times)
        signatures[slot[is_min]] = point_hash[is_min]

        active = (
            arrival_times[:, -1] < min_times.reshape(-1, n_slots).max(axis=1)[text_idx]
        )
        text_idx, seed, rate, valid_levels, current_time = (
            values[active]
            for values in (text_idx, seed, rate, valid_levels, arrival_times[:, -1])
        )
    return signatures.reshape(-1, n_slots)


def band_hashes(bags: ShingleBags, n_bands: int, band_slots: int) -> pa.ListArray:
    """Return one LSH bucket per band for each text, or an empty list for an empty bag."""
    slots = compute_signatures(bags, n_bands * band_slots).reshape(
        -1, n_bands, band_slots
    )
    buckets = np.arange(n_bands, dtype=np.uint64)
    for position in range(band_slots):
        buckets = mix64(buckets + slots[:, :, position])
    non_empty = np.bincount(bags.text, minlength=bags.n_texts) > 0
    return batches.to_list_array(
        buckets[non_empty].ravel().view(np.int64), non_empty * n_bands
    )
