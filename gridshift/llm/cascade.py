"""Bloom filter cascade for exact membership tests over a known universe of keys.

Level 0 holds the member keys, level 1 the non-members that pass level 0, level 2 the members that
pass level 1, and so on until a level has no false positives. A key is a member if the first level
to reject it has an odd index. See Larisch et al., "CRLite" (2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from gridshift.llm.batches import to_list_array, map_texts
from gridshift.sources.scratch import ScratchSpace

# Each level triggers Spark jobs, so use a rate below the space-optimal one to get fewer levels.
_FALSE_POSITIVE_RATE = 2.0**-10


@dataclass(frozen=True)
class _BloomLevel:
    bits: Broadcast
    n_bits: int
    n_probes: int

    def passes(self, hash1: np.ndarray, hash2: np.ndarray) -> np.ndarray:
        """Return the indices of the keys whose probed bits are all set."""
        candidates = np.arange(len(hash1))
        bit = hash1 % self.n_bits
        stride = hash2 % (self.n_bits - 1) + 1
        for _ in range(self.n_probes):
            is_set = (self.bits.value[bit >> 6] >> (bit & 63)) & 1 == 1
            candidates = candidates[is_set]
            stride = stride[is_set]
            bit = (bit[is_set] + stride) % self.n_bits
        return candidates


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels, each broadcast once. Keys outside the universe may be misclassified."""

    levels: tuple[_BloomLevel, ...]

    def contains(self, hashes: pa.StructArray) -> np.ndarray:
        """Return a membership mask for the given ``key_hash`` values. Runs inside a task."""
        hash1, hash2 = (field.to_numpy() for field in hashes.flatten())
        is_member = np.zeros(len(hashes), bool)
        undecided = np.arange(len(hashes))
        for depth, level in enumerate(self.levels):
            undecided = undecided[level.passes(hash1[undecided], hash2[undecided])]
            is_member[undecided] = depth % 2 == 0
        return is_member

    def contains_each(self, keys: Column) -> Column:
        """Map an array column of keys to an array of membership flags."""

        def probe(hashes: pa.ListArray) -> pa.Array:
            counts = pc.list_value_length(hashes).fill_null(0).to_numpy()
            return to_list_array(self.contains(hashes.flatten()), counts)

        return map_texts(probe, "array<boolean>", transform(keys, key_hash))


def key_hash(key: Column) -> Column:
    """Return the 128-bit hash that identifies a key in the cascade."""
    return struct(xxhash64(key).alias("first"), xxhash64(lit(1), key).alias("second"))


def estimated_bytes(n_members: int, n_universe: int) -> int:
    """Estimate cascade size: about 8 bytes per member, plus 250 kB for a trillion non-members."""
    first_level_bits = _bloom_size_bits(
        n_members, _first_level_error_rate(n_members, n_universe)
    )
    return (
        first_level_bits + 2 * _bloom_size_bits(n_members, _FALSE_POSITIVE_RATE)
    ) // 8


def build_cascade(
    members: DataFrame, universe: DataFrame, n_universe: int
) -> BloomCascade:
    """Build a cascade separating the ``key`` values in ``members`` from the rest of ``universe``.

    ``n_universe`` may overestimate the universe; it only tunes the first level. The universe is
    scanned once, and only the distinct keys that pass that level are shuffled.
    """
    hash_col = key_hash(col("key")).alias("hash")
    members = members.select(hash_col)
    universe = universe.select(hash_col)
    levels = []
    with ScratchSpace(members.sparkSession, "cascade") as scratch:
        included, excluded = scratch.store(members.distinct(), "listed"), universe
        while n_keys := included.count():
            rate = (
                _FALSE_POSITIVE_RATE
                if levels
                else _first_level_error_rate(n_keys, n_universe)
            )
            levels.append(_build_level(included, n_keys, rate, len(levels)))
            false_positives = excluded.filter(_might_contain(levels[-1]))
            if excluded is universe:
                false_positives = false_positives.distinct().join(
                    included, "hash", "left_anti"
                )
            included, excluded = (
                scratch.store(false_positives, "false-positives"),
                included,
            )
    return BloomCascade(tuple(levels))


def _first_level_error_rate(n_members: int, n_universe: int) -> float:
    """Return a rate low enough that the second level holds no more keys than the first."""
    return min(0.5, max(n_members, 1) / max(n_universe, 1))


def _bloom_size_bits(n_keys: int, error_rate: float) -> int:
    """Return the standard filter size, enlarged for small sets to avoid start/stride collisions."""
    standard_bits = -n_keys * math.log(error_rate) / math.log(2) ** 2
    return math.ceil(max(standard_bits, 2 * math.sqrt(n_keys / error_rate)))


def _build_level(
    keys: DataFrame, n_keys: int, error_rate: float, depth: int
) -> _BloomLevel:
    # Vary the size by level so keys that collide on every probe in one level differ in the next.
    n_bits = (_bloom_size_bits(n_keys, error_rate) | 1) + 64 + 2 * depth
    n_probes = math.ceil(-math.log2(error_rate))
    start = pmod("hash.first", lit(n_bits))
    stride = pmod("hash.second", lit(n_bits - 1)) + 1
    probes = keys.select(
        explode(sequence(start, start + (n_probes - 1) * stride, stride))
    )
    nonzero_words = (
        probes.select((col("col") % n_bits).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64 + 1, np.int64)
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return _BloomLevel(keys.sparkSession.sparkContext.broadcast(bits), n_bits, n_probes)


def _might_contain(level: _BloomLevel) -> Column:
    single_level = BloomCascade((level,))
    return map_texts(
        lambda hashes: pa.array(single_level.contains(hashes.flatten())),
        "boolean",
        array("hash"),
    )
