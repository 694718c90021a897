"""Prefilter a large table with a Bloom filter at scan time to reduce the shuffle in a join."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gridshift.sources.storage import materialize

# Number of 64-bit words. Bounds the broadcast size and supports about BLOOM_FILTER_CAPACITY keys.
_NUM_WORDS = 2**20
BLOOM_FILTER_CAPACITY = 10_000_000
_BITS_PER_KEY = 3


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)


class BloomFilter:
    """A Bloom filter over the ``keys`` of a DataFrame, to be followed by an exact join.

    There are no false negatives. The false positive rate grows with the number of keys, which
    affects performance but not correctness. The keys must have the same types in both tables.
    """

    def __init__(
        self,
        build_df: DataFrame,
        keys: Sequence[Column | str],
        words: int = _NUM_WORDS,
        store: Callable[[DataFrame, str], DataFrame] = materialize,
    ):
        key_hash = xxhash64(*keys)
        offsets = (
            shiftright(key_hash, 58 - 6 * n).bitwiseAND(63)
            for n in range(_BITS_PER_KEY)
        )
        one = lit(1).cast("bigint")
        masks = (
            call_function("shiftleft", one, offset.cast("int")) for offset in offsets
        )
        self._word = pmod(key_hash, lit(words))
        self._bits = reduce(_bitwise_or, masks)
        by_word = build_df.groupBy(self._word.alias("sieve_word"))
        self._words = store(
            by_word.agg(bit_or(self._bits).alias("sieve_bits")), "sieve"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        joined = df.join(
            broadcast(self._words), self._word == col("sieve_word"), "left"
        )
        may_match = col("sieve_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return joined.filter(may_match).select(df.columns), joined.filter(
            ~may_match
        ).select(df.columns)
