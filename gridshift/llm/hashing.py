"""Deterministic, platform-independent 64-bit hashing for NumPy arrays."""

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


class SpanHasher:
    """Hashes any span of a word sequence in constant time using polynomial prefix sums."""

    def __init__(self, words: pa.Array):
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        terms = hashes[encoded.indices.to_numpy()] * np.cumprod(
            np.full(len(words), GOLDEN_GAMMA)
        )
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self._shifts = np.cumprod(np.full(len(words), _GOLDEN_GAMMA_INVERSE))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return one uint64 hash per span, based only on its words and not on its position."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )
