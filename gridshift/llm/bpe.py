"""Byte-pair encoding and decoding by forced-boundary splitting.

If a byte pair appears in no vocabulary token, no merge can join the two bytes. Words are split at
all such pairs, the fragments are encoded independently, and their IDs are concatenated. This
independence allows merges to be vectorized across a whole batch of fragments.

Results match the ``tokenizers`` library for the same file, with special tokens matched in the
text but none added, and without truncation or padding. No shuffle is required.
"""

import hashlib
import heapq
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridshift.llm import batches
from gridshift.llm.corpus import text_or_empty, with_struct_fields
from gridshift.llm.vocabulary import NO_MERGE, Vocabulary

# The vectorized path takes one pass per merge, so longer fragments use a heap instead.
_MAX_VECTORIZED_BYTES = 64
_CACHE_BYTES = 64 * 1024**2
_TOMBSTONE = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for each full text. Null or empty texts get an empty array.

    Rows are encoded independently, regardless of their IDs or any duplicates.
    """
    ids = batches.map_texts(Encoder(vocabulary), "array<int>", text_or_empty())
    return docs.withColumn("token_ids", ids)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, skipping null and unknown IDs."""
    decoder = vocabulary.speller
    return rows.withColumn(
        "decoded", batches.map_texts(decoder, "string", col("token_ids"))
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding ``ids_sha256`` of the IDs as little-endian uint32."""
    encoder = Encoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encoder(texts)
        packed = ids.flatten().to_numpy().astype("<u4")
        bounds = pairwise(ids.offsets.to_pylist())
        return batches.to_struct_array(
            token_ids=ids,
            ids_sha256=[
                hashlib.sha256(packed[start:end]).hexdigest() for start, end in bounds
            ],
            decoded=vocabulary.speller(ids),
        )

    result_schema = "token_ids array<int>, ids_sha256 string, decoded string"
    return with_struct_fields(
        docs, batches.map_texts(round_trip, result_schema, text_or_empty())
    )


class Encoder:
    """Encodes batches of texts inside a task, caching the token IDs of each word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._cached_bytes > _CACHE_BYTES:
            self._forget()
        pretokenized = [self._vocabulary.splitter(text) for text in texts.to_pylist()]
        self._learn(
            list(set(chain.from_iterable(pretokenized)).difference(self._packed))
        )
        packed = [
            b"".join(map(self._packed.__getitem__, words)) for words in pretokenized
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return batches.to_list_array(ids, [len(encoded) // 4 for encoded in packed])

    def _forget(self) -> None:
        self._packed = {
            i: np.int32(i).tobytes() for i in self._vocabulary.special_ids.values()
        }
        self._cached_bytes = 0

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        vocabulary = self._vocabulary
        data = np.frombuffer("".join(words).encode(), np.uint8)
        word_ends = np.cumsum(pc.binary_length(pa.array(words, pa.large_string()))) - 1
        ids = vocabulary.byte_ids[data]
        ids[word_ends] = vocabulary.final_byte_ids[data[word_ends]]

        ends = find_forced_boundaries(data, vocabulary)
        ends[word_ends] = True
        merge_fragments(ids, ends, vocabulary)

        packed = ids[ids != _TOMBSTONE].astype(np.int32).tobytes()
        offsets = [0, *(4 * np.cumsum(ids != _TOMBSTONE)[word_ends]).tolist()]
        self._packed.update(
            zip(words, (packed[start:end] for start, end in pairwise(offsets)))
        )
        self._cached_bytes += len(data) + len(packed) + 130 * len(words)


def find_forced_boundaries(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the bytes that end a token in every possible encoding."""
    return np.append(~vocabulary.inside_a_token[data[:-1], data[1:]], True)


def merge_fragments(ids: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> None:
    """Apply BPE merges to each fragment in place, lowest rank first and leftmost on ties."""
    stops = np.flatnonzero(ends) + 1
    lengths = np.diff(stops, prepend=0)
    is_long = lengths > _MAX_VECTORIZED_BYTES
    for stop, length in zip(stops[is_long], lengths[is_long]):
        ids[stop - length : stop] = _merge_with_heap(
            ids[stop - length : stop].tolist(), vocabulary
        )

    indices = np.flatnonzero(np.repeat(~is_long, lengths))
    lengths = lengths[~is_long]
    while len(indices):
        offsets = batches.counts_to_offsets(lengths)
        ranks = vocabulary.ranks(ids[indices], np.roll(ids[indices], -1))
        ranks[offsets[1:] - 1] = NO_MERGE
        best = (
            np.minimum.reduceat(ranks << 32 | np.arange(len(indices)), offsets[:-1])
            & 0xFFFFFFFF
        )
        can_merge = ranks[best] != NO_MERGE
        left = best[can_merge]
        ids[indices[left]] = vocabulary.merged_ids[ranks[left]]
        ids[indices[left + 1]] = _TOMBSTONE
        active = np.repeat(can_merge, lengths)
        active[left + 1] = False
        indices = indices[active]
        lengths = lengths[can_merge] - 1


def _merge_with_heap(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    pair_ranks = vocabulary.rank_of_pair
    heap = [
        (pair_ranks[pair], i)
        for i, pair in enumerate(pairwise(ids))
        if pair in pair_ranks
    ]
    heapq.heapify(heap)
    ids.append(_TOMBSTONE)
    prev_idx = list(range(-1, len(ids) - 1))
    next_idx = list(range(1, len(ids) + 1))
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_idx[left]
        if pair_ranks.get((ids[left], ids[right])) != rank:
            continue
        ids[left], ids[right] = int(vocabulary.merged_ids[rank]), _TOMBSTONE
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[left]] = left
        for first, second in ((prev_idx[left], left), (left, next_idx[left])):
            if (pair := (ids[first], ids[second])) in pair_ranks:
                heapq.heappush(heap, (pair_ranks[pair], first))
    return ids[:-1]
