"""Homomorphic multiset hashes of texts: the sum of one wide vector per paragraph, modulo 2^32.

Fingerprints are independent of paragraph order and can be updated incrementally by subtracting
the old paragraphs and adding the new ones, without reading the rest of the text. Document
fingerprints sum to the corpus fingerprint regardless of partitioning.

Each vector has two kinds of lanes. Uniformly random lanes distinguish multisets (Bellare and
Micciancio, 1997); they protect against accidental collisions, not adversarial ones. In the sign
lanes, each three-word shingle of the paragraph adds +1 or -1 to a few lanes. This approximately
preserves inner products (Kane and Nelson, 2014), so fingerprints can also estimate text
similarity, even when an edit falls inside a paragraph.

A paragraph is a non-blank line with leading and trailing ASCII whitespace stripped.
"""

import hashlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    lit,
    lower,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from gridshift.functions.evaluation import let_bind
from gridshift.llm import batches
from gridshift.llm.hashing import SpanHasher

UNIFORM_LANES, SIGN_LANES = 32, 128
N_LANES = UNIFORM_LANES + SIGN_LANES

_SHINGLE_WORDS = 3
# Sign lanes per block. Each shingle updates one lane in every block.
_BLOCK_LANES = 16
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint as ``N_LANES`` integers, all zeros if it is null or blank."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        sums = np.zeros((len(texts), N_LANES), np.uint32)
        for total, text in zip(sums[:, :UNIFORM_LANES], texts):
            _add_paragraphs(total, text.as_buffer().to_pybytes())
        for row_slice in batches.iter_slices(texts):
            sums[row_slice, UNIFORM_LANES:] = _shingle_signs(texts[row_slice])
        return batches.to_list_array(
            sums.ravel().view(np.int32), np.full(len(texts), N_LANES)
        )

    batches.ship_package()
    return arrow_udf(fingerprint_batch, "array<int>")(coalesce(text, lit("")))


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column for each text. IDs are ignored and all rows are preserved."""
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def add(left: Column, right: Column) -> Column:
    """Add two fingerprints, giving the fingerprint of their combined paragraphs."""
    return zip_with(left, right, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def subtract(left: Column, right: Column) -> Column:
    """Subtract two fingerprints, removing the paragraphs of ``right`` from ``left``."""
    return zip_with(left, right, lambda a, b: _wrap_to_int32(a.cast("long") - b))


def update_fingerprint(previous: Column, deleted: Column, inserted: Column) -> Column:
    """Incrementally update a fingerprint given the ``deleted`` and ``inserted`` paragraphs."""
    return add(subtract(previous, fingerprint(deleted)), fingerprint(inserted))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of the paragraphs' shingles, usually to within 0.1.

    The result is in [0, 1] and is 1 for equal fingerprints, including those of blank texts.
    """

    def dot(a: Column, b: Column) -> Column:
        products = zip_with(a, b, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    def tanimoto(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        similarity = let_bind(
            dot(a, b), lambda ab: try_divide(ab, dot(a, a) + dot(b, b) - ab)
        )
        return when(a == b, 1.0).otherwise(greatest(similarity, lit(0.0)))

    sign_lanes = (
        F.slice(lanes, UNIFORM_LANES + 1, SIGN_LANES) for lanes in (left, right)
    )
    return let_bind(array(*sign_lanes), tanimoto)


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    digits = transform(lanes, lambda lane: F.right(F.hex(lane + lit(2**33)), lit(8)))
    return lower(concat_ws("", digits))


def sum_fingerprints(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum the ``fingerprint`` column and count the rows (``n_docs``) in each group.

    The result is independent of row order and partitioning. Each task partially aggregates its
    own rows first. Empty input produces an empty result.
    """
    lanes = df.select(
        struct(*keys).alias("group"), posexplode("fingerprint").alias("lane", "value")
    )
    total = _wrap_to_int32(
        (F.sum(col("value").cast("decimal(28, 0)")) % 2**32).cast("long")
    )
    sums = lanes.groupBy("group", "lane").agg(
        total.alias("value"), count("*").alias("n")
    )
    lane_array = sort_array(collect_list(struct("lane", "value")))["value"]
    summed = sums.groupBy("group").agg(
        F.max("n").alias("n_docs"), lane_array.alias("fingerprint")
    )
    return summed.select("group.*", "n_docs", "fingerprint")


def _wrap_to_int32(value: Column) -> Column:
    return shiftright(shiftleft(value, 32), 32).cast("int")


def _add_paragraphs(total: np.ndarray, text: bytes) -> None:
    counts = list(Counter(filter(None, map(bytes.strip, text.split(b"\n")))).items())
    for start in range(0, len(counts), _PARAGRAPH_BATCH_SIZE):
        paragraphs, frequencies = zip(*counts[start : start + _PARAGRAPH_BATCH_SIZE])
        digests = (
            hashlib.shake_128(paragraph).digest(total.nbytes)
            for paragraph in paragraphs
        )
        hash_vectors = np.frombuffer(b"".join(digests), "<u4").reshape(
            len(paragraphs), -1
        )
        total += np.array(frequencies, np.uint32) @ hash_vectors


def _shingle_signs(texts: pa.Array) -> np.ndarray:
    """Compute each text's sign lanes, shingling per paragraph. A short paragraph is one shingle."""
    paragraphs = pc.split_pattern(texts, "\n")
    words = batches.split_words(paragraphs.flatten())
    length = np.clip(words.counts, 1, _SHINGLE_WORDS)
    paragraph_idx, start = batches.enumerate_lists(words.counts - length + 1)
    hashes = SpanHasher(words.values)(
        words.offsets[paragraph_idx] + start, length[paragraph_idx]
    )

    # Each byte of a shingle's hash selects its lane and sign within one block.
    n_bins = 2 * _BLOCK_LANES
    bin_offset = paragraphs.value_parent_indices().to_numpy()[paragraph_idx] * n_bins
    bins = (
        hashes.astype("<u8").view(np.uint8).reshape(-1, SIGN_LANES // _BLOCK_LANES)
        % n_bins
    )
    counts = (
        np.bincount(bin_offset + idx, minlength=len(texts) * n_bins) for idx in bins.T
    )
    histograms = np.hstack([block.reshape(len(texts), n_bins) for block in counts])
    return histograms[:, ::2] - histograms[:, 1::2]
