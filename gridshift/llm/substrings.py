"""Deduplicate substrings across documents by compacting a de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document
is a walk along these edges. An edge's *origin* is its first occurrence in the corpus.

1. Split walks into *segments*: runs of edges that share a minimizer, their *anchor*. Identical
   edges have the same anchor, so a segment whose anchor is in no other document has no repeated
   edge. This prunes most of the corpus using about one row per 16 words, with no false negatives.
2. Deduplicate the segments. Where an anchor has several distinct segments, expand them into
   edges, match the edges with a join, and compact them into nonbranching *fragments*.
3. Merge fragments into maximal nonbranching *paths* using joins. Every walk that enters a path
   follows it to its end, so the path is contiguous at its origin and needs no pointer jumping.
4. Verify the words at each later occurrence of a path against the words at its origin, then
   remove them.

Compacting by minimizer before merging follows Chikhi et al., "Compacting de Bruijn graphs from
sequencing data quickly and in low memory" (2016). Frequent passages are aggregated before every
shuffle, and no window or list spans more than one document.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    bool_and,
    col,
    collect_list,
    count,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridshift.llm import batches
from gridshift.llm.corpus import unpack
from gridshift.llm.hashing import SpanHasher
from gridshift.sources.scratch import ScratchSpace
from gridshift.sources.storage import materialize

# ``variant`` is a hash of the text that distinguishes rows with the same doc_id.
_DOC_KEY = ["doc_id", "variant"]
_SEGMENT_KEY = ["anchor", "segment"]
_EDGE_KEY = ["anchor", "edge"]
_SPAN_SCHEMA = (
    "start int, n_words int, origin_doc_id long, origin_start int, copies long"
)


def deduplicate_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs under a lower doc_id.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (preserving the remaining words' whitespace)
    and ``repeats``: the verified, possibly overlapping spans as zero-based word offsets, with
    their origins and number of ``copies`` in the corpus. Windows are matched against the original
    input, not the deduplicated text.

    All rows are returned. Null text has no words and stays null. Duplicates within a document,
    or between rows with the same doc_id, are preserved. A row with a null doc_id cannot be
    ordered, so it is left unchanged and causes no removals from other rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("variant"),
        struct("*").alias("row"),
    )
    text = col("row.text").cast("string")
    texts = keyed_docs.filter("doc_id IS NOT NULL").select(
        *_DOC_KEY, text.alias("text")
    )

    with ScratchSpace(docs.sparkSession, "de-bruijn") as scratch:
        segments = _find_shared_segments(texts, min_words, scratch)
        occurrences = _find_fragment_occurrences(
            segments, _build_fragments(segments, texts, min_words, scratch), scratch
        )
        paths = scratch.store(
            _with_digests(_build_maximal_paths(occurrences, min_words, scratch), texts),
            "paths",
        )
        candidates = materialize(
            _find_candidate_spans(occurrences, paths), "repeat-claims"
        )
        scratch.release_shuffles()

    schema = f"n_words long, n_removed long, kept_text string, repeats array<struct<{_SPAN_SCHEMA}>>"
    result = batches.map_texts(_verify_and_remove_spans, schema, text, col("claims"))
    return unpack(
        keyed_docs.join(candidates, _DOC_KEY, "left").select(
            "row", result.alias("result")
        )
    )


def _find_shared_segments(texts: DataFrame, k: int, scratch: ScratchSpace) -> DataFrame:
    """Return segments whose anchor is in multiple documents, with its ``branches`` flag."""
    schema = (
        "doc_id long, variant long, start int, n_edges int, anchor long, segment long"
    )
    segments = scratch.store(
        batches.flat_map_texts(texts, partial(_split_segments, k=k), schema), "segments"
    )
    anchors = (
        segments.groupBy("anchor")
        .agg(
            _has_multiple_values("doc_id").alias("shared"),
            _has_multiple_values("segment").alias("branches"),
        )
        .filter("shared")
        .drop("shared")
    )
    shared = scratch.store(
        segments.join(scratch.store(anchors, "anchors"), "anchor"), "shared"
    )
    scratch.release_shuffles()
    return shared


def _build_fragments(
    segments: DataFrame, texts: DataFrame, k: int, scratch: ScratchSpace
) -> DataFrame:
    """Find nonbranching runs of repeated edges (offset, n_edges, origin) per distinct segment."""
    distinct_segments = segments.groupBy(*_SEGMENT_KEY, "n_edges", "branches").agg(
        F.min(struct(*_DOC_KEY, "start")).alias("origin"),
        F.max("doc_id").alias("last_doc_id"),
    )
    segment_struct = struct(*_SEGMENT_KEY, "last_doc_id", "origin.start", "n_edges")
    by_origin = distinct_segments.filter("branches").groupBy(
        "origin.doc_id", "origin.variant"
    )
    segments_to_expand = by_origin.agg(collect_list(segment_struct).alias("segments"))
    edges = batches.flat_map_texts(
        texts.join(segments_to_expand, _DOC_KEY).dropDuplicates(_DOC_KEY),
        partial(_expand_segment_edges, k=k),
        "anchor long, edge long, segment long, offset int, "
        "doc_id long, variant long, start int, last_doc_id long",
    )
    edges = scratch.store(edges, "edges")
    scratch.release_shuffles()

    # An edge's colour is a hash of the set of segments containing it. It changes at every branch.
    repeated_edges = (
        edges.groupBy(*_EDGE_KEY)
        .agg(
            F.min(struct(*_DOC_KEY, "start")).alias("origin"),
            F.max("last_doc_id").alias("last_doc_id"),
            bit_xor("segment").alias("colour"),
        )
        .filter("origin.doc_id < last_doc_id")
        .drop("last_doc_id")
    )
    colour_window = Window.partitionBy(*_SEGMENT_KEY, "colour").orderBy("offset")
    compacted = (
        edges.join(scratch.store(repeated_edges, "repeated-edges"), _EDGE_KEY)
        .withColumn("run", col("offset") - row_number().over(colour_window))
        .groupBy(*_SEGMENT_KEY, "colour", "run")
        .agg(
            F.min("offset").alias("offset"),
            count("*").cast("int").alias("n_edges"),
            F.min("origin").alias("origin"),
        )
        .drop("colour", "run")
    )
    nonbranching = distinct_segments.filter("NOT branches").withColumn("offset", lit(0))
    return compacted.unionByName(nonbranching.select(compacted.columns))


def _find_fragment_occurrences(
    segments: DataFrame, fragments: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return every occurrence of each fragment. Fragments are identified by their origin."""
    start = (col("start") + col("offset")).alias("start")
    joined = segments.drop("n_edges").join(
        scratch.store(fragments, "fragments"), _SEGMENT_KEY
    )
    occurrences = scratch.store(
        joined.select(*_DOC_KEY, start, "n_edges", "origin").distinct(), "visits"
    )
    scratch.release_shuffles()
    return occurrences


def _build_maximal_paths(
    occurrences: DataFrame, k: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the maximal nonbranching paths, as one list per origin document.

    A fragment is merged with its predecessor if it always directly follows that predecessor
    (in-degree 1) and both have the same number of occurrences (out-degree 1).
    """
    origin_end = col("origin").withField("start", col("origin.start") + col("n_edges"))
    doc_window = Window.partitionBy(*_DOC_KEY).orderBy("start")
    is_contiguous = (
        lag(col("start") + col("n_edges")).over(doc_window).eqNullSafe(col("start"))
    )
    is_contiguous &= lag(origin_end).over(doc_window).eqNullSafe(col("origin"))
    fragments = scratch.store(
        occurrences.withColumn("follows", is_contiguous)
        .groupBy("origin", "n_edges")
        .agg(count("*").alias("copies"), bool_and("follows").alias("one_way_in")),
        "degrees",
    )
    predecessors = fragments.select(
        origin_end.alias("origin"), col("copies").alias("copies_before")
    )
    can_merge = col("one_way_in") & col("copies").eqNullSafe(col("copies_before"))
    return (
        fragments.join(predecessors, "origin", "left")
        .select("origin.*", "n_edges", "copies", can_merge.alias("glued"))
        .withColumn("start", F.max(when(~col("glued"), col("start"))).over(doc_window))
        .groupBy(*_DOC_KEY, "start", "copies")
        .agg((F.sum("n_edges") + k - 1).cast("int").alias("n_words"))
        .groupBy(*_DOC_KEY)
        .agg(collect_list(struct("start", "n_words", "copies")).alias("paths"))
    )


def _with_digests(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per path, with the ``digest`` of the words at its origin."""
    digests = batches.map_texts(_hash_spans, "array<binary>", col("text"), col("paths"))
    return (
        texts.join(paths, _DOC_KEY)
        .dropDuplicates(_DOC_KEY)
        .withColumn("digest", digests)
        .select(*_DOC_KEY, inline(arrays_zip("paths", "digest")))
        .select(
            struct(*_DOC_KEY, "paths.start").alias("origin"),
            "paths.n_words",
            "paths.copies",
            "digest",
        )
    )


def _find_candidate_spans(occurrences: DataFrame, paths: DataFrame) -> DataFrame:
    """Collect each document's spans that the graph flags as duplicating an earlier document."""
    candidate = struct(
        "start",
        "n_words",
        col("origin.doc_id").alias("origin_doc_id"),
        col("origin.start").alias("origin_start"),
        "copies",
        "digest",
    )
    matches = occurrences.filter("doc_id > origin.doc_id").join(paths, "origin")
    return matches.groupBy(*_DOC_KEY).agg(
        sort_array(collect_list(candidate)).alias("claims")
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _split_segments(docs: pa.RecordBatch, k: int) -> dict[str, np.ndarray]:
    """Split each text into segments of consecutive windows that share a minimizer."""
    words = batches.split_words(docs["text"])
    span_hasher = SpanHasher(words.values)
    # Longer anchors produce fewer chance matches; shorter ones produce fewer segments.
    anchor_words = -(-3 * k // 8)
    positions = np.arange(max(0, len(words.values) - anchor_words + 1))
    anchors = span_hasher(positions, anchor_words)

    doc_idx, start = batches.enumerate_lists(np.maximum(words.counts - k + 1, 0))
    window_starts = words.offsets[doc_idx] + start
    minimizer_idx = _sliding_argmin(anchors, k - anchor_words + 1)[window_starts]
    first_edge_idx = np.flatnonzero(np.diff(minimizer_idx, prepend=-1))
    n_edges = np.diff(first_edge_idx, append=len(window_starts))
    return {
        **{name: docs[name].take(doc_idx[first_edge_idx]) for name in _DOC_KEY},
        "start": start[first_edge_idx],
        "n_edges": n_edges,
        "anchor": anchors[minimizer_idx[first_edge_idx]].view(np.int64),
        "segment": span_hasher(window_starts[first_edge_idx], n_edges + k - 1).view(
            np.int64
        ),
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _expand_segment_edges(docs: pa.RecordBatch, k: int) -> dict[str, np.ndarray]:
    """Expand each text's ``segments`` into one row per edge."""
    words = batches.split_words(docs["text"])
    segments = docs["segments"].flatten()
    segment_idx, offset = batches.enumerate_lists(segments.field("n_edges").to_numpy())
    doc_idx = docs["segments"].value_parent_indices().to_numpy()[segment_idx]
    start = segments.field("start").to_numpy()[segment_idx] + offset
    return {
        **{name: docs[name].take(doc_idx) for name in _DOC_KEY},
        **{
            name: segments.field(name).take(segment_idx)
            for name in (*_SEGMENT_KEY, "last_doc_id")
        },
        "edge": SpanHasher(words.values)(words.offsets[doc_idx] + start, k).view(
            np.int64
        ),
        "offset": offset,
        "start": start,
    }


def _texts_with_spans(
    texts: pa.Array, spans: pa.ListArray
) -> Iterator[tuple[int, bytes, list]]:
    """Yield (row index, text bytes, word slices) for each text that has spans."""
    flat_spans = spans.flatten()
    starts = flat_spans.field("start").to_numpy()
    slices = list(
        map(
            slice,
            starts.tolist(),
            (starts + flat_spans.field("n_words").to_numpy()).tolist(),
        )
    )
    offsets = batches.counts_to_offsets(spans.value_lengths().fill_null(0))
    for row in np.flatnonzero(np.diff(offsets)):
        yield row, texts[row].as_buffer().to_pybytes(), slices[
            offsets[row] : offsets[row + 1]
        ]


def _hash_spans(texts: pa.Array, spans: pa.ListArray) -> pa.ListArray:
    """Return a 128-bit digest of each span's exact words, independent of the graph's hashes."""
    digests = []
    for _, text, slices in _texts_with_spans(texts, spans):
        words = text.split()
        digests += (xxhash.xxh3_128_digest(b" ".join(words[span])) for span in slices)
    return batches.to_list_array(
        pa.array(digests, pa.binary()), spans.value_lengths().fill_null(0)
    )


def _verify_and_remove_spans(texts: pa.Array, claims: pa.ListArray) -> pa.StructArray:
    candidates = pa.RecordBatch.from_struct_array(claims.flatten())
    is_match = pc.equal(_hash_spans(texts, claims).flatten(), candidates["digest"])
    counts = np.bincount(
        claims.value_parent_indices().filter(is_match), minlength=len(texts)
    )
    verified = candidates.filter(is_match).drop_columns("digest").to_struct_array()
    repeats = batches.to_list_array(verified, counts)

    deduped_texts = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row, text, slices in _texts_with_spans(texts, repeats):
        words_with_whitespace = re.findall(rb"\S+\s*", text)
        keep_mask = np.ones(len(words_with_whitespace), bool)
        for span in slices:
            keep_mask[span] = False
        indent = text[: len(text) - len(text.lstrip())]
        deduped_texts[row] = indent + b"".join(
            compress(words_with_whitespace, keep_mask.tolist())
        )
        n_removed[row] = len(keep_mask) - keep_mask.sum()
    return batches.to_struct_array(
        n_words=batches.split_words(texts).counts,
        n_removed=n_removed,
        kept_text=pa.array(deduped_texts, pa.binary()).view(pa.string()),
        repeats=repeats,
    )
