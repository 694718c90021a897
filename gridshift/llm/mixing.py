"""Mix sources according to target weights, in fixed-length token blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. A source's n-th slot gets block ``permute(n)``, with a new permutation per epoch, so blocks are
   sampled without replacement within an epoch.
4. Blocks and slots are joined on source and block index.

The plan is computed from token counts alone and depends only on the data and the config, never on
the partitioning. No task holds more than about the square root of a source's document count.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from gridshift.functions.evaluation import let_bind
from gridshift.llm.batches import enumerate_lists, ship_package
from gridshift.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    deduplicate_by_key,
    text_or_empty,
    unpack,
    words,
)
from gridshift.llm.hashing import GOLDEN_GAMMA, mix64
from gridshift.sources.storage import materialize

# Number of consecutive shards sampled as a group. Each group has an equal quota of every source,
# so groups can be sampled in parallel and sampling noise does not accumulate.
_STRETCH_SHARDS = 64
_BLOCK_KEY = ["source_index", "block"]
_SLOT_SCHEMA = (
    "shard long, slot long, source_index long, epoch long, block long, length long"
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function
    that takes all sources, in code point order with null last, and returns their weights.
    ``budget`` is the mix size as a multiple of the corpus token count. No token is sampled more
    than ``max_epochs`` times. Each shard has about ``shard_blocks`` blocks. One row per source is
    collected and broadcast, so exceeding ``max_sources`` raises an error.
    """

    weights: Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
    budget: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    shard_blocks: int = 4096
    seed: int = 0
    max_sources: int = 1_000_000

    def __post_init__(self):
        if (
            min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
            or self.budget < 0
        ):
            raise ValueError(
                "epochs, blocks and shards must be positive, the budget not negative"
            )

    def targets(self, sources: list[str | None], sizes: np.ndarray) -> np.ndarray:
        """Return token targets per source, redistributing excess over ``max_epochs`` by weight."""
        spec = self.weights
        weights = (
            spec(sources) if callable(spec) else [spec.get(name, 0) for name in sources]
        )
        weights = np.array(weights, float)
        if not (np.isfinite(weights) & (weights >= 0)).all():
            raise ValueError("weights must be finite and not negative")
        limits = self.max_epochs * sizes
        capped = np.zeros(len(sources), bool)
        while True:
            remaining = self.budget * sizes.sum() - limits[capped].sum()
            targets = np.where(
                capped, limits, remaining * weights / (weights[~capped].sum() or 1)
            )
            if (targets <= limits).all():
                return targets
            capped |= targets > limits


class CorpusMix:
    """A weighted mix of ``docs`` (doc_id, source, text), as specified by ``config``.

    ``tokens`` is an array column that defaults to the words of the text. Each source meets its
    target to the nearest token, so the last block of each epoch and the final block may be partial.

    Null is treated as a regular value for source and doc_id. Null or empty text has size 0 and is
    never sampled; long text spans multiple blocks. Rows are deduplicated by doc_id, source and
    content. Empty input produces empty results.
    """

    def __init__(
        self, docs: DataFrame, config: MixConfig, tokens: Column | None = None
    ):
        self._recipe = config
        self._by_words = tokens is None
        content_hash = xxhash64("text" if tokens is None else tokens)
        self._docs = docs.select(
            struct("doc_id", "source", content_hash.alias("content")).alias("doc"),
            (words(text_or_empty()) if tokens is None else tokens).alias("tokens"),
            struct("*").alias("row"),
        )
        size = coalesce(array_size("tokens"), lit(0)).cast("long").alias("size")
        doc_sizes = materialize(self._docs.select("doc", size).distinct(), "mix-sizes")
        sources = _compute_source_targets(doc_sizes, config)
        self._layout = materialize(
            _assign_offsets(doc_sizes, sources, config.seed), "mix-layout"
        )
        self._slots = _slots(doc_sizes, sources, config)

    def spans(self) -> DataFrame:
        """Return token span assignments: shard, slot, epoch, doc_id, source, start and n_tokens."""
        return self._spans().select(
            "shard", "slot", "epoch", "doc.doc_id", "doc.source", "start", "n_tokens"
        )

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, and tokens sampled (``taken``)."""
        sampled_counts = (
            self._spans().groupBy("doc").agg(F.sum("n_tokens").alias("taken"))
        )
        return self._layout.join(sampled_counts, "doc", "left").select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "doc.source",
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: shard, slot, source, epoch and ``tokens``."""

        def slice_tokens(segment: Column) -> Column:
            tokens = F.slice("tokens", segment["start"] + 1, segment["n_tokens"])
            return struct(segment["block"].alias("block"), tokens.alias("tokens"))

        segments = (
            deduplicate_by_key(self._docs, "doc")
            .join(self._layout.filter("size > 0"), "doc")
            .select(
                "source_index",
                "doc.source",
                "offset",
                inline(transform(self._pieces(), slice_tokens)),
            )
        )
        ordered_tokens = sort_array(collect_list(struct("offset", "tokens")))["tokens"]
        blocks = segments.groupBy(*_BLOCK_KEY).agg(
            first("source").alias("source"), flatten(ordered_tokens).alias("tokens")
        )
        tokens = F.slice("tokens", 1, col("length").cast("int")).alias("tokens")
        return blocks.join(self._slots, _BLOCK_KEY).select(
            "shard", "slot", "source", "epoch", tokens
        )

    def documents(self) -> DataFrame:
        """Return each input document once per ``epoch`` that samples from it.

        If an epoch samples only some of a document's blocks, ``text`` contains only their words.
        """
        if not self._by_words:
            raise ValueError("texts can be cut only in a mix of their own words")
        spans = sort_array(collect_list(struct("start", "n_tokens"))).alias("spans")
        doc_epochs = (
            self._spans()
            .groupBy("doc", "epoch")
            .agg(spans, (F.sum("n_tokens") == F.max("size")).alias("whole"))
        )

        def build_excerpt(tokens: Column) -> Column:
            parts = transform(
                "spans", lambda s: F.slice(tokens, s["start"] + 1, s["n_tokens"])
            )
            return array_join(flatten(parts), "")

        spaced_words = regexp_extract_all(
            "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        text = when(col("whole"), col("row.text")).otherwise(
            let_bind(spaced_words, build_excerpt)
        )
        result = struct(text.alias("text"), "epoch").alias("result")
        return unpack(
            deduplicate_by_key(self._docs, "doc")
            .join(doc_epochs, "doc")
            .select("row", result)
        )

    def _pieces(self) -> Column:
        """Split a document into one segment per block that it overlaps."""
        block_size = self._recipe.block_tokens
        offset = col("offset")
        end = col("offset") + col("size")

        def build_segment(block: Column) -> Column:
            start = greatest(block * block_size, offset)
            return struct(
                block.alias("block"),
                (start - block * block_size).alias("position"),
                (start - offset).cast("int").alias("start"),
                (least((block + 1) * block_size, end) - start)
                .cast("int")
                .alias("n_tokens"),
            )

        blocks = expr(
            f"sequence(offset div {block_size}, (offset + size - 1) div {block_size})"
        )
        return transform(blocks, build_segment)

    def _spans(self) -> DataFrame:
        segments = self._layout.filter("size > 0").select(
            "doc", "size", "source_index", inline(self._pieces())
        )
        clipped_length = least("n_tokens", col("length") - col("position")).cast("int")
        spans = segments.join(self._slots, _BLOCK_KEY).withColumn(
            "n_tokens", clipped_length
        )
        return spans.filter("n_tokens > 0")


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map ``index`` through the permutation of ``range(size)`` determined by the uint64 ``key``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    result = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits, round_key = half_bits[pending], key[pending]
        mask = (np.uint64(1) << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for _ in range(6):
            round_key = mix64(round_key + GOLDEN_GAMMA)
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        result[pending] = (left << bits) | right
        pending = pending[result[pending] >= size[pending]]
    return result.astype(np.int64)


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    totals = doc_sizes.groupBy("doc.source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = totals.limit(config.max_sources + 1).toArrow().sort_by("source")
    if len(sources) > config.max_sources:
        raise ValueError(
            f"more than {config.max_sources} sources; group them or raise max_sources"
        )
    targets = config.targets(
        sources["source"].to_pylist(), sources["source_size"].to_numpy()
    )
    sources = sources.append_column("source_index", pa.array(np.arange(len(sources))))
    return sources.append_column("target", pa.array(targets, pa.float64()))


def _assign_offsets(doc_sizes: DataFrame, sources: pa.Table, seed: int) -> DataFrame:
    """Add each document's token ``offset`` within its source, using a two-level prefix sum."""
    sources_df = broadcast(doc_sizes.sparkSession.createDataFrame(sources))
    sort_key = xxhash64(lit(seed), "doc")
    bucket = floor((sort_key / 2.0**64 + 0.5) * sqrt("n_docs"))
    docs = doc_sizes.join(sources_df, col("doc.source").eqNullSafe(col("source")))
    docs = docs.withColumn("lane", bucket)

    def sum_preceding(column: str, window: Window) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    bucket_key = ["source_index", "lane"]
    buckets = docs.groupBy(*bucket_key).agg(F.sum("size").alias("lane_size"))
    bucket_start = sum_preceding(
        "lane_size", Window.partitionBy("source_index").orderBy("lane")
    )
    local_offset = sum_preceding(
        "size", Window.partitionBy(*bucket_key).orderBy(sort_key, "doc")
    )
    return docs.join(buckets.withColumn("lane_start", bucket_start), bucket_key).select(
        "doc",
        "size",
        "source_index",
        "source_size",
        "target",
        (col("lane_start") + local_offset).alias("offset"),
    )


def _slots(doc_sizes: DataFrame, sources: pa.Table, config: MixConfig) -> DataFrame:
    """Return one row per shard slot, with its assigned block and the number of tokens to use."""
    block_size = config.block_tokens
    sizes = sources["source_size"].to_numpy()
    targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
    n_blocks = -(-sizes // block_size)
    full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quota = full_epochs * n_blocks - (-remainder // block_size)
    n_shards = int(-(-quota.sum() // config.shard_blocks))
    keys = np.random.default_rng(config.seed).integers(
        2**64, size=len(sizes), dtype=np.uint64
    )

    def assign_blocks(
        shard: int, source: np.ndarray, sample_idx: np.ndarray
    ) -> pa.RecordBatch:
        epoch, position = np.divmod(sample_idx, n_blocks[source])
        # A source's partial block comes last in each epoch, so only full blocks are permuted.
        block = position.copy()
        n_full = sizes[source] // block_size
        is_full = position < n_full
        key = keys[source] + epoch.astype(np.uint64)
        block[is_full] = permute(position[is_full], n_full[is_full], key[is_full])
        remaining = (
            np.minimum(sizes[source], targets[source] - epoch * sizes[source])
            - position * block_size
        )
        columns = [
            np.full(len(sample_idx), shard),
            np.arange(len(sample_idx)),
            source,
            epoch,
            block,
        ]
        names = [column.split()[0] for column in _SLOT_SCHEMA.split(",")]
        return pa.record_batch([*columns, np.minimum(remaining, block_size)], names)

    def count_blocks_before(shard: int) -> np.ndarray:
        """Return each source's cumulative block quota before ``shard``.

        A per-source phase offset keeps small sources from all landing in the same shards.
        """
        phase = (keys % n_shards).astype(object)
        return ((quota.astype(object) * shard + phase) // n_shards).astype(np.int64)

    def sample_shard_group(start: int) -> Iterator[pa.RecordBatch]:
        end = min(start + _STRETCH_SHARDS, n_shards)
        sampled = count_blocks_before(start)
        limits = count_blocks_before(end)
        for shard in range(start, end):
            rng = np.random.default_rng([config.seed, 1, shard])
            counts = _draw_counts(
                rng, (limits - sampled).sum() // (end - shard), limits - sampled
            )
            source, local_idx = enumerate_lists(counts)
            order = rng.permutation(len(source))
            yield assign_blocks(
                shard, source[order], (sampled[source] + local_idx)[order]
            )
            sampled = sampled + counts

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                yield from sample_shard_group(start)

    ship_package()
    shard_groups = doc_sizes.sparkSession.range(0, n_shards, _STRETCH_SHARDS)
    # Force a sort-merge join: Spark estimates the output size from the number of shard groups,
    # so it would otherwise broadcast the slots no matter how many there are.
    return shard_groups.mapInArrow(generate_slots, _SLOT_SCHEMA).hint("merge")


def _draw_counts(
    rng: np.random.Generator, n_slots: int, quota: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``quota``, resampling any excess over it."""
    counts = np.zeros_like(quota)
    while n_unfilled := n_slots - counts.sum():
        remaining = quota - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts
