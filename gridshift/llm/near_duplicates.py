"""Cluster near duplicates using BagMinHash LSH banding and multiset overlap verification.

Two texts have an edge if they share a band and the weighted Jaccard similarity of their shingle
counts meets the threshold. Classes are the connected components of this graph, computed without
enumerating all pairs in a bucket:

1. Exact duplicates are collapsed into one node.
2. Each bucket's members are verified against its hub, the member with the most total collisions.
3. If all other members then belong to the same hub, no further edge among them can change a class.
   Only the remaining buckets are searched, with an exact prefix filter (Xiao et al., "Efficient
   similarity joins for near duplicate detection", 2008), and only across different hubs.

There are no size caps: comparisons for boilerplate and large duplicate groups are pruned only
when they provably cannot affect the result.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    first,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
    when,
)

from gridshift.llm.bagminhash import band_hashes, build_shingle_bags
from gridshift.llm.batches import map_texts
from gridshift.llm.components import connected_components
from gridshift.llm.corpus import deduplicate_by_key
from gridshift.sources.scratch import ScratchSpace
from gridshift.sources.storage import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection. Word comparison is exact and case-sensitive.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_slots: int = 5

    def __post_init__(self):
        sizes = self.shingle_words, self.n_bands, self.band_slots
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError("the threshold must be in (0, 1] and the sizes positive")


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, ``class_id`` (the class's minimum doc_id) and ``class_size`` per input row.

    Identical texts always share a class, even if empty. A text shorter than the shingle size is
    treated as a single shingle. A null text shares a class only with null texts that have the
    same doc_id. Rows with a null or duplicate doc_id are clustered by text like any other row.
    Empty input produces an empty result.
    """
    rows = docs.select("doc_id", _text_key())
    classes = _compute_classes(docs, config)
    return rows.join(classes, "text_key").select(
        "doc_id", col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class, with all columns, choosing the lowest doc_id (nulls last)."""
    canonical_keys = (
        _compute_classes(docs, config)
        .filter("text_key = keeper.text_key")
        .select("keeper")
    )
    rows = docs.select(_row_key().alias("keeper"), struct("*").alias("row"))
    return (
        deduplicate_by_key(rows, "keeper")
        .join(canonical_keys, "keeper", "left_semi")
        .select("row.*")
    )


def _text_key() -> Column:
    fallback_key = concat_ws(
        " ", lit("no text for document"), col("doc_id").cast("string")
    )
    return coalesce(unhex(md5("text")), fallback_key.cast("binary")).alias("text_key")


def _row_key() -> Column:
    """Build a row key that sorts by doc_id with nulls last."""
    return struct(col("doc_id").isNull().alias("anonymous"), "doc_id", _text_key())


def _compute_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return text_key, ``keeper`` (the canonical row's key) and class_size per distinct text."""
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        nodes = scratch.store(_build_nodes(docs, config), "nodes")
        members = _bucket_members(nodes, scratch)
        candidates = nodes.join(members, "node", "left_semi")
        bags = scratch.store(_build_node_bags(docs, candidates, config), "bags")
        scratch.release_shuffles()

        hubs = members.groupBy("bucket").agg(F.max("standing").alias("hub"))
        spokes = members.join(scratch.store(hubs, "hubs"), "bucket").filter(
            "node != hub.node"
        )
        hub_pairs = spokes.select(
            "node", col("hub.node").alias("other"), "hub"
        ).distinct()
        hub_edges = scratch.store(_verify_pairs(hub_pairs, bags, config), "hub-links")
        scratch.release_shuffles()

        unresolved = scratch.store(
            bags.join(_find_unresolved_nodes(spokes, hub_edges, scratch), "node"),
            "open",
        )
        cross_hub_pairs = _prefix_filter_pairs(unresolved, config, scratch)
        cross_hub_edges = _verify_pairs(cross_hub_pairs, unresolved, config)
        roots = connected_components(
            hub_edges.drop("hub").unionByName(cross_hub_edges), scratch
        )

        labeled_nodes = nodes.join(roots, "node", "left").select(
            "first", "copies", coalesce("root", "node").alias("root")
        )
        labeled_nodes = scratch.store(labeled_nodes, "rooted")
        class_stats = labeled_nodes.groupBy("root").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
        )
        classes = labeled_nodes.join(scratch.store(class_stats, "totals"), "root")
        classes = materialize(
            classes.select("first.text_key", "keeper", "class_size"), "classes"
        )
        scratch.release_shuffles()
    return classes


def _build_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text, with its id, minimum row key, row count and LSH buckets."""

    def compute_buckets(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        return band_hashes(bags, config.n_bands, config.band_slots)

    signature = map_texts(compute_buckets, "array<long>", col("text").cast("string"))
    return (
        docs.select(_row_key().alias("row"), signature.alias("buckets"))
        .groupBy("row.text_key")
        .agg(
            F.min("row").alias("first"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "first", "copies", "buckets"
        )
    )


def _bucket_members(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the members of multi-node buckets. ``standing`` ranks them by collision count."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = scratch.store(
        entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    collisions = (
        F.sum(col("count") - 1).over(Window.partitionBy("node")).alias("collisions")
    )
    rank_key = struct(collisions, "node").alias("standing")
    members = entries.join(shared_buckets, "bucket").select("bucket", "node", rank_key)
    members = scratch.store(members, "members")
    scratch.release_shuffles()
    return members


def _build_node_bags(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def extract_elements(texts: pa.Array) -> pa.Array:
        return build_shingle_bags(texts, config.shingle_words).elements()

    texts = docs.select(_row_key().alias("first"), col("text").cast("string"))
    bag = map_texts(extract_elements, "array<long>", col("text")).alias("bag")
    return (
        texts.join(nodes, "first")
        .dropDuplicates(["first"])
        .select("node", "buckets", bag)
    )


def _verify_pairs(
    pairs: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter ``pairs`` (node, other) to those that share a bucket and meet the threshold."""
    other_bags = bags.select("node", "buckets", "bag").toDF(
        "other", "other_buckets", "other_bag"
    )
    overlap = F.size(array_intersect("bag", "other_bag"))
    return (
        pairs.join(bags, "node")
        .join(other_bags, "other")
        .filter(arrays_overlap("buckets", "other_buckets"))
        .filter(overlap >= _min_overlap(F.size("bag"), F.size("other_bag"), config))
        .select(pairs.columns)
    )


def _min_overlap(size: Column, other_size: Column, config: SimilarityConfig) -> Column:
    """Return the overlap these bag sizes need to meet the threshold, minus a rounding tolerance."""
    return (size + other_size) * (config.threshold / (1 + config.threshold)) - 1e-6


def _find_unresolved_nodes(
    spokes: DataFrame, hub_edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return nodes from buckets that may contain undiscovered edges.

    A node's ``family`` is its highest-ranked verified hub, or the node itself if it has none.
    """
    best_hubs = hub_edges.groupBy("node").agg(F.max("hub").alias("family"))
    spokes = spokes.join(best_hubs, "node", "left").select(
        "bucket", "node", coalesce("family", "standing").alias("family")
    )
    spokes = scratch.store(spokes, "spokes")
    is_mixed = (F.min("family.node") < F.max("family.node")).alias("mixed")
    mixed_buckets = scratch.store(
        spokes.groupBy("bucket").agg(is_mixed).filter("mixed"), "mixed-buckets"
    )
    return spokes.join(mixed_buckets, "bucket").select("node", "family").distinct()


def _prefix_filter_pairs(
    bags: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return all cross-family candidate pairs that could meet the threshold.

    With elements sorted by ascending frequency, a pair's overlap is bounded by the suffix length
    (``rest``) of either bag, starting at their first shared element. Elements that occur in only
    one family cannot contribute.
    """
    size, suffix_length = col("size"), col("rest")
    entries = bags.select(
        "node",
        col("family.node").alias("family"),
        col("family.collisions").alias("weight"),
        F.size("bag").alias("size"),
        explode("bag").alias("element"),
    )
    # Track each element's highest-weight family (the large one) to avoid joining it with itself.
    element_stats = entries.groupBy("element").agg(
        count("*").alias("frequency"),
        (F.min("family") < F.max("family")).alias("shared"),
        max_by("family", "weight").alias("main_family"),
    )
    element_stats = scratch.store(element_stats.filter("shared"), "elements")
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "element")
    prefixes = (
        entries.join(element_stats, "element")
        .withColumn("rest", row_number().over(frequency_window))
        .filter(suffix_length >= _min_overlap(size, size * config.threshold, config))
        .selectExpr(
            "element", "node", "family", "size", "rest", "family = main_family AS main"
        )
    )
    prefixes = scratch.store(prefixes, "prefixes")
    scratch.release_shuffles()

    # For the smaller bag of a pair, the shared element must occur in an even shorter prefix.
    join_flags = when(col("main"), lit([False])).otherwise(lit([False, True]))
    short_prefixes = prefixes.filter(
        suffix_length >= _min_overlap(size, size, config)
    ).select(
        "element",
        explode(join_flags).alias("main"),
        col("node").alias("other"),
        *(col(name).alias(f"other_{name}") for name in ("family", "size", "rest")),
    )
    # Join to distinct sizes before nodes to avoid generating pairs that fail the size filter.
    join_keys = ["element", "main", "other_size"]
    min_overlap = _min_overlap(size, col("other_size"), config)
    return (
        prefixes.join(
            scratch.store(short_prefixes.select(join_keys).distinct(), "sizes"),
            ["element", "main"],
        )
        .filter(
            col("other_size").between(min_overlap, size)
            & (suffix_length >= min_overlap)
        )
        .join(short_prefixes, join_keys)
        .filter(
            (col("family") != col("other_family")) & (col("other_rest") >= min_overlap)
        )
        .filter("other_size < size OR other < node")
        .select("node", "other")
        .distinct()
    )
