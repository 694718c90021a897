"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from gridshift.sources.scratch import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in ``input_edges`` (node, other) to ``root``, its smallest reachable node.

    Roots have no output row. Each iteration links every node to its smallest neighbor, flattens
    the trees by pointer jumping and contracts them. A node not merged in one iteration is merged
    in the next, so the iteration count is logarithmic in the size of the largest component.
    """
    edges = scratch.store(_canonicalize_edges(input_edges), "edges")
    roots = edges.select("node", col("other").alias("root")).limit(0)
    while not edges.isEmpty():
        trees = _compress_paths(
            edges.groupBy("node").agg(F.min("other").alias("root")), scratch
        )
        roots = _replace_with_roots(roots, "root", trees).unionByName(trees)
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "node", trees), "other", trees
        )
        edges = scratch.store(_canonicalize_edges(contracted), "edges")
    return roots.select("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter("node != other").select(*endpoints).distinct()


def _compress_paths(trees: DataFrame, scratch: ScratchSpace) -> DataFrame:
    trees = scratch.store(trees, "trees")
    while True:
        previous = trees.withColumn("was", col("root"))
        updated = scratch.store(_replace_with_roots(previous, "root", trees), "trees")
        trees = updated.select("node", "root")
        if updated.filter("root != was").isEmpty():
            return trees


def _replace_with_roots(df: DataFrame, column: str, trees: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    lookup = trees.select(col("node").alias(column), col("root").alias("moved_to"))
    remapped = df.join(lookup, column, "left").withColumn(
        column, coalesce("moved_to", column)
    )
    return remapped.drop("moved_to")
