"""Distributed union-find (connected components), with edges and forests stored as DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from jobmill.operators.frames import union_by_name
from jobmill.operators.skew import splittable_join
from jobmill.sources.scratch import ScratchDirectory


def union_find(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Each iteration attaches every root to its smallest neighbour (union), compresses paths until the
    trees are flat (find), and keeps the edges that still connect two trees. The number of connected
    trees at least halves every two iterations. The union step is pre-aggregated and skewed joins
    can be split, so nodes can have any degree.

    Args:
        edges: Two columns of the same orderable type. Duplicates, self-loops and edges with a null
            endpoint are ignored.
    """
    edges = scratch.table(_canonicalize_links(edges))
    forests = []
    while not edges.isEmpty():
        forest = _compress_paths(
            edges.groupBy("node").agg(F.min("root").alias("root")), scratch
        )
        forests.append(forest)
        endpoints = edges.toDF("one", "other")
        edges = scratch.table(
            _canonicalize_links(find(find(endpoints, "one", forest), "other", forest))
        )
    if len(forests) > 1:
        return _compress_paths(union_by_name(forests), scratch)
    return forests[0] if forests else edges


def find(df: DataFrame, node_col: str, forest: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its root."""
    joined = splittable_join(df, forest.toDF(node_col, "_root"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("_root", node_col)).drop("_root")


def _canonicalize_links(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    endpoints = edges.toDF("one", "other").filter(col("one") != col("other"))
    oriented = endpoints.select(greatest("one", "other"), least("one", "other"))
    return oriented.toDF("node", "root").distinct()


def _compress_paths(forest: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        with_grandparents = scratch.table(
            splittable_join(forest, forest.toDF("root", "above"), ["root"], "left")
        )
        forest = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )
        if with_grandparents.filter(col("above").isNotNull()).isEmpty():
            return forest
