"""Connected components by repeated local contraction.

Follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions"
(2018). Each iteration merges every node into the node of lowest random priority within two hops.
The graph shrinks by a constant factor per iteration, so even a long chain converges quickly.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from jobmill.operators.skew import splittable_join
from jobmill.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the `(node, neighbour)` edges with a representative of its `component`."""
    graph = checkpoint(_symmetrize_edges(edges).distinct())
    merges = []
    for seed in count():
        merges.append(checkpoint(_find_merge_targets(graph, seed)))
        graph = checkpoint(_shrink(graph, merges[-1]))
        if graph.isEmpty():
            break

    # Later iterations merge earlier components, so propagate labels back from the smallest graph.
    labels = merges.pop()
    for previous_merge in reversed(merges):
        joined = splittable_join(
            previous_merge, labels.toDF("component", "root"), ["component"], "left"
        )
        labels = joined.select("node", coalesce("root", "component").alias("component"))
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward_edge = struct("node", "neighbour")
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(forward_edge, reverse_edge)))


def _find_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node within two hops, including itself."""
    # Use hashes instead of random numbers so that task retries are deterministic.
    node_priority, neighbour_priority = (
        struct(
            xxhash64(lit(seed), endpoint).alias("priority"), col(endpoint).alias("id")
        )
        for endpoint in ("node", "neighbour")
    )
    one_hop = graph.groupBy("neighbour").agg(
        F.min(least(node_priority, neighbour_priority)).alias("best")
    )
    two_hops = splittable_join(graph, one_hop, ["neighbour"]).groupBy("node")
    return two_hops.agg(F.min("best")["id"].alias("component"))


def _shrink(graph: DataFrame, targets: DataFrame) -> DataFrame:
    """Contract each component to a single node, dropping self-loops and duplicate edges."""
    source_labelled = splittable_join(graph, targets, ["node"])
    both_labelled = splittable_join(
        source_labelled, targets.toDF("neighbour", "other"), ["neighbour"]
    )
    cross_edges = both_labelled.filter(col("component") != col("other"))
    return cross_edges.select("component", "other").toDF("node", "neighbour").distinct()
