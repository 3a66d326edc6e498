"""Candidate generation for set similarity joins, using chosen-path trees.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
branch of a node samples MinHash positions, and a set is hashed to a child by its tokens at those
positions. A node has enough branches for a similar pair to share more than one child on average, so
the pair has a constant collision probability at any depth, while dissimilar sets quickly separate.

A node is represented by a 64-bit label on rows, and its size by a pre-aggregated count. Only small
nodes are ever collected into a single task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from jobmill.llm.shingles import (
    TOKEN_BYTES,
    TOKENS,
    find_components,
    make_sketch_predicate,
    sketch_tolerance,
)
from jobmill.llm.tasks import map_groups
from jobmill.operators.frames import union_by_name
from jobmill.operators.skew import splittable_join
from jobmill.sources.scratch import ScratchDirectory

# Branching cannot shrink a node in which at least this fraction of pairs have similar sketches.
DENSITY_THRESHOLD = 0.75


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and tuning parameters for the chosen-path search.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity of a matching pair, in percent.
        recall: Minimum probability of finding a pair at the similarity threshold, at any depth.
            Determines the number of trees. Recall is much higher at the first level of nodes.
        leaf_size: Maximum number of sets in a node that is compared exhaustively.
        max_depth: Depth at which a large node is verified without branching, like a dense one.
        block_docs, block_shingles: Approximate number of sets and shingles per verification block.
        seed: Random seed for the trees.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.999
    leaf_size: int = 64
    max_depth: int = 12
    block_docs: int = 256
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.max_depth,
            self.block_docs,
            self.block_shingles,
        )
        if min(*sizes, self.leaf_size - 1) < 1:
            raise ValueError("sizes must be positive, and leaf_size at least 2")
        if not (0 < self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError("min_percent must be 1 to 100, and recall between 0 and 1")

    @property
    def step(self) -> int:
        """Tokens per level, chosen so a similar pair collides on about 40% of branches."""
        similarity = min(self.min_percent, 90) / 100
        return max(1, round(math.log(0.4) / math.log(similarity)))

    @property
    def fan_out(self) -> int:
        """Number of branches per node."""
        return math.ceil(1.2 / self._shared_branch)

    @property
    def trees(self) -> int:
        """Number of independent trees needed to reach the target recall."""
        miss_probability = 0.0
        for _ in range(self.max_depth):
            miss_probability = (
                1 - self._shared_branch * (1 - miss_probability)
            ) ** self.fan_out
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_probability))
            if miss_probability
            else 1
        )

    @property
    def tolerance(self) -> int:
        """Maximum number of differing sketch tokens for a pair to qualify for verification."""
        return sketch_tolerance(self.min_percent / 100, (1 - self.recall) / 100)

    @property
    def _shared_branch(self) -> float:
        return (self.min_percent / 100) ** self.step


def find_candidate_cells(
    sets: DataFrame, config: ChosenPathConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Group potentially similar sets into candidate cells.

    Returns one row per set and cell, with the set's `id` and the cell's smallest id as `anchor`.
    Both sets of every detected pair share a cell.

    Args:
        sets: Distinct sets, with `id`, `tokens` and `sketch` columns.
    """
    tokens = sets.select("id", "tokens")
    sketches = sets.select("id", "sketch")
    roots = tokens.withColumn("node", lit(config.seed).cast("long"))
    members = _branch_nodes(roots, config.trees * config.fan_out, config.step)
    leaves, cells = [], []
    for depth in range(1, config.max_depth + 1):
        nodes = members.groupBy("node").agg(
            count("*").alias("size"), F.min("id").alias("anchor")
        )
        # Force a sort-merge join: Spark's size estimate ignores that branching multiplies rows, so
        # it would otherwise broadcast them.
        shared_nodes = nodes.filter(col("size") > 1).hint("merge")
        members_with_stats = scratch.table(
            splittable_join(members, shared_nodes, ["node"])
        )
        leaves.append(
            members_with_stats.filter(col("size") <= config.leaf_size).select(
                "node", "id"
            )
        )
        large_node_rows = members_with_stats.filter(col("size") > config.leaf_size)
        if depth == config.max_depth or large_node_rows.isEmpty():
            cells.append(large_node_rows.select("anchor", "id"))
            break
        dense_nodes = scratch.table(
            _find_dense_nodes(large_node_rows, sketches, config)
        )
        cells.append(
            splittable_join(large_node_rows, dense_nodes, ["node"], "left_semi").select(
                "anchor", "id"
            )
        )
        sparse_node_rows = splittable_join(
            large_node_rows, dense_nodes, ["node"], "left_anti"
        ).select("node", "id")
        members = _branch_nodes(
            sparse_node_rows.join(tokens, "id"), config.fan_out, config.step
        )

    compare = partial(_compare_leaf, config.tolerance)
    leaf_rows = union_by_name(leaves).join(sketches, "id")
    leaf_cells = map_groups(
        leaf_rows, ["node"], ["id", "sketch"], compare, "anchor long, id long"
    )
    return union_by_name([leaf_cells, *cells])


def _branch_nodes(
    members: DataFrame, num_branches: int, tokens_per_level: int
) -> DataFrame:
    """Assign each member to one child node per branch by hashing its sampled tokens."""
    rows = members.withColumn("branch", explode(sequence(lit(1), lit(num_branches))))
    positions = (
        pmod(xxhash64("node", "branch", lit(n)), lit(TOKENS))
        for n in range(tokens_per_level)
    )
    sampled_tokens = [
        substring("tokens", pos.cast("int") * TOKEN_BYTES + 1, TOKEN_BYTES)
        for pos in positions
    ]
    return rows.select(xxhash64("node", "branch", *sampled_tokens).alias("node"), "id")


def _find_dense_nodes(
    large_node_rows: DataFrame, sketches: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Find large nodes that are too dense to branch, sampling about `leaf_size` members of each.

    Sampling only selects the comparison strategy; no member is excluded from comparison.
    """
    sampled = large_node_rows.filter(
        pmod(xxhash64("node", "id"), "size") < config.leaf_size
    )
    rows = sampled.select("node", "id").join(sketches, "id")
    values = [col("node").alias("label"), "sketch"]
    return map_groups(
        rows, ["node"], values, partial(_emit_if_dense, config.tolerance), "node long"
    )


def _emit_if_dense(tolerance: int, rows: list[tuple]) -> Iterator[tuple]:
    nodes, sketches = zip(*rows, strict=True)
    is_similar = make_sketch_predicate(sketches, tolerance)
    matches = [is_similar(*pair) for pair in combinations(range(len(rows)), 2)]
    if matches and sum(matches) >= DENSITY_THRESHOLD * len(matches):
        yield nodes[:1]


def _compare_leaf(tolerance: int, rows: list[tuple]) -> Iterator[tuple]:
    ids, sketches = zip(*rows, strict=True)
    for component in find_components(
        range(len(ids)), make_sketch_predicate(sketches, tolerance)
    ):
        if len(component) > 1:
            anchor = min(ids[member] for member in component)
            yield from ((anchor, ids[member]) for member in component)
