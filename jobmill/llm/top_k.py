"""Exact top-k inner product search over any number of vectors and queries.

Candidates are hash-partitioned into shards and queries into blocks. Each task searches one shard's
ball tree for one block, which bounds its memory use. Shards are searched in waves of increasing
size. Each query's current k-th best score is passed to all tasks in the next wave as an initial
pruning threshold.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from jobmill.llm.ball_tree import TopKSearch, lowest_score
from jobmill.sources.scratch import ScratchDirectory, materialize

WAVE_GROWTH = 8


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down, or return null unless all are finite."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 4096,
    leaf_size: int = 128,
) -> DataFrame:
    """Return up to k top-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an `embedding`; other columns are ignored. Scores are
    exact 64-bit integers if both contain integer vectors, and doubles otherwise. Ties go to the
    smaller id. Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Rows are deduplicated by id, keeping the smallest vector. Short vectors are zero-padded. The
    result is empty if either input is empty.

    Args:
        skip_own_id: Whether to exclude the candidate with the same id as the query.
        shard_rows, block_rows: Approximate number of candidates and queries per task.
    """
    if min(k, shard_rows, block_rows, leaf_size) < 1:
        raise ValueError("k and all sizes must be positive")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    schema = f"query_id long, vec_id long, score {dtype}"
    search = partial(_search_tile, k=k, skip_own_id=skip_own_id, leaf_size=leaf_size)

    with ScratchDirectory(queries.sparkSession, "top-k") as scratch:
        queries, num_blocks = _partition_vectors(
            queries, dtype, block_rows, "block", scratch
        )
        candidates, num_shards = _partition_vectors(
            candidates, dtype, shard_rows, "shard", scratch
        )
        wave_queries = queries.withColumn("floor", lit(None).cast(dtype))
        top_k, first_shard, last_shard = None, 0, 0
        while True:
            wave = candidates.filter(col("shard").between(first_shard, last_shard))
            tiles = _explode_range(
                wave_queries, "shard", first_shard, last_shard
            ).groupBy("shard", "block")
            tiles = tiles.cogroup(
                _explode_range(wave, "block", 0, num_blocks - 1).groupBy(
                    "shard", "block"
                )
            )
            hits = tiles.applyInArrow(lambda block, shard: search(block, shard), schema)
            top_k = _select_top_k(
                hits if top_k is None else hits.unionByName(top_k.drop("rank")), k
            )
            if last_shard == num_shards - 1:
                return materialize(top_k, "top-k")
            top_k = scratch.table(top_k)
            thresholds = top_k.filter(col("rank") == k).select("query_id", "score")
            wave_queries = queries.join(
                thresholds.toDF("vec_id", "floor"), "vec_id", "left"
            )
            first_shard, last_shard = (
                last_shard + 1,
                min((last_shard + 1) * WAVE_GROWTH, num_shards) - 1,
            )


def _partition_vectors(
    vectors: DataFrame,
    dtype: str,
    partition_rows: int,
    partition_col: str,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with `partition_col` added, and the partition count."""
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite(col("embedding")))
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    deduped_df = scratch.table(
        by_id.agg(F.min("embedding").cast(f"array<{dtype}>").alias("vector"))
    )
    num_partitions = max(1, ceil(deduped_df.count() / partition_rows))
    return (
        deduped_df.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
        ),
        num_partitions,
    )


def _explode_range(df: DataFrame, col_name: str, first: int, last: int) -> DataFrame:
    return df.withColumn(col_name, explode(sequence(lit(first), lit(last))))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _search_tile(
    block: pa.Table, shard: pa.Table, *, k: int, skip_own_id: bool, leaf_size: int
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    matrix = _to_padded_matrix(
        pa.chunked_array(block["vector"].chunks + shard["vector"].chunks)
    )
    queries = matrix[: len(block)]
    points = matrix[len(block) :]
    exclude_self = np.isin(query_ids, candidate_ids) & skip_own_id
    excluded_rows = np.where(
        exclude_self, np.searchsorted(candidate_ids, query_ids), -1
    )
    thresholds = block["floor"].fill_null(lowest_score(matrix.dtype)).to_numpy()

    search = TopKSearch(queries, thresholds, excluded_rows, k)
    if len(queries) and len(points):
        search.run(points, leaf_size)
    query_idx, hit_idx = np.nonzero(search.rows >= 0)
    hit_ids = candidate_ids[search.rows[query_idx, hit_idx]]
    scores = search.scores[query_idx, hit_idx]
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": hit_ids, "score": scores}
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
