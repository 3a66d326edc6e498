"""Weighted source mixing using deterministic, hash-based document sampling.

If a source's target is 1.4 times its size, every document is included once, and a second time if
its hash is below the source's threshold. The threshold comes from a histogram of sizes by hash
bucket, refining only the bucket that contains the target. Documents are never sorted or grouped by
source, so the source distribution can be arbitrarily skewed.

Samples for different budgets are nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from jobmill.llm.documents import unwrap_doc, row_as_struct, word_count
from jobmill.operators.frames import union_by_name
from jobmill.operators.skew import with_global_row_number, splittable_join
from jobmill.sources.scratch import ScratchDirectory, materialize

HASH_BITS = 60
BUCKET_BITS = 10


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight`, cycling through `pattern` in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_global_row_number(
        sources, [col("source").asc_nulls_last()], "place"
    )
    weight = lit([float(value) for value in pattern])[(col("place") - 1) % len(pattern)]
    return numbered.select("source", weight.alias("weight"))


def plan_mixes(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    *,
    max_repeats: float = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row with `size`, `source_size`, and per-budget `targets` and `copies`.

    Each budget is allocated to sources by weight. A source's target is capped at `max_repeats`
    times its size, and the excess is redistributed to the other sources. Sampling is deterministic,
    and each source's sampled size is within half a document of its target.

    Null is treated as a separate source. Null and empty texts have size 0, and long texts are never
    truncated. Within a source, rows with the same id all count and are sampled together, as are
    rows with a null id and the same size. Empty input returns an empty result.

    Args:
        weights: Table of `source` and `weight`. Weights of duplicate sources are summed, and
            missing sources get a weight of 0.
        budgets: Size of each mix, as a multiple of the total corpus size.
        size: Document size expression, such as a token count column. Defaults to the word count.
    """
    plan = _build_mix_plan(docs, weights, budgets, max_repeats, size, seed)
    output_cols = ("size", "source_size", "targets", "copies")
    return unwrap_doc(plan, **{name: col(name) for name in output_cols})


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    *,
    max_repeats: float = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its copy count from `plan_mixes`, keeping the original columns."""
    plan = _build_mix_plan(docs, weights, [budget], max_repeats, size, seed)
    return unwrap_doc(
        plan.select("doc", explode(array_repeat(lit(0), col("copies")[0])))
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_repeats: float,
    size: Column | None,
    seed: int,
) -> DataFrame:
    if not budgets or min(*budgets, max_repeats) < 0:
        raise ValueError(
            "give one budget or more; budgets and max_repeats cannot be negative"
        )
    size = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    sample_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), size))
    hashed_docs = docs.select(
        row_as_struct(),
        "source",
        size.alias("size"),
        shiftrightunsigned(sample_hash, 64 - HASH_BITS).alias("hash"),
    )
    with ScratchDirectory(docs.sparkSession, "mixing") as scratch:
        doc_sizes = scratch.table(hashed_docs.drop("doc"))
        quotas = _compute_quotas(
            scratch.table(_aggregate_sources(doc_sizes, weights)), budgets, max_repeats
        )
        thresholds = _compute_hash_thresholds(doc_sizes, quotas, scratch)
        rules = splittable_join(
            quotas, thresholds, ["source", "mix"], "left", nulls_match=True
        )
        rule = struct(
            "mix", "target", "passes", coalesce("threshold", lit(0)).alias("below")
        )
        by_source = rules.groupBy("source", "source_size")
        rules = materialize(
            by_source.agg(sort_array(collect_list(rule)).alias("rules")), "mix"
        )

    copies = transform(
        "rules", lambda r: r["passes"] + (col("hash") < r["below"]).cast("int")
    )
    docs_with_rules = splittable_join(hashed_docs, rules, ["source"], nulls_match=True)
    return docs_with_rules.withColumns(
        {"targets": col("rules.target"), "copies": copies}
    )


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = splittable_join(totals, weights, ["source"], "left", nulls_match=True)
    return sources.withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))


def _compute_quotas(
    sources: DataFrame, budgets: Sequence[float], max_repeats: float
) -> DataFrame:
    """Compute the `target` per source and `mix`, split into full `passes` and a remainder (`left`)."""
    cap = col("source_size") * float(max_repeats)
    targets = [
        least(col("weight") * _solve_size_per_weight(sources, cap, budget), cap)
        for budget in budgets
    ]
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    remainder = F.round(col("target") - passes * col("source_size")).cast("long")
    quotas = sources.select("*", posexplode(array(*targets)).alias("mix", "target"))
    return quotas.withColumns({"passes": passes, "left": remainder})


def _solve_size_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Use water-filling to find the size per unit weight that meets the budget, subject to caps."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        level_df = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        )
        next_level = level_df.first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _compute_hash_thresholds(
    doc_sizes: DataFrame, quotas: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Find the hash threshold per source and mix whose sample size is closest to `left`."""
    join_keys = ["source", "prefix"]
    pending = quotas.filter(col("left") > 0)
    pending = pending.select(
        "source", "mix", "left", lit(0).cast("long").alias("prefix")
    )
    threshold_dfs = []
    for shift in range(HASH_BITS, 0, -BUCKET_BITS):
        prefixed = doc_sizes.withColumn("prefix", shiftright("hash", shift))
        matched = splittable_join(
            prefixed,
            pending.select(join_keys),
            join_keys,
            "left_semi",
            nulls_match=True,
        )
        buckets = splittable_join(
            _build_hash_histogram(matched, shift), pending, join_keys, nulls_match=True
        )
        buckets = buckets.withColumn("left", col("left") - col("before"))
        boundary = scratch.table(buckets.filter(col("left").between(1, col("size"))))

        has_single_hash = col("lowest") == col("highest")
        round_up = (2 * col("left") >= col("size")).cast("long")
        threshold = (col("lowest") + round_up).alias("threshold")
        threshold_dfs.append(
            boundary.filter(has_single_hash).select("source", "mix", threshold)
        )
        pending = boundary.filter(~has_single_hash)
        pending = pending.select("source", "mix", "left", col("bucket").alias("prefix"))
        if pending.isEmpty():
            break
    return union_by_name(threshold_dfs)


def _build_hash_histogram(df: DataFrame, shift: int) -> DataFrame:
    """Sum `size` by hash bucket within each source and hash prefix.

    The `before` column holds the cumulative size of the preceding buckets.
    """
    bucket = shiftright("hash", shift - BUCKET_BITS).alias("bucket")
    buckets = df.groupBy("source", "prefix", bucket).agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    running_total = F.sum("size").over(
        Window.partitionBy("source", "prefix").orderBy("bucket")
    )
    return buckets.withColumn("before", running_total - col("size"))
