"""Join and row numbering helpers that handle skewed keys and inputs of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from jobmill.session import checkpoint

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024**2


def broadcast_if_small(
    lookup: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast `lookup` if its measured size is within the limits; otherwise use a shuffle join.

    Spark estimates stored tables from their file sizes, but grossly overestimates join and
    aggregate results. Without a hint it starts shuffling the large side before the size is known.
    """
    row_sizes = lookup.select(octet_length(struct("*").cast("string")).alias("bytes"))
    row_count, total_bytes = row_sizes.agg(count("*"), F.sum("bytes")).first()
    return (
        broadcast(lookup)
        if row_count <= max_rows and (total_bytes or 0) <= max_bytes
        else lookup
    )


def splittable_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, which may be skewed on any key including null, to a `lookup` aggregated by key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides come directly from a shuffle and nothing downstream relies on the join's partitioning. A
    plain join next to an aggregate on the same key does not qualify, so a hot key ends up in one
    task. Null-safe equality partitions on different expressions from the aggregate, so it does
    qualify. Spark still broadcasts the lookup if runtime statistics show that it is small.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        nulls_match: Whether null join keys match each other.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.withColumnsRenamed(aliases)
    if not nulls_match:
        for alias in aliases.values():
            lookup = lookup.filter(col(alias).isNotNull())
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup, condition, how).drop(*aliases.values())


def salted_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: Column,
    num_salts: int = 16,
) -> DataFrame:
    """Left join on a salted key to handle skew without AQE, which streaming queries lack.

    Each key's rows are spread over `num_salts` tasks by a hash of `salt_by`, and the lookup is
    replicated once per salt. Rows with a null key never match, so they are spread over all tasks.
    """
    salt_hash = F.hash(salt_by)
    salt = when(col(join_key).isNull(), salt_hash).otherwise(
        pmod(salt_hash, lit(num_salts))
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted_rows = rows.withColumn("_salt", salt)
    return splittable_join(
        salted_rows, salted_lookup, [join_key, "_salt"], "left"
    ).drop("_salt")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a 1-based global row number in `order_by` order, avoiding a single-partition shuffle.

    Each range partition is numbered locally, then offset by the row count of preceding partitions.
    The checkpoint fixes the sampled range bounds, so both steps see the same partitions.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_counts = partitioned.groupBy("_range").count()
    preceding_rows = F.sum("count").over(Window.orderBy("_range")) - col("count")
    # Safe to broadcast: one row per shuffle partition.
    offsets = broadcast(
        partition_counts.select("_range", preceding_rows.alias("_offset"))
    )
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    numbered = partitioned.join(offsets, "_range").withColumn(
        output_column, col("_offset") + local_row_number
    )
    return numbered.drop("_range", "_offset")
