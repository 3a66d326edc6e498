"""Bucketed catalog tables for shuffle-free joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from jobmill.operators.frames import union_by_name
from jobmill.operators.skew import broadcast_if_small
from jobmill.sources.storage import require_safe_to_overwrite


def find_skewed_keys(key_dfs: list[DataFrame], num_buckets: int) -> list:
    """Return keys whose row count exceeds half the average bucket size in any of `key_dfs`.

    Each DataFrame must have a single column and contributes at most `2 * num_buckets` keys.
    """

    def select_skewed_keys(df: DataFrame) -> DataFrame:
        counts_df = df.toDF("key").dropna().groupBy("key").count()
        return counts_df.filter(
            col("count") > max(df.count() / num_buckets / 2, 1)
        ).select("key")

    return [
        row.key
        for row in union_by_name(map(select_skewed_keys, key_dfs)).distinct().collect()
    ]


def write_bucketed_table(
    df: DataFrame, key: str, table_name: str, path: str, num_buckets: int
) -> DataFrame:
    """Write and return a catalog table bucketed and sorted by `key`.

    Args:
        num_buckets: Aim for a few hundred megabytes per bucket. Must match across joined tables.
    """
    bucket_id = pmod(F.hash(key), lit(num_buckets))
    # Rebalance by bucket to avoid one file per task per bucket; oversized buckets are split.
    rebalanced_df = (
        df.withColumn("_bucket", bucket_id).hint("rebalance", "_bucket").drop("_bucket")
    )
    location = require_safe_to_overwrite(df.sparkSession, path)
    writer = (
        rebalanced_df.write.mode("overwrite").format("parquet").option("path", location)
    )
    writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(table_name)
    return df.sparkSession.table(table_name)


def join_bucketed(
    left_df: DataFrame,
    right_df: DataFrame,
    left_key: str,
    right_key: str,
    skewed_keys: list,
) -> DataFrame:
    """Inner join two tables written by `write_bucketed_table`.

    A bucketed join reads each bucket in a single task, so `skewed_keys` are joined separately, with
    their larger side repartitioned evenly. The main bucketed scan skips their row groups.
    """
    left_col = col(left_key)
    right_col = col(right_key)
    if not skewed_keys:
        return left_df.join(right_df, left_col == right_col)
    non_skewed_df = left_df.filter(~left_col.isin(skewed_keys)).join(
        right_df, left_col == right_col
    )
    skewed_sides = left_df.filter(left_col.isin(skewed_keys)), right_df.filter(
        right_col.isin(skewed_keys)
    )
    smaller_df, larger_df = sorted(skewed_sides, key=DataFrame.count)
    repartitioned_df = larger_df.repartition(
        int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Null-safe equality bypasses bucketing, so the join can still be split if it is not broadcast.
    skewed_df = repartitioned_df.join(
        broadcast_if_small(smaller_df), left_col.eqNullSafe(right_col)
    )
    return non_skewed_df.unionByName(skewed_df)
