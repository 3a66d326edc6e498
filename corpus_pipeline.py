"""Build training batches from raw documents: filter, deduplicate, mix and pack.

Each stage reads the previous stage's output and is materialized as Parquet in the shared directory
before the next one starts, so losing an executor recomputes at most part of one stage. All stages
but the last preserve their input columns, and an empty input produces an empty output. Texts are
never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from jobmill.llm.exact_dedup import drop_exact_duplicates
from jobmill.llm.mixing import assign_cyclic_weights, mix_sources
from jobmill.llm.near_dedup import drop_near_duplicates
from jobmill.llm.packing import pack_documents
from jobmill.llm.queries import MIX_BUDGET, MIX_WEIGHTS, load_training_labels
from jobmill.llm.toxicity import drop_toxic
from jobmill.session import build_session
from jobmill.sources.scratch import ScratchDirectory, materialize
from jobmill.sources.tables import load, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`.

    Null and empty texts are kept, and rows are not deduplicated.
    """
    return drop_toxic(docs, load_training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id (nulls last). Null text equals empty text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Texts match when their five-word shingles have a Jaccard similarity of at least 80%. Texts
    without words never match.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its weight, emitting each row at most twice."""
    return mix_sources(docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_BUDGET)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into batched sequences. Skip texts without words."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences."""
    docs = load(spark, sf_dir, "documents")
    *preprocessing_stages, (last_name, last_stage) = STAGES
    with ScratchDirectory(spark, "corpus") as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with the documents and labels tables")
    parser.add_argument("output", help="Parquet table to create or replace")
    args = parser.parse_args()
    write_table(run(build_session("jobmill corpus"), args.data_dir), args.output)
