"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, toxic) and `embeddings`
(vec_id, embedding). Each query scans its input table in full.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    transform,
)

from jobmill.llm.chosen_paths import ChosenPathConfig
from jobmill.llm.documents import collapse_whitespace, word_count
from jobmill.llm.exact_dedup import mark_exact_duplicates
from jobmill.llm.licenses import BASE_NOTICES, scan_licenses
from jobmill.llm.line_dedup import dedup_lines
from jobmill.llm.mixing import assign_cyclic_weights, plan_mixes
from jobmill.llm.near_dedup import near_duplicate_components
from jobmill.llm.packing import pack_documents
from jobmill.llm.pii import replace_pii
from jobmill.llm.token_counts import UnigramVocabulary, count_tokens
from jobmill.llm.top_k import quantize, top_inner_products
from jobmill.llm.toxicity import classify_toxicity
from jobmill.sources.scratch import materialize
from jobmill.sources.tables import load

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
VOCABULARY_FILE = "piece_bpe_32k.model"
# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.jobmill.surrogates.secret"


def load_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the labels, excluding the 20% of documents held out for evaluation."""
    return load(spark, sf_dir, "labels").filter(~_is_held_out())


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and its most toxic window."""
    scored = classify_toxicity(
        _load_texts(spark, sf_dir), load_training_labels(spark, sf_dir)
    )
    held_out = _is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", "margin", "worst_window"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix 1.5 times the corpus size."""
    size = word_count(col("text")).alias("size")
    doc_sizes = materialize(
        load(spark, sf_dir, "documents").select("doc_id", "source", size), "sizes"
    )
    weights = assign_cyclic_weights(doc_sizes, MIX_WEIGHTS)
    copies = col("copies")[0]
    return plan_mixes(doc_sizes, weights, [MIX_BUDGET], size=col("size")).select(
        *("doc_id", "size", "source_size"),
        col("targets")[0].alias("target"),
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th vector by quantized inner product."""
    quantized = quantize(col("embedding"), 256).alias("embedding")
    vectors = load(spark, sf_dir, "embeddings").select("vec_id", quantized)
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep and a checksum for audits."""
    checksum = sha2(collapse_whitespace(col("text")), 256).alias("text_sha256")
    marked = mark_exact_duplicates(_load_texts(spark, sf_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", checksum)


def texts_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text with its PII replaced, along with the surrogate spans.

    Set `spark.jobmill.surrogates.secret` for data that is shared externally. The default key is
    public, so anyone can use it to confirm a guess at a surrogate's original value.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "public key for trial runs")
    replaced = replace_pii(_load_texts(spark, sf_dir), key.encode())
    return replaced.select(
        "doc_id", "text", F.size("spans").alias("n_replaced"), "spans"
    )


def texts_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(_load_texts(spark, sf_dir))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at 80% Jaccard similarity on word bigrams."""
    config = ChosenPathConfig(shingle_words=2)
    return near_duplicate_components(_load_texts(spark, sf_dir), config).drop("address")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses found in each document and the positions of exact base notice matches."""
    phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices", lambda match: (match["edits"] == 0) & match["phrase"].isin(phrases)
    )
    similarities = transform(
        "notices", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    return scan_licenses(_load_texts(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        _label_list(base_matches).alias("base_labels"),
        _label_list(col("notices")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "notices",
    )


def training_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split documents into sequences of at most 2,048 words and batch them with minimal padding."""
    return pack_documents(_load_texts(spark, sf_dir))


def token_counts(
    spark: SparkSession, sf_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens, using the vocabulary in `TOKENIZER_DIR` by default."""
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    vocabulary = UnigramVocabulary.from_sentencepiece(model_file)
    return count_tokens(_load_texts(spark, sf_dir), vocabulary).drop("text")


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _label_list(notices: Column) -> Column:
    return array_join(sort_array(array_distinct(notices["label"])), ",")
