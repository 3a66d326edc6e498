"""Fuzzy clustering of company names that differ only by spacing, periods or a typo."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    md5,
    min_by,
    sequence,
    shiftright,
    struct,
    substr,
    translate,
    unhex,
    xxhash64,
)

from jobmill.operators.components import connected_components
from jobmill.operators.employers import with_company
from jobmill.operators.skew import splittable_join
from jobmill.session import checkpoint

# Shorter names that differ by one character are usually different companies.
MIN_STEM_LENGTH = 10


def cluster_company_names(
    postings: DataFrame, min_length: int = MIN_STEM_LENGTH
) -> DataFrame:
    """Map each cleaned company name to its cluster's canonical name, name count and posting count.

    A stem is a name without spaces and periods. Names are linked if their stems are equal, or have
    edit distance 1 and at least `min_length` characters. Each cluster is a connected component,
    and its most frequent name is the canonical one.
    """
    stem = translate("company", " .", "")
    name_counts = checkpoint(
        with_company(postings)
        .groupBy("company")
        .agg(count("*").alias("postings"))
        .withColumn("node", unhex(md5(stem)))
    )
    stems = name_counts.select("node", stem.alias("stem")).filter(
        length("stem") >= min_length
    )
    components = connected_components(build_single_edit_edges(stems.distinct()))

    members = splittable_join(name_counts, components, ["node"], "left").select(
        "company", "postings", coalesce("component", "node").alias("cluster")
    )
    canonical_name = min_by("company", struct(-col("postings"), "company"))
    clusters = members.groupBy("cluster").agg(
        canonical_name.alias("canonical_company"),
        count("*").alias("cluster_names"),
        F.sum("postings").alias("cluster_postings"),
    )
    return splittable_join(members, clusters, ["cluster"], nulls_match=True).drop(
        "cluster"
    )


def build_single_edit_edges(stems: DataFrame) -> DataFrame:
    """Build edges that connect all distinct `(node, stem)` rows whose stems have edit distance 1.

    Patterns are generated by substituting or inserting a wildcard at each position of a stem. Two
    stems are one edit apart if and only if they share a pattern, which avoids pairwise comparison.
    A pattern matches at most one stem per character of the alphabet plus one shorter stem; each is
    linked only to the smallest node among them. Patterns are shuffled as 128-bit hashes.
    """
    stem, position = col("stem"), col("cut")
    # Even positions insert the wildcard; odd positions substitute it for a character.
    prefix = left(stem, shiftright(position, 1))
    suffix = substr(stem, shiftright(position + 1, 1) + 1)
    patterns = (
        stems.withColumn("cut", explode(sequence(lit(0), length(stem) * 2)))
        .withColumn("pattern", concat(prefix, lit("?"), suffix))
        .select(
            "node", *[xxhash64(lit(n), "pattern").alias(f"hash_{n}") for n in (1, 2)]
        )
    )
    min_node = F.min("node").over(Window.partitionBy("hash_1", "hash_2"))
    edges = patterns.select("node", min_node.alias("neighbour"))
    return edges.filter(col("node") != col("neighbour"))
