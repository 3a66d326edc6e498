"""Test corpus builders and pure Python reference implementations for the operators."""

import random
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    *(
        "doc",
        "address",
        "bucket",
        "digit",
        "offset",
        "key",
        "row",
        "hash",
        "prefix",
        "rules",
    ),
    *(
        "id",
        "node",
        "root",
        "group",
        "line",
        "place",
        "removed",
        "found",
        "edits",
        "rest",
    ),
    *(
        "count",
        "counts",
        "total",
        "toxic",
        "window",
        "weight",
        "col",
        "_lookup_address",
        "a.b",
    ),
)


def documents(spark: SparkSession, rows: Iterable, extra_schema: str = "") -> DataFrame:
    """Create a multi-partition DataFrame with doc_id, text and any `extra_schema` columns."""
    return make_df(
        spark, rows, f"doc_id bigint, text string{extra_schema and ','} {extra_schema}"
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the columns in `INTERNAL_COLUMN_NAMES` and `extra_columns`, all set to 'mine'."""
    return docs.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)}
    )


def assert_conflicting_columns_preserved(
    result: DataFrame, *extra_columns: str
) -> None:
    rows = result.collect()
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in (*INTERNAL_COLUMN_NAMES, *extra_columns)
    )


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    letters = "abcdefghiklmnoprstué"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Replace `count` randomly chosen words in the text with random words."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def expected_cluster_ids(shingle_sets: Mapping[Hashable, set]) -> dict:
    """Map each key to the smallest key in its connected component (Jaccard similarity >= 0.8)."""
    roots = {key: key for key in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            if min_root != max_root:
                roots = {
                    key: min_root if root == max_root else root
                    for key, root in roots.items()
                }
    return roots
