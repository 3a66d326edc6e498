"""Shared helpers for corpus operators: tokenization, document keys and column wrapping."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    xxhash64,
)

from jobmill.operators.skew import splittable_join

ADDRESS_SCHEMA = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# `bytes.translate` table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
WORD_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")


def address() -> Column:
    """Build a compact join key that identifies a document even with null or duplicate ids.

    Addresses sort by id, nulls last. Rows with the same id and text have the same address.
    """
    fields = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    # Match the type used in stored tables, as a cast at join time would cause an extra shuffle.
    return fields.cast(ADDRESS_SCHEMA).alias("address")


def row_as_struct() -> Column:
    """Pack all columns into a `doc` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("doc")


def join_by_address(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Wrap each document in a `doc` struct and join the narrow `annotations` on `address`.

    Annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    sorting the wide document rows.
    """
    keyed_docs = docs.select(row_as_struct(), address())
    return splittable_join(
        keyed_docs, annotations.hint("shuffle_hash"), ["address"], how
    )


def unwrap_doc(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `doc` struct and append `results`, replacing any columns of the same name."""
    columns = {name.lower(): col("doc")[name].alias(name) for name in _field_names(df)}
    columns |= {name: result.alias(name) for name, result in results.items()}
    return df.select(*columns.values())


def _field_names(df: DataFrame) -> list[str]:
    return df.schema["doc"].dataType.fieldNames()
