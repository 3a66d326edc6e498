"""PII pseudonymization with realistic surrogates.

Texts stay readable and keep their structure: each entity maps to one surrogate across the corpus,
regardless of formatting, and distinct entities get distinct surrogates. Surrogates are derived from
a secret key, checked by joins against each other and the corpus's real values, and regenerated on
collision. Scratch tables that contain real values are deleted before the operator returns.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    length,
    struct,
    substring,
    transform,
    when,
)

from jobmill.functions.binding import evaluate_once
from jobmill.llm.documents import ADDRESS_SCHEMA, address, join_by_address, unwrap_doc
from jobmill.llm.pii_entities import find_mentions
from jobmill.llm.pii_names import GIVEN_NAMES
from jobmill.llm.pii_surrogates import format_surrogate, generate_surrogate
from jobmill.llm.tasks import map_groups, map_texts, map_values
from jobmill.operators.frames import union_by_name
from jobmill.operators.skew import splittable_join
from jobmill.sources.scratch import ScratchDirectory, materialize

_MENTION_SCHEMA = (
    "struct<start: int, byte: int, kind: string, value: string, written: string>"
)
_EDIT_SCHEMA = "struct<kept_from: int, kept_bytes: int, surrogate: string>"
_SPAN_SCHEMA = "struct<kind: string, start: int, end: int>"


def replace_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates and add their `spans` (`kind`, `start`, `end`).

    Covers email and IP addresses, phone, card, social security and bank account numbers,
    credentials and names. Surrogates preserve script, case, separators, check digit validity and,
    for names, gender. A surrogate never equals a real value of the same kind in the corpus, except
    that common given names are permuted among themselves. Names are detected by a preceding title
    or a common given name; other mentions of their parts in that document are replaced to match.
    Output is deterministic for a given key and corpus. On a collision, the smaller value wins.

    Texts without entities, including null and empty ones, are unchanged and have no spans. Long
    texts are scanned in full. Duplicate rows get the same result, null ids are preserved, and empty
    input produces no rows. Only `text` is scanned; other columns pass through unchanged.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    mentions_col = map_texts(
        lambda: _extract_mention_rows, f"array<{_MENTION_SCHEMA}>"
    ).alias("found")
    with ScratchDirectory(docs.sparkSession, "pii") as scratch:
        # Materialize before filtering on the result, or every text would be scanned twice.
        scanned = scratch.table(docs.select(address(), mentions_col))
        mentions = scanned.select("address", inline("found")).distinct()
        entities = scratch.table(mentions.select("kind", "value").distinct())
        replacements = splittable_join(
            mentions, _assign_surrogates(entities, key, scratch), ["kind", "value"]
        )
        edits = materialize(_build_document_edits(replacements), "pii-changes")

    docs_with_edits = join_by_address(docs, edits, "left")
    text = col("doc.text")
    edited_text = evaluate_once(text.cast("binary"), _apply_edits)
    return unwrap_doc(
        docs_with_edits,
        text=when(col("edits").isNull(), text).otherwise(edited_text),
        spans=coalesce("spans", array().cast(f"array<{_SPAN_SCHEMA}>")),
    )


def _extract_mention_rows(raw: bytes) -> list[tuple]:
    text = raw.decode(errors="surrogateescape")
    rows = []
    byte_pos = 0
    char_pos = 0
    for start, _, kind, value, original in find_mentions(text):
        byte_pos = byte_pos + len(text[char_pos:start].encode(errors="surrogateescape"))
        char_pos = start
        sanitized = [
            field.encode(errors="replace").decode() for field in (value, original)
        ]
        rows.append((start, byte_pos, kind, *sanitized))
    return rows


def _assign_surrogates(
    entities: DataFrame, key: bytes, scratch: ScratchDirectory
) -> DataFrame:
    """Assign each entity a `surrogate` distinct from its kind's real values and other surrogates."""
    # Given names are permuted among themselves, so they cannot collide.
    reserved = entities.filter(~col("kind").isin(*GIVEN_NAMES)).toDF(
        "kind", "surrogate"
    )
    pending, assigned = entities, []
    for attempt in count():
        surrogate = map_values(
            partial(_make_surrogate_generator, key, attempt),
            struct("kind", "value"),
            "string",
        )
        candidates = pending.withColumn("surrogate", surrogate).join(
            reserved, reserved.columns, "left_anti"
        )
        accepted = scratch.table(
            candidates.groupBy(reserved.columns).agg(F.min("value").alias("value"))
        )
        assigned.append(accepted)
        pending = scratch.table(pending.join(accepted, ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            break
        reserved = reserved.unionByName(accepted.drop("value"))
    return union_by_name(assigned)


def _make_surrogate_generator(
    key: bytes, attempt: int
) -> Callable[[dict[str, str]], str]:
    return lambda entity: generate_surrogate(
        key, entity["kind"], entity["value"], attempt
    )


def _build_document_edits(replacements: DataFrame) -> DataFrame:
    """Return each document's `edits`, new `spans` and the byte offset of its unedited `rest`."""
    output_schema = f"address {ADDRESS_SCHEMA}, edits array<{_EDIT_SCHEMA}>, rest int, spans array<{_SPAN_SCHEMA}>"
    value_cols = [
        "start",
        "byte",
        "kind",
        "written",
        "surrogate",
        col("address").alias("place"),
    ]
    return map_groups(replacements, ["address"], value_cols, _plan_edits, output_schema)


def _plan_edits(mentions: list[tuple]) -> list[tuple]:
    edits, spans, prev_end, shift = [], [], 0, 0
    for start, byte_pos, kind, original, surrogate, _ in sorted(mentions):
        replacement = format_surrogate(kind, surrogate, original)
        edits.append((prev_end, byte_pos - prev_end, replacement))
        spans.append((kind, start + shift, start + shift + len(replacement)))
        prev_end = byte_pos + len(original.encode())
        shift = shift + len(replacement) - len(original)
    return [(mentions[0][-1], edits, prev_end, spans)]


def _apply_edits(raw: Column) -> Column:
    def render_edit(edit: Column) -> Column:
        prefix = substring(raw, edit["kept_from"] + 1, edit["kept_bytes"]).cast(
            "string"
        )
        return concat(prefix, edit["surrogate"])

    suffix = substring(raw, col("rest") + 1, length(raw)).cast("string")
    return concat(array_join(transform("edits", render_edit), ""), suffix)
