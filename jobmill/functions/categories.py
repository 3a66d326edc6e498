"""Reading a posting's category cell, a JSON list such as `[{"id": 36, "category": "Software"}]`.

The cell must be a strict JSON array. Its *items* are the objects that have both an id and a
category; other elements are skipped. An id is a number, which is truncated, or integer text. One
item with any other id makes the whole cell untrustworthy, and it then counts as empty.

A cell is cut into its elements first, and each is then parsed alone. Parsing it with one schema
would wrap a bare object in a list, and lose a whole list over one scalar element or one quoted id.
If an object repeats a key, the last value counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    concat,
    exists,
    forall,
    from_json,
    get,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
    zip_with,
)

from jobmill.functions.binding import evaluate_once
from jobmill.functions.text import has_text, strip_whitespace

PARSE_OUTCOMES = ("blank", "not_array", "no_items", "bad_id", "partial", "complete")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# The job board's format for nearly every cell: compact JSON with no escapes and nothing to trim.
_CANONICAL_ITEM_PATTERN = (
    r'\{"id":[1-9]\d{0,17},"category":"\p{Alnum}[^"\\\p{Cntrl}]*+(?<=\p{Graph})"\}'
)
_CANONICAL_CELL_PATTERN = (
    rf"^\[{_CANONICAL_ITEM_PATTERN}(?:,{_CANONICAL_ITEM_PATTERN})*+\]\z"
)


def parse_categories(cell: Column) -> Column:
    """Parse the cell into `(category_id, category_name)` structs in array order; never null.

    Cells in the canonical format take a regex fast path that is much cheaper than JSON parsing.
    """

    def validate_items(items: Column) -> Column:
        return when(forall(items, _has_valid_id), items).otherwise(array())

    ids = regexp_extract_all(cell, lit(r'"id":(\d+)')).cast("array<bigint>")
    names = regexp_extract_all(cell, lit('"category":"([^"]+)'))
    regex_items = arrays_zip(ids.alias("category_id"), names.alias("category_name"))
    json_items = evaluate_once(_extract_items(_parse_elements(cell)), validate_items)
    return when(cell.rlike(_CANONICAL_CELL_PATTERN), regex_items).otherwise(json_items)


def parse_outcome(cell: Column) -> Column:
    """Return the first of `PARSE_OUTCOMES` describing how `parse_categories` handles the cell."""

    def classify_elements(elements: Column) -> Column:
        items = _extract_items(elements)
        return (
            when(elements.isNull(), "not_array")
            .when(~exists(elements, _is_item), "no_items")
            .when(~forall(items, _has_valid_id), "bad_id")
            .when(~forall(elements, _is_item), "partial")
            .otherwise("complete")
        )

    return when(
        has_text(cell), evaluate_once(_parse_elements(cell), classify_elements)
    ).otherwise("blank")


def _parse_elements(cell: Column) -> Column:
    """Parse each array element with `_parse_fields`.

    Non-object elements become null. The result is null if the cell is not a JSON array.
    """
    # The parser stops after the first JSON value. Appending a sentinel makes trailing text a parse
    # error, and a cell cannot forge the sentinel because it cannot contain its own hash.
    sentinel = md5(cell)
    with_sentinel = _parse_json_array(
        concat(lit("["), cell, lit(',"'), sentinel, lit('"]'))
    )
    is_array = cell.rlike(r"^\s*+\[") & (get(with_sentinel, 1) == sentinel)
    # Mask all strings so that a string containing JSON is not mistaken for an object.
    masked_elements = _parse_json_array(regexp_replace(cell, _JSON_STRING, '""'))

    def parse_if_object(element: Column, masked_element: Column) -> Column:
        return when(masked_element.startswith("{"), _parse_fields(element))

    return when(
        is_array, zip_with(_parse_json_array(cell), masked_elements, parse_if_object)
    )


def _parse_json_array(text: Column) -> Column:
    return from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def _parse_fields(element: Column) -> Column:
    """Parse an object's id and category as strings (`text`), and its id as a variant (`typed`).

    The variant distinguishes numeric ids from string ids.
    """
    return struct(
        from_json(element, "id string, category string").alias("text"),
        from_json(element, "id variant").alias("typed"),
    )


def _extract_items(elements: Column) -> Column:
    return transform(F.filter(elements, _is_item), _to_typed_item)


def _is_item(element: Column) -> Column:
    return element["text"]["id"].isNotNull() & element["text"]["category"].isNotNull()


def _to_typed_item(element: Column) -> Column:
    is_boolean = element["text"]["id"].isin("true", "false")
    return struct(
        when(~is_boolean, element["typed"]["id"].try_cast("bigint")).alias(
            "category_id"
        ),
        strip_whitespace(element["text"]["category"]).alias("category_name"),
    )


def _has_valid_id(item: Column) -> Column:
    return item["category_id"].isNotNull()
