"""Tests for parsing the `categories` JSON column. The malformed JSON is synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmill.functions.categories import parse_categories, parse_outcome
from tests.support import evaluate_column_function

CASES = {
    '[{"id":21,"category":"A"},{"id":5,"category":"B"}]': (
        "complete",
        [(21, "A"), (5, "B")],
    ),
    '[{"id":21,"category":" A\\u00a0"}]': ("complete", [(21, "A")]),
    '[{"id":"7","category":"A"},{"id":7.9,"category":5}]': (
        "complete",
        [(7, "A"), (7, "5")],
    ),
    '[{"id":-7.9,"category":""}]': ("complete", [(-7, "")]),
    '[{"id":1,"category":"A \\/ B","extra":{"id":2}}]': ("complete", [(1, "A / B")]),
    '[{"id":1,"id":2,"category":"A"}]': ("complete", [(2, "A")]),
    '[{"id":1,"category":"A","x":1,"x":{"y":1,"y":2}}]': ("complete", [(1, "A")]),
    ' [ {"category":"é {","id":1e1} ]\n': ("complete", [(10, "é {")]),
    '[{"id":{"y":1,"y":2},"category":"A"}]': ("bad_id", []),
    '[{"id":1,"category":"A"}],"end of cell"': ("not_array", []),
    '[{"id":1,"category":"A","x":NaN}]': ("not_array", []),
    '[7,null,{"id":1,"category":"A"}]': ("partial", [(1, "A")]),
    '[{"id":"x"},{"id":2,"category":"B"}]': ("partial", [(2, "B")]),
    '[{"id":"x","category":"A"},{"id":2,"category":"B"}]': ("bad_id", []),
    '[{"id":"7.5","category":"A"}]': ("bad_id", []),
    '[{"id":true,"category":"A"}]': ("bad_id", []),
    '[{"id":[1],"category":"A"}]': ("bad_id", []),
    '[{"id":99999999999999999999,"category":"A"}]': ("bad_id", []),
    '[{"id":null,"category":"A"},{"id":2}]': ("no_items", []),
    '[{"ID":1,"Category":"A"}]': ("no_items", []),
    '["{\\"id\\":1,\\"category\\":\\"A\\"}"]': ("no_items", []),
    "[]": ("no_items", []),
    '{"id":1,"category":"A"}': ("not_array", []),
    "[{'id':1,'category':'A'}]": ("not_array", []),
    '[{"id":1,"category":"A"},]': ("not_array", []),
    '[{"id":01,"category":"A"}]': ("not_array", []),
    '[{"id":1,"category":"A\tB"}]': ("not_array", []),
    '[{"id":1,"category":"A"}]]': ("not_array", []),
    '[{"id":1,"category":"A"}],[]': ("not_array", []),
    '[{"id":1,"category":"A"}] and more': ("not_array", []),
    "null": ("not_array", []),
    "  ": ("blank", []),
    None: ("blank", []),
}

CATEGORY_NAME_STRATEGY = st.text([*'Aa1 é&/:,"\\{}[] '], max_size=6) | st.sampled_from(
    ["id", "category"]
)
CATEGORY_LISTS_STRATEGY = st.lists(
    st.lists(st.tuples(st.integers(-5, 2**62), CATEGORY_NAME_STRATEGY), max_size=3),
    min_size=25,
)


def parsed(spark, json_values):
    return [
        list(map(tuple, items))
        for items in evaluate_column_function(spark, parse_categories, json_values)
    ]


@pytest.mark.parametrize("allow_duplicate_keys", [True, False])
def test_parses_items_and_outcome_regardless_of_duplicate_keys_config(
    plain_spark, allow_duplicate_keys
):
    spark = plain_spark
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", allow_duplicate_keys)
    json_values = list(CASES)
    actual = zip(
        evaluate_column_function(spark, parse_outcome, json_values),
        parsed(spark, json_values),
    )
    assert dict(zip(json_values, actual)) == CASES


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(CATEGORY_LISTS_STRATEGY)
def test_compact_and_indented_json_parse_identically(spark, category_lists):
    objects = [
        [{"id": key, "category": name} for key, name in items]
        for items in category_lists
    ]
    expected = [
        [(key, name.strip()) for key, name in items] for items in category_lists
    ]
    for json_options in (
        {"separators": (",", ":"), "ensure_ascii": False},
        {"indent": 1},
    ):
        assert (
            parsed(spark, [json.dumps(items, **json_options) for items in objects])
            == expected
        )


def test_parses_large_array_without_truncation(spark):
    items = [(key, f"Name {key}") for key in range(1, 20_000)]
    objects = [{"id": key, "category": name} for key, name in items]
    json_values = [json.dumps(objects), json.dumps(objects, separators=(",", ":"))]
    assert parsed(spark, json_values) == [items, items]
