import pytest
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import TimestampType

from hopweave.functions import columns, elements, nested, text, times
from tests.helpers import rows, utc


@pytest.fixture
def results(frame):
    """Return a helper that evaluates an expression on the `value` column and maps each input to its result."""

    def evaluate(expression, inputs, data_type="string") -> dict:
        return dict(
            rows(
                frame(f"value {data_type}", [(value,) for value in inputs]).select(
                    "value", expression
                )
            )
        )

    return evaluate


def test_parse_iso_timestamp(results):
    expected = {
        "2025-03-09T02:30:00": utc("2025-03-09 02:30"),
        "2025-03-01T10:00:00.250Z": utc("2025-03-01 10:00:00.250"),
        "2025-03-01T10:00:00+08:00": utc("2025-03-01 02:00"),
        "2025-03-01 10:00:00.123456-01:30": utc("2025-03-01 11:30:00.123456"),
        "2025-03-01T10:00": utc("2025-03-01 10:00"),
        "2025-03-01T10:00+02:00": utc("2025-03-01 08:00"),
        "2025-3-31": utc("2025-03-31"),
        **dict.fromkeys(["2025-02-30T00:00:00", "10:00:00", "2025", "soon", "", None]),
    }
    assert results(times.parse_iso_timestamp("value"), expected) == expected


def test_parse_zulu_timestamp_requires_exact_format(results):
    invalid = [
        "2017-02-30T00:00:00Z",
        "2017-02-01T24:00:00Z",
        "2017-02-01T00:00:00",
        "2017-02-01T00:00:00Z\n",
        None,
    ]
    expected = {
        "2017-02-01T23:59:59Z": utc("2017-02-01 23:59:59"),
        **dict.fromkeys(invalid),
    }
    assert results(times.parse_zulu_timestamp("value"), expected) == expected


def test_time_range_bounds_and_timestamp_formatting(results):
    start = utc("2025-03-09")
    in_range = utc("2025-03-09 05:45:00.5")
    end = utc("2025-03-31")
    timestamps = [start, in_range, end]
    assert results(
        times.in_time_range("value", "2025-3-9", "2025-3-31"), timestamps, "timestamp"
    ) == {
        start: True,
        in_range: True,
        end: False,
    }
    assert not results(
        times.strictly_between("value", "2025-03-09", "2025-03-31"),
        timestamps,
        "timestamp",
    )[start]
    formatted = results(
        expr(elements.value_text_sql("value", TimestampType())), timestamps, "timestamp"
    )
    assert (formatted[start], formatted[in_range]) == (
        "2025-03-09 00:00:00",
        "2025-03-09 05:45:00.5",
    )


def test_json_parsing_accepts_only_single_well_formed_object(frame):
    # Synthetic test inputs with deliberately malformed JSON.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    non_objects = ["[]", '[{"a": 1}]', "null", "7", "", None]
    valid = [' {"a": 1}\n', "{}"]
    raw_df = frame("body string", [(body,) for body in malformed + non_objects + valid])
    parsed_df = nested.with_parsed_json(raw_df, "body", "struct<a: string>")
    assert rows(parsed_df.where("document IS NOT NULL"), "body", "document.a") == [
        (' {"a": 1}\n', "1"),
        ("{}", None),
    ]


def test_json_type_mismatch_preserves_sibling_values(frame):
    body = '{"items": [7, {"x": "kept"}, null], "inner": "flat", "last": "kept too"}'
    schema = "struct<items: array<struct<x: string>>, inner: struct<y: string>, last: string>"
    parsed_df = nested.with_parsed_json(frame("body string", [(body,)]), "body", schema)
    assert rows(parsed_df, "document.items.x", "document.inner", "document.last") == [
        ([None, "kept", None], None, "kept too")
    ]


def test_flatten_preserves_arrays(frame):
    nested_rows = [(1, {"b": {"c": 2}, "d": [3]}), (2, None)]
    flat_df = nested.flatten(
        frame("id int, a struct<b: struct<c: int>, d: array<int>>", nested_rows)
    )
    assert flat_df.columns == ["id", "a_b_c", "a_d"]
    assert rows(flat_df) == [(1, 2, [3]), (2, None, None)]


def test_parses_censored_numbers_and_booleans(results):
    expected_numbers = {
        "<0.1": 0.1,
        "< 0.5": 0.5,
        "2": 2.0,
        **dict.fromkeys(["NaN", "1d", "n/a", "", None]),
    }
    assert (
        results(text.parse_censored_number("value"), expected_numbers)
        == expected_numbers
    )
    expected_booleans = {"True": True, "FALSE": False, "yes": None, None: None}
    assert results(text.parse_boolean("value"), expected_booleans) == expected_booleans


def test_round_to_int(results):
    expected = {2.5: 3, -2.5: -3, 1e300: None, float("inf"): None, None: None}
    assert results(columns.round_to_int("value"), expected, "double") == expected


def test_offsets_count_code_points(results):
    expected = {"b": 3, "𝒜": 0, "z": None, "": None, None: None}
    assert results(text.offset_of("value", lit("𝒜é b b")), expected) == expected


def test_find_markers_preserves_marker_order(results):
    expected = {"B then A": ["a", "b"], "none": [], None: []}
    assert results(text.find_markers("value", ["a", "b"]), expected) == expected


def test_stable_ids_do_not_collide_for_similar_tuples(frame):
    tuples = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "abc"),
        ("abc", None),
        ("", "abc"),
        ("-", "abc"),
    ]
    assert frame("a string, b string", tuples).select(
        text.stable_id("a", "b")
    ).distinct().count() == len(tuples)


def test_element_ids_round_trip(results):
    keys = ["100", "a[b]c", "", "two\nlines\n"]
    element_id = elements.element_id("User", "value")
    assert results(elements.element_key(element_id), keys) == {key: key for key in keys}
    assert set(results(elements.element_label(element_id), keys).values()) == {"User"}
    assert results(elements.element_key("value"), ["no brackets"]) == {
        "no brackets": None
    }
    with pytest.raises(ValueError, match="Label"):
        elements.split_element_id("User")
