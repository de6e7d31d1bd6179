import json
import math
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.numbers import rounded_mean
from tallyhouse.functions.parameters import (
    TOO_LARGE,
    document_members,
    extract_log_values,
    members,
    normal_form,
    normalise_document,
)
from tallyhouse.functions.text import log_sequence, tuple_digest
from tallyhouse.functions.times import (
    MICROS_PER_HOUR,
    date_key,
    key_to_date,
    floor_time,
    timestamp_literal,
    month_key,
)
from tests.support import parse_utc_timestamp, create_df, collect_sorted_rows

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(max_size=4), children, max_size=4),
    max_leaves=12,
)


@pytest.mark.parametrize(
    ("typed", "stored"),
    [
        (
            '{"bb":1,\n"é":2,"c":[3,{"y":1,"x":2}]}',
            '{"c": [3, {"x": 2, "y": 1}], "bb": 1, "é": 2}',
        ),
        ('{"a": 1, "a": 2}', '{"a": 2}'),
        (
            "[0.50, 1.5e6, 1.50E1, 12e-4, -0.0, 0e9]",
            "[0.50, 1500000, 15.0, 0.0012, 0.0, 0]",
        ),
        (r'"ü\/\u001F\t😀"', '"ü/\\u001f\\t😀"'),
        (" null ", "null"),
    ],
)
def test_normalise_document_returns_canonical_json(typed, stored):
    assert normalise_document(typed) == stored


@pytest.mark.parametrize(
    "text",
    [
        "",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a":',
        "NaN",
        "01",
        "1 2",
        '"\n"',
        r'"\ud800"',
        "1e",
        "[" * 99_999,
    ],
)
def test_normalise_document_returns_none_for_invalid_json(text):
    assert normalise_document(text) is None


def test_json_parsing_supports_long_numbers_and_deep_nesting():
    assert normalise_document('{"a": 1e131072}') == '{"a": 1' + "0" * 131_072 + "}"
    assert normalise_document('{"a": 1e-16384}') == '{"a": 0.' + "0" * 16_383 + "1}"
    assert normalise_document("9" * 200_000) == "9" * 200_000
    nested_json = '{"a": [' * 50_000 + "]}" * 50_000
    assert normalise_document(nested_json.replace(" ", "")) == nested_json
    assert document_members(nested_json) == [("a", nested_json[6:-1], False)]


def test_normalise_document_returns_too_large_for_oversized_output():
    assert (
        normalise_document("1e9999999999")
        == normalise_document("[1e-" + "9" * 5_000 + "]")
        == TOO_LARGE
    )
    assert normalise_document("0e9999999999") == "0"


@settings(max_examples=2_000)
@given(
    st.lists(
        st.sampled_from(
            ["{", "}", "[", "]", ",", ":", '"a"', '"a":', "1", "null", " "]
        ),
        max_size=8,
    )
)
def test_json_validation_matches_standard_library(tokens):
    text = "".join(tokens)
    try:
        expected = json.dumps(json.loads(text))
    except ValueError:
        expected = None
    assert normalise_document(text) == expected


def test_extract_log_values_handles_positive_numbers_outside_double_range(spark):
    document = '{"huge": 1e400, "tiny": 2.5E-400, "plain": 0.050, "zero": 0.0e5, "negative": -3, "text": "4"}'
    log_values_df = create_df(spark, "text string", [(document,)]).select(
        extract_log_values(members("text")).alias("numbers")
    )
    expected = {
        "huge": 400 * math.log(10),
        "tiny": math.log(2.5) - 400 * math.log(10),
        "plain": math.log(0.05),
    }
    assert dict(
        collect_sorted_rows(log_values_df.selectExpr("inline(numbers)"))
    ) == pytest.approx(expected)


@given(JSON_VALUES)
def test_normalise_document_preserves_value_and_ignores_formatting(value):
    normalised = normalise_document(json.dumps(value))
    assert json.loads(normalised, parse_float=Decimal) == json.loads(
        json.dumps(value), parse_float=Decimal
    )
    assert (
        normalise_document(
            json.dumps(value, indent=2, sort_keys=True, ensure_ascii=False)
        )
        == normalised
    )
    assert normalise_document(normalised) == normalised


@given(st.dictionaries(st.text(), JSON_VALUES, max_size=5), st.sampled_from([None, 1]))
def test_document_members_returns_top_level_keys_and_values(value, indent):
    actual = {
        key: text for key, text, _ in document_members(json.dumps(value, indent=indent))
    }
    assert actual.keys() == value.keys()
    for key, member in value.items():
        assert (
            actual[key]
            if member is None or isinstance(member, str)
            else json.loads(actual[key])
        ) == member


def test_json_helpers_as_columns(spark):
    json_df = create_df(
        spark, "text string", [('{"b":0.50,"a":null}',), ("[1]",), ("{",), (None,)]
    )
    assert collect_sorted_rows(json_df.select("text", normal_form("text"))) == [
        (None, None),
        ("[1]", "[1]"),
        ("{", None),
        ('{"b":0.50,"a":null}', '{"a": null, "b": 0.50}'),
    ]
    members_df = json_df.select(members("text").alias("members")).selectExpr(
        "inline(members)"
    )
    assert collect_sorted_rows(members_df) == [("a", None, False), ("b", "0.50", True)]


def test_time_helpers_use_utc_boundaries(spark):
    timestamps = [
        parse_utc_timestamp("1969-12-31 23:59:59.5"),
        parse_utc_timestamp("2026-12-31 23:59:59.999999"),
        parse_utc_timestamp("2027-01-01"),
    ]
    timestamps_df = create_df(
        spark, "moment timestamp", [(timestamp,) for timestamp in timestamps]
    )
    keyed_df = timestamps_df.withColumn("date_key", date_key("moment"))
    hour_start = floor_time("moment", MICROS_PER_HOUR)
    assert collect_sorted_rows(
        keyed_df.select("date_key", key_to_date(), month_key("moment"), hour_start)
    ) == [
        (19691231, date(1969, 12, 31), 196912, parse_utc_timestamp("1969-12-31 23:00")),
        (20261231, date(2026, 12, 31), 202612, parse_utc_timestamp("2026-12-31 23:00")),
        (20270101, date(2027, 1, 1), 202701, parse_utc_timestamp("2027-01-01")),
    ]


def test_timestamp_literal_treats_naive_datetime_as_utc(spark):
    timestamp = parse_utc_timestamp("2026-02-01 10:00:00.000001")
    assert collect_sorted_rows(
        spark.range(1).select(timestamp_literal(timestamp.replace(tzinfo=None)))
    ) == [(timestamp,)]


def test_rounded_mean_rounds_down_just_below_half(spark):
    usage_df = spark.range(1_000_001).selectExpr(
        "cast(if(id < 500000, 0.01, 0) AS decimal(6,2)) AS usage"
    )
    assert collect_sorted_rows(usage_df.agg(rounded_mean("usage"))) == [
        (Decimal("0.00"),)
    ]


def test_rounded_mean_rounds_half_away_from_zero(spark):
    usages = [(1, "0.01"), (1, "0.00"), (2, "-0.01"), (2, "0.00")]
    usage_df = create_df(
        spark,
        "job int, usage decimal(6,2)",
        [(job, Decimal(usage)) for job, usage in usages],
    )
    assert collect_sorted_rows(usage_df.groupBy("job").agg(rounded_mean("usage"))) == [
        (1, Decimal("0.01")),
        (2, Decimal("-0.01")),
    ]


def test_log_sequence_parses_only_positive_int32_values(spark):
    valid_cases = {" +007 ": 7, "2147483647": 2147483647, "0" * 30 + "1": 1}
    invalid_cases = dict.fromkeys(
        ["0", "-4", "1.0", "2147483648", "7\n", "\t7", "٣", "", None]
    )
    events_df = create_df(
        spark,
        "event_ref string",
        [(text,) for text in {**valid_cases, **invalid_cases}],
    )
    assert dict(collect_sorted_rows(events_df.select("event_ref", log_sequence()))) == {
        **valid_cases,
        **invalid_cases,
    }


def test_tuple_digest_distinguishes_field_boundaries_and_nulls(spark):
    pairs_df = create_df(
        spark,
        "a string, b string",
        [("x|", "y"), ("x", "|y"), ("x", None), (None, "x"), ("x", "")],
    )
    assert pairs_df.select(tuple_digest("a", "b")).distinct().count() == 5
