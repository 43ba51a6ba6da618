"""Tests for encoding, decoding and flattening. All bodies, valid or corrupt, are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from queuemill import ENVELOPE, decode, decode_records, encode, flatten
from queuemill.functions.json_text import is_json, outline
from queuemill.operators.nesting import flat_schema, nested_columns
from queuemill.plans.decoding.repair import repair_bodies
from queuemill.plans.publishing.forwarding import with_routing_key
from tests.support import (
    as_multiset,
    make_bodies_df,
    make_df,
    physical_plan,
    collect_rows,
)

SMALL_SCHEMA = "id STRING, Transaction STRUCT<BaseAmount: INT, Date: STRING>"

# body, id, amount, date, fault
CASES = [
    ('{"id":"a","Transaction":{"BaseAmount":-7,"Date":"d"}}', "a", -7, "d", None),
    (' {\n"id" : "a\\\\_\\u00e9"}\r\n', "a\\_é", None, None, None),
    ("{}", None, None, None, None),
    ('{"id":null,"Transaction":null,"other":[{"a":1,"a":2}]}', None, None, None, None),
    ('{"ID":"a","transaction":{"BaseAmount":"x"}}', None, None, None, None),
    ('{"id":12}', "12", None, None, None),
    ('{"id":{"x":[true]}}', '{"x":[true]}', None, None, None),
    ('{"id":"a","id":"b"}', "b", None, None, None),
    ('{"id":"a","id":null}', None, None, None, None),
    (
        '{"Transaction":5,"Transaction":{"BaseAmount":"7","BaseAmount":8}}',
        None,
        8,
        None,
        None,
    ),
    (
        '{"Transaction":{"BaseAmount":8,"BaseAmount":"7"}}',
        None,
        None,
        None,
        "wrong_type",
    ),
    ('{"Transaction":{"Date":"d"},"Transaction":"{}"}', None, None, None, "wrong_type"),
    (
        '{"Transaction":{"BaseAmount":1.0,"Date":"d"},"id":"a"}',
        "a",
        None,
        "d",
        "wrong_type",
    ),
    ('{"Transaction":{"BaseAmount":1e2}}', None, None, None, "wrong_type"),
    ('{"Transaction":{"BaseAmount":2147483648}}', None, None, None, "wrong_type"),
    ('{"Transaction":{"BaseAmount":""}}', None, None, None, "wrong_type"),
    (
        '{"Transaction":{"BaseAmount":{"a":[1]},"Date":"d"}}',
        None,
        None,
        "d",
        "wrong_type",
    ),
    ('{"Transaction":[],"id":"a"}', "a", None, None, "wrong_type"),
    *[(body, None, None, None, "empty") for body in (None, "", " \t\r\n")],
    *[
        (body, None, None, None, "not_object")
        for body in ("null", "7", '"{}"', '[{"id":"a"}]')
    ],
    *[
        (body, None, None, None, "malformed")
        for body in (
            "ping",
            "}",
            '{"id":"a","Transaction":{"BaseAmount":1}',
            '{"id":"a\\_b"}',
            '{"id":"raw\nline"}',
            '{"id":"a"} junk',
            '{"id":"a"}{"id":"b"}',
            '{"id":"a"},{"id":"b"}',
            '{"id":"a"}]',
            '{"id":"a",}',
            "{'id':'a'}",
            '{"id":NaN}',
            '{"id":01}',
        )
    ],
]


def test_decode_returns_expected_values_and_fault(spark):
    decoded_df = decode(
        make_bodies_df(spark, *[case[0] for case in CASES]), SMALL_SCHEMA
    )
    assert as_multiset(
        decoded_df.select("body", "record.id", "record.Transaction.*", "fault")
    ) == as_multiset(CASES)


def test_on_error_drops_invalid_messages_or_fails_job(spark):
    messages_df = make_bodies_df(spark, '{"id":"a"}', "ping")
    assert collect_rows(decode_records(messages_df, "id STRING", on_error="drop")) == [
        ("a",)
    ]
    with pytest.raises(SparkRuntimeException, match="bad message: malformed"):
        decode_records(messages_df, "id STRING", on_error="fail").count()
    with pytest.raises(ValueError, match="on_error"):
        decode(messages_df, on_error="ignore")


def test_filters_on_decoded_fields_do_not_reparse_json(spark):
    decoded_df = decode(spark.range(1).selectExpr("string(id) AS body"))
    filtered_df = decoded_df.filter(
        "fault IS NULL AND record.type = 'a' AND record.id = 'b'"
    )
    assert physical_plan(filtered_df).count("from_json") == physical_plan(
        decoded_df
    ).count("from_json")


def _is_valid(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def test_json_validation_matches_python_parser_on_single_character_edits(spark):
    valid_json = '{"id": "a\\"\\u00e9:", "n": [10.5e3, -0, true], "Transaction": {"BaseAmount": 100}}'
    mutations = [
        valid_json[:pos] + insert + valid_json[pos + skip :]
        for pos in range(len(valid_json) + 1)
        for insert in ["", *'"\\{}[],:0 \n']
        for skip in (0, 1)
    ]
    body = col("body")
    validity_df = decode(make_bodies_df(spark, *mutations), SMALL_SCHEMA).select(
        body,
        is_json(body),
        is_json(outline(body)),
        ~col("fault").eqNullSafe("malformed"),
    )
    assert as_multiset(validity_df) == as_multiset(
        (text, *[_is_valid(text)] * 3) for text in mutations
    )


_TEXTS = st.none() | st.text()
_TRANSACTIONS = st.none() | st.tuples(
    st.none() | st.integers(-(2**31), 2**31 - 1), _TEXTS
)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.lists(st.tuples(_TEXTS, _TRANSACTIONS), min_size=40, max_size=60))
def test_encode_decode_round_trip(spark, rows):
    original_df = make_df(spark, rows, SMALL_SCHEMA)
    assert (
        decode_records(encode(original_df), SMALL_SCHEMA, "fail").collect()
        == original_df.collect()
    )


def test_round_trip_preserves_other_data_types(spark):
    schema = """
        body BINARY, `a.b` DECIMAL(30, 8), day DATE, moment TIMESTAMP, flag BOOLEAN,
        list ARRAY<STRUCT<x: FLOAT>>, lookup MAP<STRING, BIGINT>"""
    ts = dt.datetime(2025, 11, 2, 4, 0, 0, 1, dt.UTC)
    row = (
        b"\0\xff",
        Decimal("1e-8"),
        ts.date(),
        ts,
        True,
        [(float("inf"),)],
        {"k": None},
    )
    original_df = make_df(spark, [row, (None,) * 7], schema)
    assert (
        decode_records(encode(original_df), schema, "fail").collect()
        == original_df.collect()
    )


def test_routing_key_must_be_json_string(spark):
    values = ["7", "-1.5", "1e400", "true", "{}", "[]"]
    strings = [*values, '"Infinity"', "null"]
    messages = [
        f'{{"type": {value}}}' for value in [*values, *map(json.dumps, strings)]
    ]
    keys_df = with_routing_key(make_bodies_df(spark, *messages)).select("routing_key")
    assert collect_rows(keys_df) == list(zip(["unrouted"] * len(values) + strings))


def test_repair_preserves_fields_not_in_schema(spark):
    def make_body(escape: str, amount: str) -> str:
        unknown_fields = '"BaseAmount": "1", "leg": {"Transaction": {"BaseAmount": "2"}, "odds": 1.50}'
        transaction = f'{{"fee": {{"BaseAmount": "3"}}, "BaseAmount": {amount}}}'
        return f'{{"id": "1-1{escape}a\\\\_b", "Transaction": {transaction}, {unknown_fields}}}'

    invalid_body = json.dumps("[" + make_body("\\_", '"-007"') + "]")
    assert collect_rows(repair_bodies(make_bodies_df(spark, invalid_body))) == [
        (make_body("\\\\_", "-7"),)
    ]


def test_flatten_is_recursive_and_reversible(spark):
    schema = "a STRUCT<`b.c`: STRUCT<d: INT>, e: ARRAY<STRING>>, f MAP<STRING, INT>"
    nested_df = make_df(spark, [(((1,), ["x", None]), {"k": 2}), (None, {})], schema)
    flat_df = flatten(nested_df)
    assert flat_df.dtypes == [("a_b.c_d", "int"), ("a_e", "string"), ("f", "string")]
    assert collect_rows(flat_df) == [(1, '["x",null]', '{"k":2}'), (None, None, "{}")]
    assert flat_df.select(nested_columns(nested_df.schema)).first() == nested_df.first()
    assert len(flat_schema(ENVELOPE)) == 14


def test_flatten_rejects_column_name_collisions(spark):
    df = make_df(spark, [], "a STRUCT<b: INT>, A_b INT")
    with pytest.raises(ValueError, match="a_b"):
        flatten(df)
    assert flatten(df, separator="__").columns == ["a__b", "A_b"]


def test_decode_handles_spoofed_sentinel_and_numeric_edge_cases(spark):
    # Synthetic bodies that exercise the parser's limits.
    digits = "7" * 1001
    cases = {
        '{"id":"a","queuemill_end_of_text":true} junk}': (None, None, "malformed"),
        f'{{"id":"a","unknown":[-1.5,{digits},0.{digits}]}}': ("a", None, None),
        f'{{"subject":"\\"{digits},","id":-{digits} }}': (f"-{digits}", None, None),
        f'{{"id":"a","Transaction":{{"BaseAmount":{digits}}}}}': (
            "a",
            None,
            "wrong_type",
        ),
        f'{{"id":"a","unknown":0{digits}}}': (None, None, "malformed"),
        f"{{{digits}:1}}": (None, None, "malformed"),
        digits: (None, None, "not_object"),
        '{"id":-0,"Transaction":{"BaseAmount":-0}}': ("-0", 0, None),
        '{"id":",\\"id\\":-0,"}': (',"id":-0,', None, None),
    }
    decoded_df = decode(make_bodies_df(spark, *cases))
    actual_rows = collect_rows(
        decoded_df.select("body", "record.id", "record.Transaction.BaseAmount", "fault")
    )
    assert {row[0]: row[1:] for row in actual_rows} == cases
