"""Strict JSON parsing and serialization on top of Spark's built-in functions.

``from_json`` alone can't validate a message: it ignores trailing content after the first value,
doesn't distinguish syntax errors from type errors, and rejects a mistyped field even when a later
duplicate key overrides it. This module handles those cases. A valid body is still parsed only
once; additional checks run only on bodies that the parser rejects.

One parser limitation remains: a body nested more than 1000 levels deep is treated as malformed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    lit,
    ltrim,
    map_entries,
    octet_length,
    regexp_replace,
    reverse,
    rtrim,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from queuemill.functions.binding import let
from queuemill.functions.names import quoted

# Parse error codes, in the order they are checked.
EMPTY = "empty"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"
PARSE_ERRORS = (EMPTY, MALFORMED, NOT_OBJECT, WRONG_TYPE)

WHITESPACE = " \t\r\n"

# Write timestamps at full precision. Spark's text formats default to milliseconds.
LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRICT_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}
_LOSSLESS_WRITE_OPTIONS = {"ignoreNullFields": "false", **LOSSLESS_TIMESTAMP_OPTIONS}

# Appended before parsing to verify that the parser consumed the entire input.
# Randomized so that a producer can't spoof the end of the input.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_CORRUPT_RECORD_COLUMN = "queuemill_rejected_text"

_UNESCAPED_CHARS_PATTERN = r'[^"\\\x00-\x1f]*+'
_STRING_CONTENT_PATTERN = rf'{_UNESCAPED_CHARS_PATTERN}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS_PATTERN})*+'
# Matches a key with an optional string value, or a standalone string. The five groups capture
# everything except the contents of the values.
_STRING_PATTERN = rf'("{_STRING_CONTENT_PATTERN}"\s*+:\s*+)(?:("){_STRING_CONTENT_PATTERN}("))?+|("){_STRING_CONTENT_PATTERN}(")'
# The parser rejects numbers longer than 1000 characters. Group 2 captures the next such number
# outside a string, and group 1 captures the text before it.
_LONG_NUMBER_PATTERN = (
    rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^"\d-]++|[\d-][\d.eE+-]{{0,998}}+(?![\d.eE+-]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+(?:[,\]}]|\z))"
)


def to_body(record: Column) -> Column:
    """Serialize a record to single-line JSON with explicit nulls and microsecond timestamps."""
    return to_json(record, _LOSSLESS_WRITE_OPTIONS)


def parse_body(body: Column, schema: StructType) -> Column:
    """Parse a body into a struct of ``record`` and ``fault`` (an error code, or null if valid).

    Keys are case-sensitive, unknown keys are ignored and the last duplicate key wins. String
    fields accept any value as its JSON text. A type mismatch nulls only the affected field; a
    body that isn't a JSON object yields a null record.
    """
    return let(_quote_lossy_numbers(body, schema), lambda text: _parse(text, schema))


def _quote_lossy_numbers(body: Column, schema: StructType) -> Column:
    """Quote numeric literals that the parser would not preserve: very long numbers and -0.

    The long numbers fit no numeric type. -0 is quoted only for string fields.
    """
    long_numbers_quoted = regexp_replace(body, _LONG_NUMBER_PATTERN, '$1"$2"')
    text = when(octet_length(body) >= 1000, long_numbers_quoted).otherwise(body)
    fields = list(_iter_fields(schema))
    non_string_names = {
        field.name for field in fields if not isinstance(field.dataType, StringType)
    }
    name_pattern = "|".join(
        re.escape(field.name) for field in fields if field.name not in non_string_names
    )
    negative_zeros_quoted = regexp_replace(
        text, rf'([{{,]\s*+"(?:{name_pattern})"\s*+:\s*+)-0(?=[\s,}}])', '$1"-0"'
    )
    return when(body.rlike(r"-0[\s,}]"), negative_zeros_quoted).otherwise(text)


def _iter_fields(schema: StructType) -> Iterator[StructField]:
    for field in schema:
        yield field
        if isinstance(field.dataType, StructType):
            yield from _iter_fields(field.dataType)


def _parse(body: Column, schema: StructType) -> Column:
    # Trim only when needed and slice by bytes, to avoid scanning the whole body in the common case.
    trimmed = when(body.endswith("}"), body).otherwise(rtrim(body, lit(WHITESPACE)))
    unclosed = substring(trimmed.cast("binary"), 1, octet_length(trimmed) - 1).cast(
        "string"
    )
    with_sentinel = concat(unclosed, lit(f',"{_END_SENTINEL}":true}}'))
    extra_fields = [
        StructField(_END_SENTINEL, BooleanType()),
        StructField(_CORRUPT_RECORD_COLUMN, StringType()),
    ]
    options = {
        **_STRICT_READ_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        # The writer serializes NaN and infinities as strings; this option reads them back.
        "allowNonNumericNumbers": str(_has_floats(schema)).lower(),
    }
    parsed = from_json(
        when(trimmed.endswith("}"), with_sentinel),
        StructType([*schema, *extra_fields]),
        options,
    )

    def build_result(parsed_struct: Column) -> Column:
        is_valid = (
            parsed_struct[_END_SENTINEL]
            & parsed_struct[_CORRUPT_RECORD_COLUMN].isNull()
        )
        record = parsed_struct.dropFields(_END_SENTINEL, _CORRUPT_RECORD_COLUMN)
        is_truncated = _starts_with(body, "{") & ~trimmed.endswith("}")
        return (
            when(is_valid, _make_parse_result(record))
            .when(body.isNull() | (trimmed == ""), _make_error_result(EMPTY))
            .when(is_truncated | ~is_json(body), _make_error_result(MALFORMED))
            .when(~_starts_with(body, "{"), _make_error_result(NOT_OBJECT))
            .otherwise(_check_types(_blank_string_values(body), record, schema))
        )

    return let(parsed, build_result)


def is_json(text: Column) -> Column:
    """Check whether the entire string is exactly one JSON value. Never null."""
    return F.slice(_parse_as_array(text), 2, 2).eqNullSafe(array(lit(_END_SENTINEL)))


def is_json_object(text: Column) -> Column:
    return _starts_with(text, "{") & is_json(text)


def decode_json_string(text: Column) -> Column:
    """Decode a single JSON string literal, returning null for any other input."""
    return when(_starts_with(text, '"') & is_json(text), _parse_as_array(text)[0])


def prefix_ends_in_field(prefix: Column, name: str) -> Column:
    """Check whether the key following a body's ``prefix`` belongs to top-level field ``name``."""
    completed = concat(prefix, lit(f'"{_END_SENTINEL}":true}}}}'))
    schema = f"{quoted(name)} STRUCT<{_END_SENTINEL}: BOOLEAN>"
    return from_json(completed, schema, _STRICT_READ_OPTIONS)[name][_END_SENTINEL]


def outline(text: Column) -> Column:
    """Reduce JSON to a skeleton by blanking string values and truncating numbers to leading digits.

    Keys, value types and validity are preserved, so the bodies from one producer collapse into
    a few distinct skeletons.
    """
    return regexp_replace(text, rf"{_STRING_PATTERN}|([1-9])\d*+", "$1$2$3$4$5$6")


def parse_skeleton_members(skeleton: Column) -> Column:
    """Parse an object skeleton into an array of ``key``/``value`` structs, keeping the last per key."""

    def deduplicate_keys(members: Column) -> Column:
        keys = array_distinct(members["key"])
        deduplicated = transform(
            keys,
            lambda key: members[array_position(members["key"], key).cast("int") - 1],
        )
        return when(size(keys) == size(members), members).otherwise(deduplicated)

    members = map_entries(
        from_json(skeleton, "map<string, string>", _STRICT_READ_OPTIONS)
    )
    return let(reverse(members), deduplicate_keys)


def skeleton_value_type(value: Column) -> Column:
    """Return the JSON type of a ``value`` from :func:`parse_skeleton_members`."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(_is_integer(value), "integer")
        .otherwise("number")
    )


def is_string_member(body: Column, name: str, decoded: Column) -> Column:
    """Check whether the ``decoded`` value of a top-level member came from a JSON string.

    The body is reparsed only if the decoded text could also represent another JSON type.
    """
    # A number that overflows a double is decoded as "Infinity", including the quotes.
    is_ambiguous = decoded.rlike(r'\A(?:[-\d{\["]|true\z|false\z)')
    return ~is_ambiguous | (
        _extract_member_texts(_blank_string_values(body), [name])[name] == ""
    )


def _check_types(object_text: Column, record: Column, schema: StructType) -> Column:
    """Validate the last value of each key against the schema and set mismatched fields to null.

    String values in ``object_text`` are blanked so that ``"7"`` isn't accepted as 7. Only structs
    and integers are rechecked; for other non-string fields, the parser's rejection is kept.
    """
    fields = [field for field in schema if not isinstance(field.dataType, StringType)]
    if not fields:
        return _make_parse_result(record)

    def validate(members: Column) -> Column:
        validated, has_type_error = record, lit(False)
        for field in fields:
            text = members[field.name]
            value = record[field.name]
            is_valid = lit(False)
            if isinstance(field.dataType, StructType):
                nested_result = _check_types(text, value, field.dataType)
                value = when(text.startswith("{"), nested_result["record"])
                is_valid = text.startswith("{") & nested_result["fault"].isNull()
            elif isinstance(field.dataType, IntegralType):
                value = when(_is_integer(text), text.try_cast(field.dataType))
                is_valid = value.isNotNull()
            validated = validated.withField(quoted(field.name), value)
            has_type_error |= text.isNotNull() & ~is_valid
        return _make_parse_result(validated, when(has_type_error, WRONG_TYPE))

    return let(
        _extract_member_texts(object_text, [field.name for field in fields]), validate
    )


def _make_parse_result(record: Column, error_code: Column | None = None) -> Column:
    return struct(record.alias("record"), lit(error_code).cast("string").alias("fault"))


def _make_error_result(error_code: str) -> Column:
    return _make_parse_result(lit(None), lit(error_code))


def _parse_as_array(text: Column) -> Column:
    with_sentinel = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    return from_json(with_sentinel, "array<string>", _STRICT_READ_OPTIONS)


def _extract_member_texts(object_text: Column, names: list[str]) -> Column:
    schema = StructType([StructField(name, StringType()) for name in names])
    return from_json(object_text, schema, _STRICT_READ_OPTIONS)


def _blank_string_values(text: Column) -> Column:
    return regexp_replace(text, _STRING_PATTERN, "$1$2$3$4$5")


def _starts_with(text: Column, character: str) -> Column:
    return ltrim(text, lit(WHITESPACE)).startswith(character)


def _is_integer(text: Column) -> Column:
    return text.rlike(r"\A-?\d+\z")


def _has_floats(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_has_floats(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _has_floats(data_type.elementType)
    if isinstance(data_type, MapType):
        return _has_floats(data_type.valueType)
    return isinstance(data_type, FloatType | DoubleType)
