"""Strict parsing of single CSV records. Unlike ``from_csv``, rejects unterminated quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Matches a quoted field (inner quotes escaped by doubling), an unquoted field or an empty field.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def parse_csv_fields(record: Column, num_fields: int) -> Column:
    """Parse a record into a string array; null unless it has exactly ``num_fields`` valid fields.

    An empty field becomes null if unquoted and an empty string if quoted. Nothing is trimmed.
    """

    def unquote(field: Column) -> Column:
        inside_quotes = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inside_quotes, lit('""'), lit('"'))
        ).when(field != "", field)

    terminated = concat(record, lit(","))
    fields = regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"))
    is_well_formed = terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),){{{num_fields}}}\z")
    return when(is_well_formed, transform(fields, unquote))
