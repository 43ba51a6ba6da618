"""Encode rows as message bodies and decode them, for any schema, in batch or streaming."""

from __future__ import annotations

from functools import lru_cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, assert_true, col, concat, inline, lit, struct
from pyspark.sql.types import StructType

from queuemill.functions.envelope import ENVELOPE
from queuemill.functions.json_text import parse_body, to_body
from queuemill.sources.formats import Schema, as_struct

OnError = Literal["keep", "drop", "fail"]


def encode(rows: DataFrame) -> DataFrame:
    """Serialize each row to a message whose ``body`` is a JSON object of the row's columns."""
    return rows.select(to_body(struct("*")).alias("body"))


def decode(
    messages: DataFrame, schema: Schema = ENVELOPE, on_error: OnError = "keep"
) -> DataFrame:
    """Parse each ``body``, adding a ``record`` struct and a ``fault`` error code.

    ``fault`` is null for a valid body, otherwise ``empty``, ``malformed``, ``not_object`` or
    ``wrong_type``. ``on_error`` controls how an invalid message is handled: ``keep`` it with any
    fields that could be parsed, ``drop`` it, or ``fail`` the job.
    """
    if on_error not in ("keep", "drop", "fail"):
        raise ValueError(f"on_error must be keep, drop or fail, not {on_error!r}")
    decoded = messages.select("*", _build_decode_expression(as_struct(schema)))
    is_valid = col("fault").isNull()
    if on_error == "drop":
        return decoded.filter(is_valid)
    if on_error == "fail":
        error_message = concat(lit("bad message: "), "fault")
        return decoded.filter(assert_true(is_valid, error_message).isNull())
    return decoded


def decode_records(
    messages: DataFrame, schema: Schema = ENVELOPE, on_error: OnError = "keep"
) -> DataFrame:
    """Decode messages and return only the columns of ``schema``."""
    return decode(messages.select("body"), schema, on_error).select("record.*")


@lru_cache(maxsize=32)
def _build_decode_expression(schema: StructType) -> Column:
    """Build the decode expression, which is large enough to be worth caching across batches.

    Predicate pushdown copies a projection's expressions into the filter, which would parse each
    body again. Wrapping the expression in a generator blocks the pushdown.
    """
    return inline(array(parse_body(col("body"), schema)))
