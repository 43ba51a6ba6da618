"""Repair message bodies with known producer serialization errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)
from pyspark.sql.types import StructType

from queuemill.functions.envelope import AMOUNT_FIELDS, ENVELOPE
from queuemill.functions.json_text import (
    WHITESPACE,
    prefix_ends_in_field,
    is_json,
    is_json_object,
    decode_json_string,
)
from queuemill.operators.codec import decode
from queuemill.sources.folders import materialize, work_folder
from queuemill.sources.outputs import store_versioned
from queuemill.sources.queues import QueueStore
from queuemill.sources.tables import read_table

RETRY_QUEUE = "retry"

_CHECKED_FIELDS = StructType([ENVELOPE["id"], ENVELOPE["Transaction"]])
# Matches any escaped backslashes (group 1), followed by the backslash that starts an escape.
_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\"


def unwrap_string(body: Column) -> Column:
    """Decode the outer JSON string of a double-encoded body."""
    return coalesce(decode_json_string(body), body)


def escape_underscores(body: Column) -> Column:
    """Escape any unescaped backslash before an underscore if the body is invalid JSON."""
    return when(is_json(body), body).otherwise(
        regexp_replace(body, f"{_ESCAPE_PATTERN}_", r"$1\\\\_")
    )


def unwrap_array(body: Column) -> Column:
    """Unwrap a JSON array whose only element is an object."""
    trimmed = trim(body, lit(WHITESPACE))
    inner_json = substring(trimmed, 2, length(trimmed) - 2)
    is_wrapped = (
        trimmed.startswith("[") & trimmed.endswith("]") & is_json_object(inner_json)
    )
    return when(is_wrapped, inner_json).otherwise(body)


def unquote_amounts(body: Column) -> Column:
    """Convert transaction amounts from digit strings to JSON integers.

    The raw text is edited directly, so fields outside the schema are preserved for the retry.
    Unicode-escaped digits are unescaped first, and field names match whether escaped or not.
    """
    for character in "-0123456789":
        body = regexp_replace(
            body,
            _ESCAPE_PATTERN + _unicode_escape_pattern(character),
            f"$1\\{character}",
        )
    field_pattern = "|".join(
        "".join(rf"(?:{letter}|\\{_unicode_escape_pattern(letter)})" for letter in name)
        for name in AMOUNT_FIELDS
    )
    quoted_amount_pattern = rf'("(?:{field_pattern})"\s*+:\s*+)"(-?)0*(\d{{1,19}})"'

    def append_chunk(acc: Column, chunk: Column) -> Column:
        unquoted = regexp_replace(chunk, rf"\A{quoted_amount_pattern}", "$1$2$3")
        in_transaction = prefix_ends_in_field(acc, "Transaction")
        return concat(acc, when(in_transaction, unquoted).otherwise(chunk))

    return aggregate(split(body, f"(?={quoted_amount_pattern})"), lit(""), append_chunk)


def repair_bodies(messages: DataFrame) -> DataFrame:
    """Apply each known repair to ``body`` once, from the outermost error to the innermost."""
    for repair in (unwrap_string, escape_underscores, unwrap_array, unquote_amounts):
        messages = messages.withColumn("body", repair(col("body")))
    return messages


def repair_dead_letters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish repaired messages to the retry queue and store unrepairable ones as dead letters.

    Returns each invalid message's outcome. Messages published by an earlier run are not resent.
    """
    work_root = work_folder(spark, work_dir)
    queues = QueueStore(work_root / "queues")

    def read_retry_queue() -> DataFrame:
        delivery_id = col("headers.delivery_id").cast("long").alias("delivery_id")
        return queues.read(RETRY_QUEUE).select(delivery_id, "body")

    rejected = (
        decode(read_table(spark, data_dir, "queue_messages"), _CHECKED_FIELDS)
        .filter(col("fault").isNotNull())
        .selectExpr("delivery_id", "fault AS reason", "body AS original", "body")
        .join(read_retry_queue().select("delivery_id"), "delivery_id", "left_anti")
    )
    repair_results = materialize(
        decode(repair_bodies(rejected), _CHECKED_FIELDS).drop("record")
    )

    is_repaired = col("fault").isNull()
    headers = create_map(lit("delivery_id"), "delivery_id")
    queues.publish(
        repair_results.filter(is_repaired).withColumn("headers", headers), RETRY_QUEUE
    )
    unrepairable = repair_results.filter(~is_repaired).selectExpr(
        "delivery_id", "reason", "original AS body"
    )
    dead_letters = store_versioned(unrepairable, work_root / "dead_letters")

    repaired = decode(read_retry_queue(), _CHECKED_FIELDS).selectExpr(
        "delivery_id",
        "'repaired' AS outcome",
        "record.id",
        "record.Transaction.BaseAmount AS Transaction_BaseAmount",
        "record.Transaction.CustomerAmount AS Transaction_CustomerAmount",
    )
    return repaired.unionByName(
        dead_letters.selectExpr("delivery_id", "'dead' AS outcome"),
        allowMissingColumns=True,
    )


def _unicode_escape_pattern(character: str) -> str:
    """Return a regex for a character's JSON Unicode escape, without the leading backslash."""
    return f"u(?i:{ord(character):04x})"
