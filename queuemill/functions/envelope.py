"""Event envelope schema, construction and fingerprinting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from queuemill.functions.times import format_timestamp
from queuemill.functions.traces import format_traceparent

# The envelope's string fields in wire order, and the constant values for two of them.
TEXT_FIELDS = (
    "customerid",
    "datacontenttype",
    "id",
    "producttype",
    "source",
    "specversion",
    "subject",
    "time",
    "traceid",
    "traceparent",
    "type",
)
CONTENT_TYPE = "application/json"
SPEC_VERSION = "1.0"

# Monetary fields of the nested Transaction struct, in minor currency units.
AMOUNT_FIELDS = ("BaseAmount", "CustomerAmount")


def envelope_schema(
    amount_type: DataType,
    more_text: tuple[str, ...] = (),
    more_transaction: tuple[str, ...] = (),
) -> StructType:
    """Build the envelope schema with the given amount type and any additional string fields."""

    def string_fields(*names: str) -> list[StructField]:
        return [StructField(name, StringType()) for name in names]

    amount_fields = [StructField(name, amount_type) for name in AMOUNT_FIELDS]
    transaction_schema = StructType(
        [*amount_fields, *string_fields("Date", *more_transaction)]
    )
    return StructType(
        [
            *string_fields(*TEXT_FIELDS),
            StructField("Transaction", transaction_schema),
            *string_fields(*more_text),
        ]
    )


# Consumers declare 32-bit amounts. Producers don't validate amounts and may send 64-bit values.
ENVELOPE = envelope_schema(IntegerType())
SENT_ENVELOPE_SCHEMA = envelope_schema(LongType())


def envelope() -> Column:
    """Return the envelope fields of a decoded event as a single struct."""
    return struct(*ENVELOPE.names)


def build_envelope() -> Column:
    """Build an envelope struct from the producer's outbox columns."""
    derived_fields = {
        "datacontenttype": lit(CONTENT_TYPE),
        "specversion": lit(SPEC_VERSION),
        "time": format_timestamp("created_at"),
        "traceparent": format_traceparent("traceid", "spanid"),
        "Transaction": struct(
            col("base_amount").alias("BaseAmount"),
            col("customer_amount").alias("CustomerAmount"),
            format_timestamp("booked_at").alias("Date"),
        ),
    }
    return struct(
        *[
            derived_fields[name].alias(name) if name in derived_fields else name
            for name in ENVELOPE.names
        ]
    )


def fingerprint() -> Column:
    """Return the SHA-256 of the full envelope, so deduplication shuffles 32 bytes per event.

    The leaf values are prefixed with their lengths (-1 for null), so distinct envelopes never
    produce the same hash input.
    """
    nested_fields = [
        f"Transaction.{name}" for name in ENVELOPE["Transaction"].dataType.names
    ]
    leaves = [
        f"CAST({leaf} AS STRING)"
        for leaf in (*TEXT_FIELDS, *nested_fields, "Transaction IS NULL")
    ]
    lengths = [f"CAST(coalesce(octet_length({leaf}), -1) AS STRING)" for leaf in leaves]
    return expr(f"unhex(sha2(concat_ws(',', {', '.join(lengths + leaves)}), 256))")


def has_id() -> Column:
    """Check for a non-empty ``id``, which identifies an event within its ``source``. Never null."""
    return col("id").isNotNull() & (col("id") != "")
