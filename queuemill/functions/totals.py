"""Sum aggregates that return 0 instead of null for empty or all-null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, lit, octet_length


def total(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def total_bytes(text: Column | str) -> Column:
    """Sum the UTF-8 byte lengths of a string column."""
    return total(octet_length(text))


def checksum(text: Column | str) -> Column:
    """Compute an order-independent checksum of a string column by summing its CRC-32 values."""
    return total(crc32(text))
