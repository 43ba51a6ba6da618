"""Jobs that load, compact and audit the small CSV files written by legacy consumers."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, unhex, when
from pyspark.sql.types import IntegralType, StructType

from queuemill.functions.csv_text import parse_csv_fields
from queuemill.functions.envelope import ENVELOPE
from queuemill.functions.times import parse_timestamp
from queuemill.functions.totals import checksum, total, total_bytes
from queuemill.operators.nesting import flat_schema, flatten, nested_columns
from queuemill.sources.folders import Folder, materialize, work_folder
from queuemill.sources.formats import CSV
from queuemill.sources.outputs import store_versioned, write_version
from queuemill.sources.tables import read_table
from queuemill.streaming.handlers import held

_FILE_BYTES = 128 * 1024 * 1024


class CompactionMismatch(RuntimeError):
    """Raised when the record count or byte total of compacted files differs from the input."""


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``record_text`` using a flat schema of strings and integers, and add a ``status``.

    The status is ``bad_shape`` for an unclosed quote or a wrong field count, ``bad_amount`` if an
    integer field holds a non-integer or out-of-range value, and ``ok`` otherwise.
    """
    fields = col("fields")
    columns, cast_failures = {}, []
    for index, field in enumerate(schema):
        text = columns[field.name] = fields[index]
        if isinstance(field.dataType, IntegralType):
            number = when(text.rlike(r"\A-?\d+\z"), text.try_cast(field.dataType))
            columns[field.name] = number
            cast_failures.append((text != "") & number.isNull())
    status = (
        when(fields.isNull(), "bad_shape")
        .when(reduce(operator.or_, cast_failures, lit(False)), "bad_amount")
        .otherwise("ok")
    )
    split_df = records_df.withColumn(
        "fields", parse_csv_fields(col("record_text"), len(schema))
    )
    return split_df.withColumns({"status": status, **columns}).drop("fields")


def load_csv_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid CSV records into the envelopes table, quarantine the rest, and return both."""
    work_root = work_folder(spark, work_dir)
    records_df = read_table(spark, data_dir, "csv_records").filter(~_is_header())
    key_cols = ("file_name", "record_no")
    is_valid = col("status") == "ok"
    parsed_df = parse_records(records_df, flat_schema(ENVELOPE))
    with held(
        parsed_df.withColumn("record_text", when(~is_valid, col("record_text")))
    ) as df:
        valid_df = store_versioned(
            df.filter(is_valid).select(*key_cols, *nested_columns(ENVELOPE)),
            work_root / "envelopes",
        )
        invalid_df = store_versioned(
            df.filter(~is_valid).select(*key_cols, "status", "record_text"),
            work_root / "quarantine",
        )
    loaded_df = flatten(
        valid_df.select(*key_cols, lit("ok").alias("status"), *ENVELOPE.names)
    )
    return loaded_df.unionByName(
        invalid_df.drop("record_text"), allowMissingColumns=True
    )


def compact(
    records_df: DataFrame, folder: Folder, file_bytes: int = _FILE_BYTES
) -> DataFrame:
    """Compact the records of each batch's last attempt into files of about ``file_bytes``.

    The files are committed as the folder's next version only after they are read back and their
    record count and byte total match the input. Returns the compacted rows.
    """
    succeeded_df = with_outcome(records_df).filter(has_content() & col("succeeded"))
    metrics = count("*").alias("records"), total_bytes("record_text").alias("size")
    expected = succeeded_df.agg(*metrics).first()
    num_files = max(1, math.ceil(expected.size / file_bytes))
    repartitioned_df = succeeded_df.repartition(num_files, "file_name", "record_no")
    output_df = repartitioned_df.select("batch_id", "attempt", "record_text")

    def write_and_validate(path: str) -> None:
        CSV.writer(output_df).save(path)
        actual = (
            CSV.read(Folder(folder.spark, path), output_df.schema).agg(*metrics).first()
        )
        if actual != expected:
            raise CompactionMismatch(
                f"expected {expected}, but the new files hold {actual}"
            )

    return CSV.read(write_version(folder, write_and_validate), output_df.schema)


def compact_csv_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    file_bytes: int = _FILE_BYTES,
) -> DataFrame:
    """Compact small CSV files, excluding failed attempts, and return totals per batch."""
    records_df = read_table(spark, data_dir, "csv_records")
    compacted_df = compact(
        records_df, work_folder(spark, work_dir) / "compacted", file_bytes
    )
    return compacted_df.groupBy("batch_id", "attempt").agg(
        count("*").alias("records"),
        total_bytes("record_text").alias("record_bytes"),
        checksum("record_text").alias("checksum"),
    )


def classify_failed_records(records_df: DataFrame) -> DataFrame:
    """Count each failed attempt's records by outcome.

    A record is ``rewritten`` if it also appears in its batch's last attempt, ``broken`` if it is
    incomplete, and ``lost`` otherwise. A record truncated within its last field still has the right
    field count, so that field must also be empty or a valid timestamp to count as complete.
    """
    written_df = with_outcome(records_df).filter(has_content())
    written_df = written_df.withColumn("digest", unhex(sha2("record_text", 256)))
    num_fields = len(flat_schema(ENVELOPE))
    fields = col("fields")
    last_field = fields[num_fields - 1]
    is_complete = fields.isNotNull() & (
        last_field.isNull() | parse_timestamp(last_field).isNotNull()
    )
    failed_df = (
        written_df.filter(~col("succeeded"))
        .withColumn("fields", parse_csv_fields(col("record_text"), num_fields))
        .groupBy("batch_id", "attempt", "digest", is_complete.alias("whole"))
        .count()
    )
    succeeded_df = (
        written_df.filter("succeeded")
        .select("batch_id", "digest", "succeeded")
        .distinct()
    )
    outcome = (
        when(col("succeeded"), "rewritten")
        .when(col("whole"), "lost")
        .otherwise("broken")
    )
    outcome_counts = [
        total(when(outcome == name, col("count"))).alias(name)
        for name in ("rewritten", "broken", "lost")
    ]
    return (
        failed_df.join(succeeded_df, ["batch_id", "digest"], "left")
        .groupBy("batch_id", "attempt")
        .agg(F.sum("count").alias("records"), *outcome_counts)
    )


def audit_failed_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that retries rewrote the records of failed attempts, before their files are deleted."""
    return classify_failed_records(read_table(spark, data_dir, "csv_records"))


def with_outcome(records_df: DataFrame) -> DataFrame:
    """Add a ``succeeded`` column that flags records written by their batch's last attempt."""
    last_attempts_df = materialize(
        records_df.groupBy("batch_id").agg(F.max("attempt").alias("last_attempt"))
    )
    succeeded = col("attempt") == col("last_attempt")
    return records_df.join(last_attempts_df, "batch_id").withColumn(
        "succeeded", succeeded
    )


def has_content() -> Column:
    """Return a predicate that excludes blank and header records."""
    return ~_is_header() & (col("record_text") != "")


def _is_header() -> Column:
    return col("record_text").startswith("customerid,datacontenttype,")
