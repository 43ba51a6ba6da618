"""Schema drift detection, schema evolution and backfill."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from queuemill.functions.envelope import ENVELOPE, envelope_schema
from queuemill.functions.json_text import (
    is_json_object,
    outline,
    skeleton_value_type,
    parse_skeleton_members,
)
from queuemill.operators.codec import decode
from queuemill.plans.decoding.bodies import with_delivery_id
from queuemill.sources.folders import Folder, materialized, work_folder
from queuemill.sources.tables import read_table
from queuemill.streaming.state import KeyedTable

WIDENED_ENVELOPE = envelope_schema(
    LongType(), more_text=("channel",), more_transaction=("Currency",)
)
_WIDENED_TABLE_SCHEMA = StructType(
    [*with_delivery_id(WIDENED_ENVELOPE), StructField("changed", BooleanType())]
)
_RECOVERABLE_FIELDS = (
    "channel",
    "Transaction.BaseAmount",
    "Transaction.CustomerAmount",
    "Transaction.Currency",
)


def schema_drift(messages: DataFrame) -> DataFrame:
    """Classify each observed field and JSON type as declared, mistyped or unknown.

    Bodies are first reduced to their JSON skeletons and counted, so only the few distinct
    skeletons need to be parsed and exploded.
    """
    agg_exprs = [
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    skeletons = (
        messages.select(
            outline(col("body")).alias("outline"),
            lit(1).alias("messages"),
            col("delivered_at").alias("first_seen"),
            col("delivered_at").alias("last_seen"),
        )
        .groupBy("outline")
        .agg(*agg_exprs)
    )

    def describe_fields(parent: str, fields: Column) -> Column:
        return transform(
            fields,
            lambda field: struct(
                lit(parent).alias("parent"),
                field["key"].alias("member"),
                skeleton_value_type(field["value"]).alias("kind"),
            ),
        )

    skeleton = col("outline")
    top_level = col("top_level")
    transaction = map_from_entries(top_level)["Transaction"]
    nested_fields = coalesce(
        describe_fields("Transaction", parse_skeleton_members(transaction)), array()
    )
    declared_type = _declared_json_type(col("parent"), col("member"))
    status = (
        when(declared_type.isNull(), "unknown")
        .when(col("kind").isin(lit("null"), declared_type), "declared")
        .otherwise("mistyped")
    )
    return (
        skeletons.withColumn(
            "top_level",
            when(is_json_object(skeleton), parse_skeleton_members(skeleton)),
        )
        .select("*", inline(concat(describe_fields("", top_level), nested_fields)))
        .groupBy("parent", "member", "kind", status.alias("status"))
        .agg(*agg_exprs)
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed fields with the declared schema to find data lost during decoding."""
    return schema_drift(read_table(spark, data_dir, "queue_messages"))


def store_under_old_schema(messages: DataFrame, folder: Folder) -> None:
    """Insert deliveries missing from the envelope table, decoded with the old schema."""
    table = KeyedTable(folder, with_delivery_id(ENVELOPE), ["delivery_id"])
    if not table.next_batch_id():
        table.upsert(decode(messages).select("delivery_id", "record.*"), batch_id=0)
        return
    # The table may already have been widened, so writes must use the widened schema.
    table = KeyedTable(folder, _WIDENED_TABLE_SCHEMA, ["delivery_id"])
    with materialized(
        messages.join(table.read(), "delivery_id", "left_anti")
    ) as missing:
        if not missing.isEmpty():
            envelopes = decode(missing).select("delivery_id", "record.*")
            table.upsert(envelopes.to(_WIDENED_TABLE_SCHEMA), table.next_batch_id())


def widen_and_backfill(messages: DataFrame, folder: Folder) -> DataFrame:
    """Open the envelope table with the widened schema and backfill the values it recovers.

    Existing Parquet files can be read with the wider types without a rewrite, so only rows that
    gain a value are upserted and marked ``changed``. The backfill is idempotent.
    """
    table = KeyedTable(folder, _WIDENED_TABLE_SCHEMA, ["delivery_id"])

    null_flags = array(*[col(field).isNull() for field in _RECOVERABLE_FIELDS])
    backfill_conditions = [
        col("gaps")[i] & col(field).isNotNull()
        for i, field in enumerate(_RECOVERABLE_FIELDS)
    ]
    recovered = (
        decode(messages, WIDENED_ENVELOPE)
        .select("delivery_id", "record.*")
        .join(
            table.read().select("delivery_id", null_flags.alias("gaps")), "delivery_id"
        )
        .filter(reduce(operator.or_, backfill_conditions))
    )
    table.upsert(recovered.withColumn("changed", lit(True)), table.next_batch_id())
    return table.read().fillna({"changed": False})


def backfill_wider_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store all messages with the old schema, then backfill 64-bit amounts and new fields.

    If the table already exists in the work folder, only missing messages are inserted.
    """
    folder = work_folder(spark, work_dir) / "envelopes"
    messages = read_table(spark, data_dir, "queue_messages")
    store_under_old_schema(messages, folder)
    flattened_cols = [
        col(field).alias(field.replace(".", "_")) for field in _RECOVERABLE_FIELDS
    ]
    return widen_and_backfill(messages, folder).select(
        "delivery_id", "id", *flattened_cols, "changed"
    )


def _declared_json_type(parent: Column, field_name: Column) -> Column:
    """Return a field's JSON type in the envelope schema, or null if it is not declared."""

    def build_type_map(schema: StructType) -> Column:
        names = lit(schema.names)
        return map_from_arrays(names, lit([_json_type(field) for field in schema]))

    nested_types = build_type_map(ENVELOPE["Transaction"].dataType)
    return when(parent == "", build_type_map(ENVELOPE)[field_name]).otherwise(
        nested_types[field_name]
    )


def _json_type(field: StructField) -> str:
    if isinstance(field.dataType, StructType):
        return "object"
    return "integer" if isinstance(field.dataType, IntegralType) else "string"
