"""Envelope data quality: rule validation, field profiling and id conflict detection."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from queuemill.functions.envelope import (
    AMOUNT_FIELDS,
    CONTENT_TYPE,
    ENVELOPE,
    SPEC_VERSION,
    has_id,
)
from queuemill.functions.times import parse_timestamp
from queuemill.functions.totals import total
from queuemill.functions.traces import matches_traceid
from queuemill.operators.nesting import flatten
from queuemill.sources.folders import materialize, work_folder
from queuemill.sources.outputs import store_versioned
from queuemill.sources.tables import read_table

_REQUIRED_FIELDS = ("id", "source", "specversion", "type")


def envelope_rules() -> dict[str, Column]:
    """Map each validation rule's name to the predicate that a valid envelope must satisfy."""

    def allow_null(name: str, condition: Column) -> Column:
        return col(name).isNull() | condition

    amount_checks = [col(f"Transaction.{name}").isNotNull() for name in AMOUNT_FIELDS]
    return {
        "required": reduce(
            operator.and_, [col(name) != "" for name in _REQUIRED_FIELDS]
        ),
        "amounts": reduce(operator.and_, amount_checks),
        "version": allow_null("specversion", col("specversion") == SPEC_VERSION),
        "content_type": allow_null(
            "datacontenttype", col("datacontenttype") == CONTENT_TYPE
        ),
        "customer": allow_null(
            "customerid", col("customerid").rlike(r"\A[A-Z]\d{7}\z")
        ),
        "time": allow_null("time", parse_timestamp("time").isNotNull()),
        "trace": allow_null(
            "traceparent", matches_traceid(col("traceparent"), col("traceid"))
        ),
    }


def find_invalid_envelopes(events: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return the events that fail validation, listing all failed rules in ``broken_rules``."""
    checks = {name: condition.eqNullSafe(True) for name, condition in rules.items()}
    failed_rules = array_compact(
        array(*[when(~passed, name) for name, passed in checks.items()])
    )
    return events.filter(~reduce(operator.and_, checks.values())).withColumn(
        "broken_rules", failed_rules
    )


def validate_envelopes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store invalid envelopes and count validation failures per source and rule."""
    events = read_table(spark, data_dir, "bet_events")
    rules = envelope_rules()
    invalid_events = store_versioned(
        find_invalid_envelopes(events, rules), work_folder(spark, work_dir) / "failures"
    )
    violations = invalid_events.select(
        "source", explode("broken_rules").alias("rule"), lit(1).alias("failed")
    )
    checked_counts = (
        events.groupBy("source")
        .agg(F.count("*").alias("checked"))
        .withColumn("rule", explode(lit(list(rules))))
    )
    return (
        checked_counts.unionByName(violations, allowMissingColumns=True)
        .groupBy("source", "rule")
        .agg(total("checked").alias("checked"), total("failed").alias("failed"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every leaf column, cast to string, in a single scan."""
    flat_df = flatten(df)
    col_names = lit(flat_df.columns)
    string_df = flat_df.select(
        *[flat_df[i].cast("string") for i in range(len(flat_df.columns))]
    )
    unpivoted = string_df.select(posexplode(array("*")).alias("position", "value"))
    # Ensure every leaf column has an output row, even if the table is empty.
    placeholders = df.sparkSession.range(
        len(flat_df.columns), numPartitions=1
    ).selectExpr("CAST(id AS INT) AS position", "NULL AS value", "0 AS count")
    frequencies = (
        unpivoted.groupBy("position", "value").count().unionByName(placeholders)
    )

    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return frequencies.groupBy(col_names[col("position")].alias("leaf")).agg(
        total(when(value.isNull(), count)).alias("null_values"),
        total(when(value == "", count)).alias("empty_values"),
        F.count(value).alias("distinct_values"),
        F.max(octet_length(value)).cast("long").alias("max_bytes"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each envelope leaf field: null, empty and distinct counts, maximum length and mode."""
    return profile_columns(
        read_table(spark, data_dir, "bet_events").select(*ENVELOPE.names)
    )


def id_conflicts(events: DataFrame, broadcast_ids: int = 1_000_000) -> DataFrame:
    """Find the (``source``, ``id``) keys that appear with different payloads.

    Both steps use partial aggregation, so an id can have any number of duplicates and versions.
    Duplicate ids are rare. If there are few enough to broadcast, only their rows are shuffled.
    """
    key_cols = ["source", "id"]
    flat_df = flatten(events.filter(has_id()).select(*ENVELOPE.names))
    key_counts = flat_df.groupBy(xxhash64(*key_cols).alias("key_hash")).count()
    duplicate_hashes = materialize(
        key_counts.filter(col("count") > 1).select("key_hash")
    )
    if duplicate_hashes.count() <= broadcast_ids:
        join_condition = xxhash64(*key_cols) == col("key_hash")
        flat_df = flat_df.join(broadcast(duplicate_hashes), join_condition, "left_semi")
    versions = flat_df.groupBy(*flat_df.columns).count()

    def get_name_if_conflicting(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return when(partly_null | (F.min(name) != F.max(name)), name)

    conflicting_fields = [
        get_name_if_conflicting(name)
        for name in flat_df.columns
        if name not in key_cols
    ]
    return (
        versions.groupBy(*key_cols)
        .agg(
            F.sum("count").alias("messages"),
            F.count("*").alias("versions"),
            concat_ws(",", *conflicting_fields).alias("differing"),
        )
        .filter(col("versions") > 1)
    )


def find_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids reused with different payloads and list the fields that differ."""
    return id_conflicts(read_table(spark, data_dir, "bet_events"))
