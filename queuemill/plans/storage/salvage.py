"""Recovery of messages that a consumer dequeued just before it failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    create_map,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from queuemill.functions.envelope import ENVELOPE
from queuemill.functions.json_text import to_body
from queuemill.operators.codec import decode
from queuemill.operators.nesting import flat_schema, nested_columns
from queuemill.plans.storage.csv_files import has_content, parse_records, with_outcome
from queuemill.sources.folders import materialize, work_folder
from queuemill.sources.outputs import store_versioned
from queuemill.sources.queues import DEFAULT_QUEUE, QueueStore
from queuemill.sources.tables import read_table


def find_lost_records(records_df: DataFrame) -> DataFrame:
    """Return the distinct records written only by failed attempts.

    Each row includes a ``digest``, the parsed fields and an ``outcome``. A complete record ends in
    a UTC timestamp. One that doesn't, and is always last in its file, is ``cut_off``. Other records
    are ``invalid`` if they fail to parse and ``salvaged`` otherwise.
    """
    written_df = with_outcome(records_df).filter(has_content())
    digest = sha2("record_text", 256).alias("digest")
    succeeded_df = (
        written_df.filter("succeeded").select(unhex(digest).alias("saved")).distinct()
    )
    last_record_nos_df = materialize(
        records_df.groupBy("file_name").agg(F.max("record_no").alias("last_no"))
    )
    failed_df = (
        written_df.filter("NOT succeeded")
        .join(last_record_nos_df, "file_name")
        .groupBy("record_text", digest)
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            count("*").alias("copies"),
            bool_and(col("record_no") == col("last_no")).alias("always_last"),
        )
    )
    lost_df = failed_df.join(succeeded_df, unhex("digest") == col("saved"), "left_anti")
    outcome = (
        when(col("always_last") & ~col("record_text").endswith("Z"), "cut_off")
        .when(col("status") != "ok", "invalid")
        .otherwise("salvaged")
    )
    return parse_records(lost_df, flat_schema(ENVELOPE)).withColumn("outcome", outcome)


def salvage_lost_records(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    queue: str = DEFAULT_QUEUE,
) -> DataFrame:
    """Republish records found only in failed attempts' CSV files, quarantining malformed ones.

    Each message carries its record's digest, which later runs use to avoid publishing duplicates.
    """
    work_root = work_folder(spark, work_dir)
    queue_store = QueueStore(work_root / "queues")
    lost_df = materialize(
        find_lost_records(read_table(spark, data_dir, "csv_retry_records"))
    )
    is_salvaged = col("outcome") == "salvaged"
    invalid_df = lost_df.filter(~is_salvaged).select(
        col("outcome").alias("reason"), "record_text"
    )
    store_versioned(invalid_df, work_root / "quarantine")

    def read_published() -> DataFrame:
        return queue_store.read(queue).select(
            col("headers.digest").alias("digest"), "body"
        )

    unpublished_df = lost_df.filter(is_salvaged).join(
        read_published(), "digest", "left_anti"
    )
    headers = create_map(lit("digest"), "digest").alias("headers")
    body = to_body(struct(*nested_columns(ENVELOPE))).alias("body")
    queue_store.publish(unpublished_df.select(headers, body), queue)

    messages_df = decode(
        read_published(), "id STRING, Transaction STRUCT<BaseAmount: INT>"
    )
    return lost_df.join(
        messages_df.select("digest", "record"), "digest", "left"
    ).selectExpr(
        "record_text",
        "first_batch_id",
        "copies",
        "outcome",
        "record.id",
        "record.Transaction.BaseAmount AS Transaction_BaseAmount",
    )
