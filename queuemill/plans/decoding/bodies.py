"""Three strategies for invalid message bodies: flag, quarantine, or fail the queue's load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from queuemill.functions.envelope import ENVELOPE
from queuemill.operators.codec import decode
from queuemill.operators.nesting import flatten
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.outputs import BatchTable, store_versioned
from queuemill.sources.queues import DEFAULT_QUEUE, DEFAULT_VIRTUAL_HOST
from queuemill.sources.tables import QUEUE_KEY, read_table, stream_queue
from queuemill.streaming.handlers import fan_out, mapped
from queuemill.streaming.runner import BACKLOG, Handler, Schedule, consume


def with_delivery_id(schema: StructType) -> StructType:
    """Return ``schema`` with a ``delivery_id`` field prepended."""
    return StructType([StructField("delivery_id", LongType()), *schema])


def with_fault(messages: DataFrame) -> DataFrame:
    """Add only the ``fault`` column. String fields accept any value, so they aren't decoded."""
    return decode(messages, StructType([ENVELOPE["Transaction"]])).drop("record")


class QuarantineHandler:
    """Batch handler that quarantines messages with a ``fault``, along with their raw body."""

    def __init__(self, folder: Folder):
        self._table = BatchTable(
            folder, "delivery_id BIGINT, reason STRING, body STRING"
        )

    def __call__(self, decoded: DataFrame, batch_id: int) -> None:
        rejected = decoded.filter(col("fault").isNotNull())
        self._table.write(
            rejected.selectExpr("delivery_id", "fault AS reason", "body"), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored body into flattened envelope columns and flag corrupt records."""
    decoded = decode(read_table(spark, data_dir, "queue_messages"))
    return flatten(
        decoded.selectExpr("delivery_id", "record.*", "fault IS NOT NULL AS corrupt")
    )


def store_or_quarantine(
    messages: DataFrame,
    work_root: Folder,
    schedule: Schedule = BACKLOG,
    *extra_handlers: Handler,
) -> tuple[DataFrame, DataFrame]:
    """Store a stream's valid envelopes, quarantine the rest, and return both tables."""
    accepted = BatchTable(work_root / "envelopes", with_delivery_id(ENVELOPE))
    quarantine = QuarantineHandler(work_root / "quarantine")

    def select_valid_envelopes(decoded: DataFrame) -> DataFrame:
        return decoded.filter(col("fault").isNull()).select("delivery_id", "record.*")

    # Only invalid messages need their raw body, so the cached batch holds each message in one form.
    decoded = decode(messages).selectExpr(
        "delivery_id", "record", "fault", "IF(fault IS NULL, NULL, body) AS body"
    )
    handler = fan_out(
        mapped(select_valid_envelopes, accepted.write), quarantine, *extra_handlers
    )
    consume(decoded, handler, work_root / "progress", schedule)
    return accepted.read(), quarantine.read()


def consume_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
    queues_dir: str | None = None,
) -> DataFrame:
    """Store a queue's valid envelopes, quarantine the rest, and return each message's outcome."""
    messages = stream_queue(spark, data_dir, queue, virtual_host, queues_dir)
    accepted, quarantined = store_or_quarantine(
        messages, work_folder(spark, work_dir), schedule
    )
    valid_df = accepted.selectExpr(
        "delivery_id",
        "'accepted' AS outcome",
        "id",
        "Transaction.BaseAmount AS Transaction_BaseAmount",
    )
    invalid_df = quarantined.selectExpr("delivery_id", "reason AS outcome", "body")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def load_queues_strictly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each queue atomically: an invalid body fails its own queue without affecting others.

    All queues are validated before any is written, so no rollback is needed.
    """
    work_root = work_folder(spark, work_dir)
    messages = read_table(spark, data_dir, "queue_messages")
    first_invalid_id = F.min(when(col("fault").isNotNull(), col("delivery_id")))
    validation_df = (
        with_fault(messages)
        .groupBy(*QUEUE_KEY)
        .agg(first_invalid_id.alias("first_bad_delivery_id"))
    )
    validation_results = store_versioned(validation_df, work_root / "verdicts")

    is_valid = col("first_bad_delivery_id").isNull()
    loadable = messages.join(
        validation_results.filter(is_valid), [*QUEUE_KEY], "left_semi"
    )
    envelopes = decode(loadable, on_error="fail").select(
        *QUEUE_KEY, "delivery_id", "record.*"
    )
    row_counts = (
        store_versioned(envelopes, work_root / "envelopes").groupBy(*QUEUE_KEY).count()
    )
    return validation_results.join(row_counts, [*QUEUE_KEY], "left").select(
        *QUEUE_KEY,
        when(is_valid, "loaded").otherwise("failed").alias("status"),
        "first_bad_delivery_id",
        coalesce("count", lit(0)).alias("stored_rows"),
    )
