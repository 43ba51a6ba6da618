"""Queuemill: publish, consume and analyse streams of JSON event messages on Apache Spark."""

from queuemill.functions.envelope import ENVELOPE, build_envelope
from queuemill.operators.codec import decode, decode_records, encode
from queuemill.operators.nesting import flatten
from queuemill.session import build_session
from queuemill.sources.folders import Folder
from queuemill.sources.formats import CSV, PARQUET
from queuemill.sources.outputs import BatchTable
from queuemill.sources.queues import QueueStore
from queuemill.streaming.capped import (
    BatchCap,
    CappedConsumer,
    StoreBatches,
    removing_consumer,
)
from queuemill.streaming.handlers import (
    BatchCounts,
    fan_out,
    mapped,
    print_rows,
    publish_to,
)
from queuemill.streaming.runner import (
    BACKLOG,
    Schedule,
    consume,
    consuming,
    save_stream,
)
from queuemill.streaming.state import KeyedTable, Ledger

__all__ = [
    "BACKLOG",
    "CSV",
    "ENVELOPE",
    "PARQUET",
    "BatchCap",
    "BatchCounts",
    "BatchTable",
    "CappedConsumer",
    "Folder",
    "KeyedTable",
    "Ledger",
    "QueueStore",
    "Schedule",
    "StoreBatches",
    "build_envelope",
    "build_session",
    "consume",
    "consuming",
    "decode",
    "decode_records",
    "encode",
    "fan_out",
    "flatten",
    "mapped",
    "print_rows",
    "publish_to",
    "removing_consumer",
    "save_stream",
]
