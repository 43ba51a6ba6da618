"""SparkSession creation and configuration.

The jobs run on any session and give the same results in any session time zone. The settings
here only improve performance.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in its own session. Unless sessions share a class loader and a large
    # enough codegen cache, every query recompiles all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Optimize skewed joins even if that adds a shuffle to a downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Without its native library, Hadoop spawns a process for each local file that it creates or renames
# through a FileContext. Local sessions therefore skip _SUCCESS markers and avoid FileContext.
_LOCAL_SETTINGS = {
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the application's session. If omitted, ``master`` is left to spark-submit."""
    builder = SparkSession.builder.appName("queuemill").config(map=_DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def current_stream_id(spark: SparkSession) -> str | None:
    """Return the streaming query id inside a batch handler. It is stable for a given checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
