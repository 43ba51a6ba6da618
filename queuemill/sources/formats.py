"""Table file formats, with read and write options for lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from queuemill.functions.json_text import LOSSLESS_TIMESTAMP_OPTIONS
from queuemill.sources.folders import Folder

Schema = StructType | str

BATCH_BYTES_SETTING = "spark.queuemill.batchBytes"
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def as_struct(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from joins and unions."""
    null_struct = lit(None).cast(as_struct(schema)).alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with matching write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter | DataStreamWriter:
        """Return a stream writer if ``df`` is streaming, and a batch writer otherwise."""
        self.check(df.drop(*partition_by).schema)
        writer = df.writeStream if df.isStreaming else df.write
        return (
            writer.format(self.name)
            .options(**self.write_options)
            .partitionBy(*partition_by)
        )

    def check(self, schema: StructType) -> None:
        """Raise ``ValueError`` if rows with this schema could be lost in a round trip."""
        if self.name == "csv" and len(schema) == 1 and schema[0].nullable:
            raise ValueError(
                "CSV needs a second column: a lone null would be a blank line"
            )

    def read(self, folder: Folder, schema: Schema) -> DataFrame:
        """Read a folder with an explicit schema. A missing folder gives an empty DataFrame."""
        if not folder.exists():
            return empty_df(folder.spark, schema)
        reader = folder.spark.read.format(self.name).options(**self.read_options)
        return reader.schema(schema).load(folder.path)


PARQUET = FileFormat("parquet")

# RFC 4180 quoting: the double quote is the only escape character (by default NUL is one too).
# Nulls are written as empty fields, and empty strings as quoted empty fields.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        **LOSSLESS_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_CSV_DIALECT,
        **LOSSLESS_TIMESTAMP_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        # The reader converts unquoted empty fields and any string equal to nullValue to null.
        # A sentinel that never occurs in the data preserves all strings, including empty ones.
        "nullValue": uuid.uuid4().hex,
    },
)


def file_stream(
    spark: SparkSession, schema: Schema, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in micro-batches sized for the cluster.

    Each batch is limited to ``files_per_batch`` files if given, and otherwise to
    ``spark.queuemill.batchBytes`` bytes (default: 256 MiB per core). No file is skipped due to age.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes))
    )
