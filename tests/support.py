"""Shared test helpers."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from queuemill.sources.formats import as_struct


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_bodies_df(spark: SparkSession, *bodies: str | None) -> DataFrame:
    return make_df(spark, [(body,) for body in bodies], "body STRING")


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect rows, converting timezone-aware timestamps to naive UTC datetimes."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(map(Row(*df.columns), *columns))


def run_concurrently(request: pytest.FixtureRequest, func: Callable) -> Iterator[dict]:
    """Submit ``func(test)`` for each test in the module that uses the calling fixture.

    Yields a dict of futures keyed by test. Jobs on small tables spend most of their time waiting,
    so running them concurrently makes the suite much faster.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {test: pool.submit(func, test) for test in tests}
    pool.shutdown(cancel_futures=True)


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, treating NaN values as equal."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                source_path = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{source_path}'"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def list_data_files(path: str | Path, pattern: str = "part-*") -> dict[Path, int]:
    """Map each data file under ``path`` to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob(pattern)}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_rows_per_task(
    spark: SparkSession, action: Callable[[], object]
) -> list[list[int]]:
    """Run ``action`` and return per-task shuffle read counts for each stage that reads a shuffle."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()

    def iter_read_counts(stage_id: int) -> Iterator[int]:
        tasks = sc._jsc.sc().statusStore().taskList(stage_id, 0, 1000).iterator()
        while tasks.hasNext():
            yield tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead()

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    read_counts = [
        list(iter_read_counts(stage_id))
        for stage_id in sorted({s for job in jobs for s in job.stageIds})
    ]
    return list(filter(any, read_counts))


def wait_until(condition: Callable[[], bool], timeout_s: float = 120) -> None:
    deadline = time.monotonic() + timeout_s
    while not condition():
        assert time.monotonic() < deadline, "the condition never came true"
        time.sleep(0.05)


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value
