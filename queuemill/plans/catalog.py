"""Discover jobs by name and load the SQL that defines their expected results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

import queuemill.plans

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return this package's functions whose first parameters are ``spark, data_dir``, by name."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(
        queuemill.plans.__path__, "queuemill.plans."
    ):
        for name, obj in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(obj) and obj.__module__ == module_info.name
            )
            if is_module_function and list(inspect.signature(obj).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs_by_name[name] = obj
    return jobs_by_name


def expected_sql(job: Job) -> str | None:
    """Return the DuckDB query that computes the job's result from the input tables, if any.

    The query is read from ``<job>.sql`` next to the job's module. Each ``{{name}}`` placeholder
    is replaced with the query in ``shared_sql/<name>.sql``.
    """
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return (
        _expand_shared_queries(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_shared_queries(sql: str) -> str:
    def load_subquery(placeholder: re.Match) -> str:
        sql_file = (
            resources.files(queuemill.plans) / "shared_sql" / f"{placeholder[1]}.sql"
        )
        return f"(\n{_expand_shared_queries(sql_file.read_text('utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)
