"""Flatten nested rows for CSV and restore their nested structure."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, struct
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from queuemill.functions.json_text import to_body
from queuemill.functions.names import quoted


def flat_schema(schema: StructType, separator: str = "_") -> StructType:
    """Return a schema with one field per leaf, in schema order, named like ``parent_child``."""
    fields = [
        StructField(
            separator.join(path),
            StringType() if _is_collection(leaf_type) else leaf_type,
        )
        for path, leaf_type in _iter_leaf_fields(schema)
    ]
    name_counts = Counter(field.name.lower() for field in fields)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"several leaves would be named {duplicates}; choose another separator"
        )
    return StructType(fields)


def flatten(rows: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten structs of any depth into top-level columns. A null struct yields null columns.

    Arrays and maps have no fixed set of fields, so each is serialized to one JSON string column.
    """
    columns = []
    for path, leaf_type in _iter_leaf_fields(rows.schema):
        column = col(".".join(map(quoted, path)))
        columns.append(to_body(column) if _is_collection(leaf_type) else column)
    return rows.select(*columns).toDF(*flat_schema(rows.schema, separator).names)


def nested_columns(
    schema: StructType, separator: str = "_", prefix: str = ""
) -> list[Column]:
    """Return the column expressions that rebuild rows of ``schema`` from their flattened form."""
    columns = []
    for field in schema:
        flat_name = prefix + field.name
        if isinstance(field.dataType, StructType):
            column = struct(
                *nested_columns(field.dataType, separator, flat_name + separator)
            )
        elif _is_collection(field.dataType):
            column = from_json(quoted(flat_name), field.dataType)
        else:
            column = col(quoted(flat_name))
        columns.append(column.alias(field.name))
    return columns


def _is_collection(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType | MapType)


def _iter_leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, path)
        else:
            yield path, field.dataType
