"""Helpers for measuring a DataFrame's row count and uncompressed size in bytes."""

from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_FIELD_BYTES = "8L"


class DataSize(NamedTuple):
    rows: int
    bytes: int


_size_cache: WeakKeyDictionary[DataFrame, DataSize] = WeakKeyDictionary()


def measure_size(df: DataFrame) -> DataSize:
    """Return the size of ``df``. This triggers a scan unless the size was cached when ``df`` was written."""
    return get_cached_size(df) or DataSize(
        *df.agg(F.count("*"), total_bytes(df)).first()
    )


def get_cached_size(df: DataFrame) -> DataSize | None:
    return _size_cache.get(df)


def with_cached_size(df: DataFrame, size: DataSize) -> DataFrame:
    """Cache the size of ``df`` and return ``df``. Its underlying data must never change."""
    _size_cache[df] = size
    return df


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the total uncompressed size of ``df``."""
    return F.expr(f"coalesce(sum({_fields_size_sql('', df.schema, 0)}), 0)")


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the uncompressed size of each row of ``df``."""
    return F.expr(_fields_size_sql("", df.schema, 0))


def _fields_size_sql(prefix: str, schema: StructType, depth: int) -> str:
    size_exprs = (
        _value_size_sql(
            f"{prefix}`{field.name.replace('`', '``')}`", field.dataType, depth
        )
        for field in schema
    )
    return " + ".join([_FIELD_BYTES, *size_exprs])


def _value_size_sql(value_sql: str, data_type: DataType, depth: int) -> str:
    """Build a SQL expression for the size of one value in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_FIELD_BYTES} + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return _fields_size_sql(f"{value_sql}.", data_type, depth)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_size_sql(
            f"map_entries({value_sql})", ArrayType(entry_type), depth
        )
    if not isinstance(data_type, ArrayType):
        return _FIELD_BYTES
    element_size_sql = _value_size_sql(f"item{depth}", data_type.elementType, depth + 1)
    if element_size_sql == _FIELD_BYTES:
        return f"{_FIELD_BYTES} * (2 + coalesce(array_size({value_sql}), 0))"
    total_size_sql = f"aggregate({value_sql}, 0L, (total{depth}, item{depth}) -> total{depth} + {element_size_sql})"
    return f"{_FIELD_BYTES} * 2 + coalesce({total_size_sql}, 0)"
