"""Reader that parses CSV exports of database tables into their declared types.

An export is one UTF-8 file or a directory of files with the same header. Quotes within a cell are escaped by doubling,
an unquoted empty cell is null, and ``""`` is the empty string. Because cells may contain line breaks, files are not
splittable and each is read by a single task, so export large tables as many files.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tagshelf.tables import SchemaMismatchError, Table

_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
}
_CORRUPT_RECORD_COLUMN = "_misshapen_record"


def read_table_export(
    spark: SparkSession,
    path: str,
    table: Table,
    column_mapping: Mapping[str, str],
    required_columns: Sequence[str],
) -> DataFrame:
    """Read every record of an export into the columns of ``table``, plus ``record`` (as text) and ``fault``.

    Columns are matched by name, case-insensitively and in any order, and extra columns are ignored. A missing column
    raises ``SchemaMismatchError``. ``fault`` is null for valid records and holds the validation error otherwise.
    A record is invalid if it has the wrong number of cells or a value that cannot be cast losslessly to its type.

    Args:
        column_mapping: Maps table column names to CSV header names, where they differ.
        required_columns: Columns that must be non-null for a record to be valid.
    """
    cells_df, header = _read_cells(spark, path)
    source_names = {
        column: column_mapping.get(column, column) for column in table.columns
    }
    if missing_columns := [
        name for name in source_names.values() if name not in header
    ]:
        raise SchemaMismatchError(
            f"the export of {table.name} lacks the columns {', '.join(missing_columns)}"
        )

    raw_values = {
        column: F.col("cells")[header.index(name)]
        for column, name in source_names.items()
    }
    typed_values = {
        column: _strict_cast(raw_values[column], dtype)
        for column, dtype in table.columns.items()
    }
    validation_error = F.coalesce(
        F.when(F.isnotnull(_CORRUPT_RECORD_COLUMN), "wrong number of cells"),
        *(
            F.when(raw_values[column].isNull(), f"no {column}")
            for column in required_columns
        ),
        *(
            F.when(typed_values[column].isNull(), f"unreadable {column}")
            for column in required_columns
        ),
        *(
            F.when((raw_values[column] != "") & value.isNull(), f"unreadable {column}")
            for column, value in typed_values.items()
        ),
    )
    raw_record = F.coalesce(
        _CORRUPT_RECORD_COLUMN, F.to_json(F.map_from_arrays(F.lit(header), "cells"))
    )
    typed_columns = (value.alias(column) for column, value in typed_values.items())
    return cells_df.select(
        *typed_columns, raw_record.alias("record"), validation_error.alias("fault")
    )


def _read_cells(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame with each record as a ``cells`` array, and the normalized header names."""
    first_line = spark.read.text(path, lineSep="\n").first()
    options = {
        **_CSV_OPTIONS,
        # Set the line separator explicitly: auto-detection would also normalize line endings within cells.
        "lineSep": "\r\n" if first_line and first_line.value.endswith("\r") else "\n",
        # Use a random sentinel: the default nullValue would also read quoted empty strings as null.
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    header = spark.read.options(**options).csv(path).columns if first_line else []
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    cell_columns = [f"cell_{index}" for index in range(len(header))]
    records = (
        spark.read.options(**options)
        .csv(path, schema)
        .toDF(*cell_columns, _CORRUPT_RECORD_COLUMN)
    )
    normalized_header = [name.strip('\N{BYTE ORDER MARK}" ').lower() for name in header]
    return (
        records.select(F.array(*cell_columns).alias("cells"), _CORRUPT_RECORD_COLUMN),
        normalized_header,
    )


def _strict_cast(cell: Column, dtype: str) -> Column:
    """Cast ``cell`` to ``dtype``, or return null. A plain cast would round decimals and accept a year as a date."""
    value = cell.try_cast(dtype)
    if dtype == "date":
        return F.when(value.cast("string") == F.trim(cell), value)
    if dtype.startswith("decimal"):
        return F.when(value == cell.try_cast("decimal(38,18)"), value)
    return value
