"""Helpers for running Arrow functions in Spark tasks. The functions return mappings of column name to values."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagshelf.llm.arrays import split_by_weight
from tagshelf.sources.files import locate
from tagshelf.sources.scratch import get_checkpoint_dir

ColumnBatch = Mapping[str, Any]

_supplied: WeakSet[SparkContext] = WeakSet()


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's iterator of record batches."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=arrow_schema)
            for columns in function(batches)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame, key: str, function: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``function`` to each group. The caller must ensure each group fits in memory."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: pa.table(function(group), schema=arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``."""
    arrow_schema = _prepare_arrow_task(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(function(left, right), schema=arrow_schema), schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` in ``column``, to bound memory use."""
    for batch in batches:
        for start, stop in pairwise(
            split_by_weight(pc.binary_length(batch[column]).to_numpy(), target_bytes)
        ):
            yield batch.slice(start, stop - start)


def get_field_ddl(rows: DataFrame, column: str) -> str:
    """Return a column's DDL definition, for declaring a pass-through column in an output schema."""
    return f"{column} {rows.schema[column].dataType.simpleString()}"


def ship_library_to_executors(spark: SparkSession) -> None:
    """Make this library importable on executors by shipping it as a zip file.

    The file is written to the shared checkpoint directory, which persists for the lifetime of the application.
    """
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _supplied or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    file_system, zip_path = locate(
        spark, f"{get_checkpoint_dir(spark)}/tagshelf-{uuid.uuid4().hex}.zip"
    )
    stream = file_system.create(zip_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toString())
    _supplied.add(spark.sparkContext)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library_to_executors(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
