"""The ``warc`` data source, which exposes web archives as a table with one row per record.

Every column except those below maps to a WARC header. ``STANDARD_HEADERS`` defines short names for the standard ones;
any other column maps to the header of the same name, with underscores replaced by dashes. Missing headers are null.

- ``headers``: all headers, keyed by lowercase name. Read-only.
- ``file``: the path of the file containing the record. Read-only.
- ``http_headers``: the status line and headers if the block is an HTTP message, otherwise null.
- ``payload``: the rest of the block, as it was transferred.

Filters on header columns are evaluated before the block is read, so filtered-out blocks are never decoded. No blocks
are decoded if the schema includes neither ``http_headers`` nor ``payload``.
"""

import io
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from tagshelf.llm.tasks import ship_library_to_executors
from tagshelf.llm.warc_format import (
    END_OF_HEADERS,
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    read_records,
)
from tagshelf.llm.warc_splits import (
    OFFSETS_SUFFIX,
    RecordBoundary,
    FileSplit,
    encode_offsets,
    plan_splits,
)
from tagshelf.operators.joins import get_conf_bytes
from tagshelf.sources.files import locate

# Maps column names to standard WARC header names.
STANDARD_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
DEFAULT_SCHEMA = ", ".join(
    [f"{column} string" for column in STANDARD_HEADERS]
    + [
        "content_length long",
        "headers map<string, string>",
        "file string",
        "http_headers string",
        "payload binary",
    ]
)

_BLOCK_COLUMNS = {"http_headers", "payload"}
_NON_HEADER_COLUMNS = {"headers", "file", *_BLOCK_COLUMNS}
_MANDATORY_COLUMNS = ("record_type", "record_id", "date")

_INTEGER_PATTERN = re.compile("-?[0-9]{1,64}")
_INTEGER_BOUNDS = {
    ByteType: 1 << 7,
    ShortType: 1 << 15,
    IntegerType: 1 << 31,
    LongType: 1 << 63,
}

_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1 << 10
_BUFFER_BYTES = 1 << 20
_OFFSET_INTERVAL_BYTES = 1 << 20

_COMPARISON_OPERATORS: Mapping[type, Callable[[Any, Any], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_SUPPORTED_FILTERS = (
    *_COMPARISON_OPERATORS,
    datasource.In,
    datasource.EqualNullSafe,
    datasource.IsNull,
    datasource.IsNotNull,
)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = DEFAULT_SCHEMA,
    where: Column | str = "true",
) -> DataFrame:
    """Read records matching ``where`` from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Header columns may be strings or integers; values that cannot be cast become null. A corrupt file fails the job.

    Only ``where`` is pushed down to the reader, so the result is safe to reuse. A DataFrame loaded directly with
    ``format("warc")`` supports only one filter: Spark 4.1 applies the last pushed filter to every use of it.
    """
    register(spark)
    reader = spark.read.format(WarcSource.name()).schema(schema)
    records_df = reader.load(
        _uri(spark, path),
        partitionBytes=get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"),
    )
    # Pushdown barrier: Spark does not push later filters past a predicate it considers nondeterministic.
    return records_df.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, output_dir: str, **options: Any) -> None:
    """Append records to a directory as WARC files. Null payloads are written as empty, and null headers are omitted."""
    register(records_df.sparkSession)
    records_df.write.format(WarcSource.name()).mode("append").save(
        _uri(records_df.sparkSession, output_dir), **options
    )


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for the session's Python data sources."""
    ship_library_to_executors(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    """Reads and writes WARC files on any file system that PyArrow supports.

    Options:
        partitionBytes: Target partition size. Small files are combined up to this size. Larger files are split if they
            have an offset index, as those written by this source do, and are otherwise read whole.
        fileBytes: Size at which a task rolls over to a new file. Defaults to the conventional 1 GB.
        offsetBytes: Interval between offset index entries. Files smaller than this get no index.
        compression: A gzip level, or ``none``. Each record is a separate gzip member that stores its own length.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partitionBytes", 128 << 20)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode('append')"
            )
        if missing_columns := [
            column for column in _MANDATORY_COLUMNS if column not in schema.names
        ]:
            raise ValueError(f"a WARC record needs {', '.join(missing_columns)}")
        compression = self.options.get("compression", "6")
        compression_level = None if compression == "none" else int(compression)
        offset_bytes = int(self.options.get("offsetBytes", _OFFSET_INTERVAL_BYTES))
        return WarcWriter(
            self.options["path"],
            int(self.options.get("fileBytes", 10**9)),
            compression_level,
            offset_bytes,
        )


class WarcReader(datasource.DataSourceReader):
    def __init__(self, uri: str, schema: StructType, partition_bytes: int):
        self._uri = uri
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._header_fields = {
            field.name: field
            for field in schema
            if field.name not in _NON_HEADER_COLUMNS
        }
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            predicate = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            if (
                isinstance(predicate, _SUPPORTED_FILTERS)
                and predicate.attribute[0] in self._header_fields
            ):
                self._filters.append(condition)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        split_groups = plan_splits(*self._files(), self._partition_bytes)
        return [datasource.InputPartition(splits) for splits in split_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def _files(self) -> tuple[list[str], dict[str, int]]:
        """Return the archive paths and the sizes of all listed files, including offset indexes."""
        file_system, path = fs.FileSystem.from_uri(self._uri)
        entries = file_system.get_file_info([path, path + OFFSETS_SUFFIX])
        if not entries[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        file_sizes = {entry.path: entry.size for entry in entries if entry.is_file}
        return [
            name
            for name in file_sizes
            if name == path or name.endswith((".warc", ".warc.gz"))
        ], file_sizes

    def _rows(self, split: FileSplit) -> Iterator[dict[str, Any]]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        file_system = fs.FileSystem.from_uri(self._uri)[0]
        path = split.path
        with file_system.open_input_file(path) as file:
            try:
                start_offset, num_records = _resolve_split_range(file_system, split)
                for record in islice(
                    read_records(io.BufferedReader(file, _BUFFER_BYTES), start_offset),
                    num_records,
                ):
                    row = {
                        name: _parse_header_value(record, field)
                        for name, field in self._header_fields.items()
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        yield row | {"headers": record.headers, "file": path} | (
                            _split_http_block(record) if needs_block else {}
                        )
            except (CorruptArchiveError, zlib.error) as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes temporary files that readers ignore. The commit renames those from one successful attempt per task."""

    _DRAFT = ".open"

    def __init__(
        self,
        uri: str,
        file_bytes: int,
        compression_level: int | None,
        offset_bytes: int = _OFFSET_INTERVAL_BYTES,
    ):
        self._uri = uri
        self._file_bytes = file_bytes
        self._level = compression_level
        self._offset_bytes = offset_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = fs.FileSystem.from_uri(self._uri)
        file_system.create_dir(output_dir)
        rows = (row.as_py() for batch in iterator for row in batch.to_struct_array())
        records, temp_paths = map(self._encode, rows), []
        for first_record in records:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc{'' if self._level is None else '.gz'}"
            temp_paths.append(path + self._DRAFT)
            with file_system.open_output_stream(
                temp_paths[-1], compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                boundaries = self._fill(file, chain([first_record], records))
            if len(boundaries) > 2:
                temp_paths.append(path + OFFSETS_SUFFIX + self._DRAFT)
                with file_system.open_output_stream(
                    temp_paths[-1], compression=None
                ) as file:
                    file.write(encode_offsets(boundaries))
        return WarcCommitMessage(temp_paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, output_dir = fs.FileSystem.from_uri(self._uri)
        file_system.create_dir(output_dir)
        for temp_path in chain.from_iterable(message.paths for message in messages):
            file_system.move(temp_path, temp_path.removesuffix(self._DRAFT))

    def _fill(
        self, file: pa.NativeFile, records: Iterator[bytes]
    ) -> list[RecordBoundary]:
        """Write records until the file reaches its size limit. Return its start, split points and end."""
        boundaries = [end := RecordBoundary(0, 0)]
        for record in records:
            if end.offset - boundaries[-1].offset >= self._offset_bytes:
                boundaries.append(end)
            end = RecordBoundary(
                end.offset + file.write(record), end.records_before + 1
            )
            if end.offset >= self._file_bytes:
                break
        return [*boundaries, end]

    def _encode(self, row: dict[str, Any]) -> bytes:
        headers = {
            _column_to_header_name(column): value
            for column, value in row.items()
            if value is not None
            and column not in _NON_HEADER_COLUMNS
            and column != "content_length"
        }
        http_headers = (
            b""
            if row.get("http_headers") is None
            else row["http_headers"].encode("latin-1") + END_OF_HEADERS
        )
        return encode_record(
            headers, http_headers + (row.get("payload") or b""), self._level
        )


def _uri(spark: SparkSession, path: str) -> str:
    """Qualify a path against the session's file system, so that one without a scheme is not assumed to be local."""
    file_system, hadoop_path = locate(spark, path)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def _resolve_split_range(
    file_system: fs.FileSystem, split: FileSplit
) -> tuple[int, int | None]:
    """Return the offset of a split's first record and its record count, which is None for a whole file."""
    if split.size == split.file_bytes:
        return 0, None
    with file_system.open_input_file(split.path + OFFSETS_SUFFIX) as index_file:
        return split.locate(index_file.read())


def _column_to_header_name(column: str) -> str:
    return STANDARD_HEADERS.get(column) or column.replace("_", "-").title()


def _parse_header_value(record: WarcRecord, field: StructField) -> str | int | None:
    value = record.headers.get(_column_to_header_name(field.name).lower())
    bound = _INTEGER_BOUNDS.get(type(field.dataType))
    if value is None or bound is None:
        return value
    return (
        int(value)
        if _INTEGER_PATTERN.fullmatch(value) and -bound <= int(value) < bound
        else None
    )


def _split_http_block(record: WarcRecord) -> dict[str, Any]:
    block = record.read_block()
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": block}
    http_headers, *body_parts = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return {
        "http_headers": http_headers.decode("latin-1"),
        "payload": b"".join(body_parts),
    }


def _evaluate_filter(
    condition: datasource.Filter, row: Mapping[str, Any]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, datasource.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISON_OPERATORS[type(condition)](value, condition.value)
