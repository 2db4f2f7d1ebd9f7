"""A directory of versioned Parquet tables with atomic multi-table commits.

Plain Parquet cannot be updated in place, and an overwrite deletes the old data before the new data exists. Every
write therefore goes to a new folder, and a small manifest, written last, lists the folders that make up
each table::

    editor_tags/write=<id>/part-*.parquet
    tracking/write=<id>/day=5285/part-*.parquet
    _versions/0000000007.json

Readers use the latest manifest and never see uncommitted data. Nothing is overwritten or deleted,
so earlier versions stay readable. A warehouse assumes a single writer at a time.
"""

import bisect
import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.sources import files
from tagshelf.sources.scratch import new_scratch_path
from tagshelf.tables import Table

# A partition with this many appends is compacted into one folder to keep reads fast.
MAX_APPENDS = 64

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """Versioned tables stored under ``root``, or in a new scratch directory if no root is given.

    ``after_write`` is called with a table's name after its rows are written and before they are published.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        after_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self.after_write = after_write

    def version(self, number: int | None = None) -> "Version":
        """Return a snapshot of all tables at version ``number``, by default the latest."""
        number = self._newest() if number is None else number
        return Version(self, number, self._manifest(number))

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table. Returns an empty DataFrame if it has never been published."""
        return self.version().read(table)

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Open a transaction whose writes are committed as the next version if the block exits without an error."""
        latest_version = self._newest()
        release = Release(self, latest_version + 1, self._manifest(latest_version))
        yield release
        files.create_text_file(
            self.spark,
            self._manifest_path(release.number),
            json.dumps(release.manifest),
        )

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own release and return the published rows."""
        with self.release() as release:
            return release.replace(table, rows)

    def obsolete_folders(self, keep_versions: int) -> list[str]:
        """List the folders not referenced by the latest ``keep_versions`` versions, for a retention job to delete.

        The result includes uncommitted writes, so call this only while no job is running.
        """
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        latest_version = self._newest()
        referenced_folders = {
            f"{name}/{folder.partition('/')[0]}"
            for number in range(
                latest_version, max(latest_version - keep_versions, 0), -1
            )
            for name, entry in self._manifest(number)["tables"].items()
            for folder in entry["folders"]
        }
        return [
            f"{self.root}/{name}/{folder}"
            for name in files.list_names(self.spark, self.root)
            for folder in files.list_names(self.spark, f"{self.root}/{name}")
            if folder.startswith("write=")
            and f"{name}/{folder}" not in referenced_folders
        ]

    def _newest(self) -> int:
        """Binary-search the contiguous version numbers for the latest. Streams create too many to list each time."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _manifest(self, number: int) -> dict:
        if number == 0:
            return {"tables": {}, "marks": {}}
        return json.loads(files.read_text(self.spark, self._manifest_path(number)))

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"


class Version:
    """A consistent snapshot of all tables in a warehouse."""

    def __init__(self, warehouse: Warehouse, number: int, manifest: dict):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.manifest = manifest

    @property
    def marks(self) -> dict[str, int]:
        """High-water marks committed with the tables, such as a stream's last batch ID."""
        return self.manifest["marks"]

    def has(self, table: Table) -> bool:
        return table.name in self.manifest["tables"]

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, optionally pruned to ``partitions`` to avoid listing the files of other partitions."""
        folders = self._folders(table)
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return self._combined(table, folders)

    def _combined(self, table: Table, folders: list[str]) -> DataFrame:
        rows = self._scan(table, folders)
        return table.combine(rows).select(*table.columns) if table.combine else rows

    def _folders(self, table: Table) -> list[str]:
        if not self.has(table):
            return []
        entry = self.manifest["tables"][table.name]
        table.check(entry["columns"])
        return entry["folders"]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        base_path = f"{self.warehouse.root}/{table.name}"
        reader = self.spark.read.schema(f"{table.ddl}, write string").option(
            "basePath", base_path
        )
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*table.columns)


class Release(Version):
    """An open transaction for the next version. It reads its own writes, which other readers see only after commit.

    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse, number: int, manifest: dict):
        super().__init__(warehouse, number, manifest)
        self._lock = threading.Lock()

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._record(table, [], self._write(table, rows))

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return the written rows."""
        return self._record(table, self._compacted(table), self._write(table, rows))

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Iterable = ()
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows``, plus any in ``partitions`` even if they have no new rows."""
        written_folders = self._write(table, rows)
        replaced_partitions = {str(value) for value in partitions} | {
            _parse_partition_value(folder) for folder in written_folders
        }
        kept = [
            folder
            for folder in self._folders(table)
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        return self._record(table, kept, written_folders)

    def replace_accepted(
        self,
        table: Table,
        rows: DataFrame,
        is_accepted: Column,
        partitions: Iterable = (),
    ) -> DataFrame:
        """Overwrite partitions as ``replace_partitions`` does, using only accepted rows, and return the rejected rows.

        A row is accepted if it satisfies ``is_accepted`` and has a non-null partition value. ``rows`` is scanned once:
        the same write routes rejected rows to the null partition, which is not published.
        """
        partition_column = table.partition_by
        extra_columns = [
            column for column in rows.columns if column not in table.columns
        ]
        partition_value = F.when(is_accepted, F.col(partition_column))
        routed_df = rows.withColumn(
            "_rejected",
            F.when(
                partition_value.isNull(), F.struct(partition_column, *extra_columns)
            ),
        )
        staging_table = Table(
            table.name,
            {**table.columns, "_rejected": dict(routed_df.dtypes)["_rejected"]},
            partition_by=partition_column,
        )
        folders = self._write(
            staging_table, routed_df.withColumn(partition_column, partition_value)
        )

        rejected_folders = [
            folder
            for folder in folders
            if _parse_partition_value(folder) == _NULL_PARTITION
        ]
        accepted_folders = [
            folder for folder in folders if folder not in rejected_folders
        ]
        replaced_partitions = {
            *map(str, partitions),
            *map(_parse_partition_value, accepted_folders),
        }
        kept = [
            folder
            for folder in self._folders(table)
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        self._record(table, kept, accepted_folders)
        return (
            self._scan(staging_table, rejected_folders)
            .drop(partition_column)
            .select("*", "_rejected.*")
            .select(*rows.columns)
        )

    def _compacted(self, table: Table) -> list[str]:
        folders = self._folders(table)
        append_counts = Counter(map(_parse_partition_value, folders))
        unchanged_folders = [
            folder
            for folder in folders
            if append_counts[_parse_partition_value(folder)] < MAX_APPENDS
        ]
        folders_to_compact = sorted(set(folders) - set(unchanged_folders))
        return (
            unchanged_folders
            + self._write(table, self._combined(table, folders_to_compact))
            if folders_to_compact
            else folders
        )

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        table.check(dict(rows.dtypes))
        rows = table.conform(rows)
        folder = f"write={uuid.uuid4().hex}"
        path = f"{self.warehouse.root}/{table.name}/{folder}"
        if table.partition_by is None:
            rows.write.parquet(path)
            return [folder]
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        rows.hint("rebalance", table.partition_by).write.partitionBy(
            table.partition_by
        ).parquet(path)
        names = files.list_names(self.spark, path)
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{table.partition_by}=")
        ]

    def _record(
        self, table: Table, kept: list[str], written_folders: list[str]
    ) -> DataFrame:
        with self._lock:
            self.manifest["tables"][table.name] = {
                "columns": table.columns,
                "folders": kept + written_folders,
            }
        if self.warehouse.after_write:
            self.warehouse.after_write(table.name)
        return self._scan(table, written_folders)


def _parse_partition_value(folder: str) -> str:
    """Extract the value from ``write=<id>/<column>=<value>``. Returns an empty string for an unpartitioned table."""
    return unquote(folder.partition("/")[2].partition("=")[2])
