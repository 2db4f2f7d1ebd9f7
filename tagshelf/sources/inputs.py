"""The raw tables of the app store, read with their declared schemas."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagshelf import tables
from tagshelf.session import run_concurrently
from tagshelf.tables import Table


class Inputs:
    """Reader for a directory with one Parquet file or dataset per input table, named ``<table>.parquet``.

    ``overrides`` maps tables to DataFrames from other sources, such as a database or a warehouse. These take
    precedence over the files in the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        overrides: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")
        self._supplied = dict(overrides or {})
        for table, df in self._supplied.items():
            table.check(dict(df.dtypes))

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self.folder, {**self._supplied, **overrides})

    def read(self, table: Table) -> DataFrame:
        if table in self._supplied:
            return table.conform(self._supplied[table])
        return self.spark.read.schema(table.ddl).parquet(self._path(table))

    def check(self, *required_tables: Table) -> None:
        """Raise ``SchemaMismatchError`` if a table's files do not match its declared schema.

        Without this check, Spark would read a missing column as nulls.
        """
        file_tables = [
            table for table in required_tables if table not in self._supplied
        ]
        run_concurrently(
            self.spark, *(partial(self._check_files, table) for table in file_tables)
        )

    @property
    def apps(self) -> DataFrame:
        return self.read(tables.APPS)

    @property
    def links(self) -> DataFrame:
        return self.read(tables.LINKS)

    @property
    def tracking(self) -> DataFrame:
        return self.read(tables.TRACKING)

    @property
    def download_counts(self) -> DataFrame:
        return self.read(tables.DOWNLOAD_COUNTS)

    @property
    def publications(self) -> DataFrame:
        return self.read(tables.PUBLICATIONS)

    @property
    def queue(self) -> DataFrame:
        return self.read(tables.QUEUE)

    @property
    def sheet_exports(self) -> DataFrame:
        return self.read(tables.SHEET_EXPORTS)

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def _check_files(self, table: Table) -> None:
        actual_dtypes = self.spark.read.parquet(self._path(table)).dtypes
        # Parquet stores time-zone-aware timestamps in UTC, so they can be read as timestamp_ntz.
        table.check(
            {
                column: "timestamp_ntz" if dtype == "timestamp" else dtype
                for column, dtype in actual_dtypes
            }
        )
