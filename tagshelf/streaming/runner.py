"""Helpers for writing a stream to a warehouse with exactly-once semantics.

These jobs accept arbitrarily late data, so a watermark could never evict their state. State is therefore kept in
warehouse tables rather than the state store. Each micro-batch appends only its changes and commits them together
with its batch ID, so a batch that is replayed after a crash is detected and skipped. Changes to a key are merged
on read, and the merged result is persisted when the warehouse compacts a partition.

A running stream must be the only writer to its warehouse, so use a separate warehouse for each stream.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagshelf.sources.scratch import scratch_scope
from tagshelf.sources.warehouse import Release, Warehouse
from tagshelf.tables import Table

BatchHandler = Callable[[DataFrame, Release], None]


def read_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files recursively from ``folder`` as a stream, using the table's schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files that are more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(str(folder))


def start(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Apply ``handler`` to each micro-batch of ``stream_df``, resuming from the checkpoint for ``name``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until it is stopped. Otherwise it
    processes the available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.version().marks.get(name, -1) >= batch_id:
            return
        with scratch_scope(warehouse.spark), warehouse.release() as release:
            handler(batch_df, release)
            release.marks[name] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def collect_partition_values(df: DataFrame, partition_col: Column | str) -> list:
    """Collect the distinct values of a partition column. Cardinality is low, typically one value per day or week."""
    return df.agg(F.collect_set(partition_col)).first()[0]


def with_merge_aggregate(table: Table, agg_function: str) -> Table:
    """Return a copy of ``table`` that merges changes to a key with a SQL aggregate, such as ``sum`` or ``min``."""
    group_cols = list(dict.fromkeys([*table.key, table.partition_by]))
    agg_exprs = [
        f"{agg_function}({column}) AS {column}"
        for column in table.columns
        if column not in group_cols
    ]
    return replace(
        table,
        combine=lambda changes: changes.groupBy(*group_cols).agg(
            *map(F.expr, agg_exprs)
        ),
    )
