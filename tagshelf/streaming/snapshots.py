"""Streaming job that derives download milestones from catalog snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagshelf.config import DOWNLOAD_TIERS
from tagshelf.operators.joins import fits_broadcast
from tagshelf.sources.scratch import materialize
from tagshelf.sources.warehouse import Release, Warehouse
from tagshelf.streaming.runner import (
    with_merge_aggregate,
    collect_partition_values,
    start,
)
from tagshelf.tables import Table

MILESTONES = with_merge_aggregate(
    Table(
        "milestones",
        {"package_name": "string", "tier": "bigint", "first_day": "int"},
        key=("package_name", "tier"),
        partition_by="tier",
    ),
    "min",
)


def stream_milestones(
    snapshots: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Record the first day on which each app was seen in each download tier, as snapshots arrive.

    A late-arriving older snapshot moves that day earlier. Only new or changed milestones are written.
    """

    def upsert(batch_df: DataFrame, release: Release) -> None:
        incoming = materialize(
            batch_df.filter(
                F.col("package_name").isNotNull()
                & F.col("downloads").isin(*DOWNLOAD_TIERS)
            )
            .groupBy("package_name", F.col("downloads").alias("tier"))
            .agg(F.expr("min(server_day) AS first_day"))
        )
        join_keys = list(MILESTONES.key)
        stored = release.read(MILESTONES, collect_partition_values(incoming, "tier"))
        if fits_broadcast(incoming):
            stored = stored.join(F.broadcast(incoming), join_keys, "left_semi")
        joined = incoming.join(
            stored.withColumnRenamed("first_day", "stored_day"), join_keys, "left"
        )
        release.append(
            MILESTONES, joined.filter("stored_day IS NULL OR first_day < stored_day")
        )

    return start("milestones", snapshots, warehouse, upsert, every)
