"""Jobs that maintain the download history and ``download_trends``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagshelf.config import Rules
from tagshelf.operators import milestones
from tagshelf.store import InputSource, WarehouseSource, Store
from tagshelf.tables import DOWNLOAD_COUNTS, DOWNLOAD_TRENDS


def download_snapshot(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Write and return a snapshot of every listed app's download count, dated to the last complete day.

    The history is partitioned by day, and a rerun overwrites only its own partition.
    """
    store = Store(spark, data, state, rules)
    with store.warehouse.release() as release:
        return release.replace_partitions(
            DOWNLOAD_COUNTS, store.snapshot, [store.rules.last_day]
        )


def stamp_milestones(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Apply all stored snapshots to ``download_trends`` in one batch, equivalent to applying them in order."""
    return _rebuild_trends_from_history(Store(spark, data, state, rules))


def refresh_trends(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Snapshot the catalog, register new apps, and record the milestone day of each newly reached tier."""
    store = Store(spark, data, state, rules)
    return _update_trends(
        store, lambda trends: milestones.apply_snapshots(trends, store.snapshot)
    )


def register_apps(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Insert the listed apps that are missing from ``download_trends``, without recording any milestones."""
    store = Store(spark, data, state, rules)
    return _update_trends(
        store, lambda trends: milestones.register_packages(trends, store.snapshot)
    )


def stamp_milestone(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
    tier: int = 1_000,
) -> DataFrame:
    """Apply the ``refresh_trends`` update for a single download tier."""
    store = Store(spark, data, state, rules)
    return _update_trends(
        store, lambda trends: milestones.apply_snapshots(trends, store.snapshot, [tier])
    )


def prune_delisted(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Drop delisted apps from ``download_trends``. The daily run keeps them because they may be relisted."""
    store = Store(spark, data, state, rules)
    return _update_trends(
        store,
        lambda trends: milestones.drop_delisted(trends, store.inputs.apps, store.rules),
    )


def _rebuild_trends_from_history(store: Store) -> DataFrame:
    trends = milestones.apply_snapshots(
        store.warehouse.read(DOWNLOAD_TRENDS), store.inputs.download_counts
    )
    return store.warehouse.publish(DOWNLOAD_TRENDS, trends)


def _update_trends(
    store: Store, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the stored trends and publish the result. If none exist, backfill from history first."""
    stored_trends = (
        store.trends
        if store.has(DOWNLOAD_TRENDS)
        else _rebuild_trends_from_history(store)
    )
    return store.warehouse.publish(DOWNLOAD_TRENDS, transform(stored_trends))
