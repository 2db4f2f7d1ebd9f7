"""Reports on app download growth, based on stored catalog snapshots."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagshelf.functions.values import total
from tagshelf.operators.calendar import get_day_range
from tagshelf.operators.catalog import get_delisted_packages
from tagshelf.operators.enrichment import mark_members
from tagshelf.operators.joins import join_with_preaggregation
from tagshelf.operators.milestones import apply_snapshots, get_recent_milestones
from tagshelf.operators.ranking import with_cumulative_counts, histogram_percentile
from tagshelf.store import InputSource, Store
from tagshelf.tables import TIER_DAY_COLUMNS, Table

DOWNLOAD_SPELLS = Table(
    "download_spells",
    {
        "package_name": "string",
        "first_day": "int",
        "last_day": "int",
        "ended_day": "int",
        "downloads": "bigint",
        "snapshots": "int",
    },
    key=("package_name", "first_day"),
)


def downloads_at_tagging(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Return each tagged package's download count as of its tag day, with the current count a backfill uses.

    ``outgrew_hidden`` flags packages that the current count incorrectly excludes from the Hidden segment.
    """
    store = Store(spark, data, **options)
    as_of_df = (
        _get_tagged_snapshots(store)
        .filter("day_offset <= 0")
        .groupBy("package_name")
        .agg(
            F.expr("max(server_day) AS snapshot_day"),
            F.expr("max_by(downloads, server_day) AS downloads_then"),
        )
    )
    threshold = store.rules.hidden_downloads
    return (
        store.stored_tags.select("package_name", "server_day", "min_downloads")
        .join(as_of_df, "package_name", "left")
        .withColumn(
            "outgrew_hidden",
            F.expr(
                f"(downloads_then < {threshold} AND min_downloads >= {threshold}) IS TRUE"
            ),
        )
    )


def download_spells(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Publish the snapshot history as runs of consecutive snapshots in which an app stayed listed with the
    same download count. ``ended_day`` is the first snapshot day after a run, or null if the run is still open.

    Uses gaps-and-islands: the global snapshot index minus the row number per package and download count is
    constant within a run. Rows are deduplicated first, leaving one row per package and snapshot.
    """
    store = Store(spark, data, **options)
    snapshots_df = store.inputs.download_counts
    # Small enough to broadcast: at most one row per calendar day.
    calendar_df = F.broadcast(
        snapshots_df.agg(F.expr("sort_array(collect_set(server_day)) AS days"))
        .selectExpr("days", "posexplode(days) AS (place, server_day)")
        .selectExpr("server_day", "place", "get(days, place + 1) AS next_day")
    )
    downloads_window = Window.partitionBy("package_name", "downloads").orderBy("place")
    runs_df = (
        snapshots_df.filter("package_name IS NOT NULL")
        .distinct()
        .join(calendar_df, "server_day")
        .withColumn("run", F.col("place") - F.row_number().over(downloads_window))
        .groupBy("package_name", "downloads", "run")
        .agg(
            F.expr("min(server_day) AS first_day"),
            F.expr("max(server_day) AS last_day"),
            F.expr("max_by(next_day, server_day) AS ended_day"),
            F.expr("int(count(*)) AS snapshots"),
        )
    )
    return store.warehouse.publish(DOWNLOAD_SPELLS, runs_df)


def snapshot_changes(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Diff the current catalog against the latest snapshot to find added and removed apps and download changes."""
    store = Store(spark, data, **options)
    snapshots_df = store.inputs.download_counts
    last_day = get_day_range(snapshots_df, "server_day").stop - 1
    previous_df = (
        snapshots_df.filter(f"server_day = {last_day} AND package_name IS NOT NULL")
        .selectExpr("package_name", "downloads AS old_downloads", "true AS was_listed")
        .distinct()
    )
    current_df = store.snapshot.selectExpr(
        "package_name", "downloads AS new_downloads", "true AS is_listed"
    )
    change_kind = F.expr("""CASE WHEN was_listed IS NULL THEN 'added'
                WHEN is_listed IS NULL THEN if(delisted, 'delisted', 'missing')
                WHEN isnull(old_downloads) != isnull(new_downloads) THEN 'unreadable'
                WHEN new_downloads > old_downloads THEN 'up'
                WHEN new_downloads < old_downloads THEN 'down' END AS change_kind""")
    return (
        previous_df.join(current_df, "package_name", "full")
        .transform(
            mark_members,
            get_delisted_packages(store.inputs.apps, store.rules),
            "delisted",
        )
        .select("package_name", change_kind, "old_downloads", "new_downloads")
        .filter("change_kind IS NOT NULL")
    )


def tier_climb_times(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Days from one download tier to the next, for apps that were tagged before they got there and others."""
    store = Store(spark, data, **options)
    stack_args = ", ".join(
        f"{lower}L, {higher}L, {TIER_DAY_COLUMNS[lower]}, {TIER_DAY_COLUMNS[higher]}"
        for lower, higher in pairwise(TIER_DAY_COLUMNS)
    )
    group_cols = ["from_tier", "to_tier", "tagged"]
    histogram_df = (
        store.trends.join(
            store.tags.select("package_name", "server_day"), "package_name", "left"
        )
        .selectExpr(
            "server_day",
            f"stack({len(TIER_DAY_COLUMNS) - 1}, {stack_args}) AS (from_tier, to_tier, from_day, to_day)",
        )
        .filter("from_day != 0 AND to_day != 0 AND to_day > from_day")
        .withColumns(
            {
                "tagged": F.expr("(server_day < to_day) IS TRUE"),
                "days": F.expr("to_day - from_day"),
            }
        )
        .groupBy(*group_cols, "days")
        .count()
    )
    return (
        with_cumulative_counts(histogram_df, group_cols, "days")
        .groupBy(*group_cols)
        .agg(
            total("count", "packages"),
            F.expr("sum(days * count) / sum(count) AS mean_days"),
            histogram_percentile("days", 50).alias("median_days"),
            histogram_percentile("days", 90).alias("p90_days"),
        )
    )


def hot_untagged_apps(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return listed, untagged apps that recently reached at least ``rules.hot_tiers`` download tiers."""
    store = Store(spark, data, **options)
    rules = store.rules
    return (
        apply_snapshots(store.trends, store.snapshot)
        .select(
            "package_name",
            get_recent_milestones(str(rules.last_day), rules).alias("recent"),
        )
        .filter(f"size(recent) >= {rules.hot_tiers}")
        .join(store.untagged_packages, "package_name", "left_semi")
        .selectExpr(
            "package_name",
            "size(recent) AS recent_tiers",
            "array_max(recent).tier AS top_tier",
            "array_max(recent).day AS top_tier_day",
        )
        .transform(mark_members, store.inputs.queue, "queued")
    )


def next_tier_survival(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Compute Kaplan-Meier curves per app type: the share of tagged apps with no download increase yet, by days
    since tagging. Apps with no increase are right-censored at their last snapshot."""
    store = Store(spark, data, **options)
    download_levels_df = (
        _get_tagged_snapshots(store)
        .groupBy("package_name", "app_type", "downloads")
        .agg(
            F.expr("max(if(day_offset <= 0, day_offset, NULL)) AS last_before"),
            F.expr("min(if(day_offset > 0, day_offset, NULL)) AS first_after"),
            F.expr("max(day_offset) AS last_seen"),
        )
    )
    outcomes_df = (
        download_levels_df.withColumn(
            "base",
            F.max_by("downloads", "last_before").over(
                Window.partitionBy("package_name")
            ),
        )
        .filter("base IS NOT NULL")
        .groupBy("package_name", "app_type")
        .agg(
            F.expr("min(if(downloads > base, first_after, NULL)) AS rise"),
            F.expr("max(last_seen) AS last_seen"),
        )
        .filter("last_seen > 0")
    )
    type_window = Window.partitionBy("app_type")
    return (
        outcomes_df.groupBy(
            "app_type", F.expr("coalesce(rise, last_seen) AS duration_days")
        )
        .agg(
            F.expr("count(rise) AS risen"), F.expr("count_if(rise IS NULL) AS censored")
        )
        .withColumn(
            "at_risk",
            F.sum(F.expr("risen + censored")).over(
                type_window.orderBy(F.desc("duration_days"))
            ),
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - risen / at_risk")).over(
                type_window.orderBy("duration_days")
            ),
        )
        .select("app_type", "duration_days", "at_risk", "risen", "censored", "survival")
    )


def _get_tagged_snapshots(store: Store) -> DataFrame:
    """Return tagged packages' snapshots that have a download count, with ``day_offset`` from the tag day.
    The result may contain duplicates."""
    tags_df = store.stored_tags.selectExpr(
        "package_name", "app_type", "server_day AS tag_day"
    )
    snapshots_df = store.inputs.download_counts.filter("downloads IS NOT NULL")
    joined_df = join_with_preaggregation(
        snapshots_df, tags_df, ["package_name"], DataFrame.distinct
    )
    return joined_df.withColumn("day_offset", F.expr("server_day - tag_day"))
