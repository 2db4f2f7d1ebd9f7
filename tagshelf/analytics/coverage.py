"""Reports on catalog tag coverage, rejection reasons and the effect of alternative tagging rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagshelf.functions.days import day_in_range
from tagshelf.functions.values import ratio, total
from tagshelf.operators.catalog import (
    with_cleaned_app_columns,
    make_package_id_transform,
    filter_taggable_apps,
)
from tagshelf.operators.enrichment import mark_members
from tagshelf.operators.links import filter_human_links, is_automatic
from tagshelf.operators.performance import select_cohorts, compute_first_week_totals
from tagshelf.operators.ranking import first_per_group, top_per_group
from tagshelf.operators.tagging import count_daily_tags
from tagshelf.operators.traffic import filter_valid_tracking
from tagshelf.sources.scratch import materialize
from tagshelf.store import InputSource, Store


def tagging_rejections(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return the rejection reason and best-day tag shortfall for untagged apps that editors worked on.

    Counts use only the app's own links. An app is excluded if its package name is already tagged, even if
    another app's links qualified it.
    """
    store = Store(spark, data, **options)
    links_df = filter_human_links(
        store.inputs.links, store.rules, store.rules.reporting_days
    )
    # Count distinct tags per day and overall in a single pass. The overall row has a null server_day.
    tag_counts_df = links_df.groupingSets(
        [["app_id", "server_day"], ["app_id"]], "app_id", "server_day"
    ).agg(F.expr("count(DISTINCT node_id) AS nodes"))
    app_stats_df = tag_counts_df.groupBy("app_id").agg(
        F.expr(
            "min_by(server_day, struct(-nodes, server_day)) FILTER (WHERE server_day IS NOT NULL) AS best_day"
        ),
        F.expr("max(nodes) FILTER (WHERE server_day IS NOT NULL) AS best_day_tags"),
        F.expr("max(nodes) AS total_nodes"),
    )
    rejection_reason = F.expr("""CASE WHEN package_name IS NULL THEN 'no_package'
                WHEN tags_needed IS NULL THEN 'other_type'
                WHEN internal_rating IS NULL OR internal_rating <= 0 THEN 'unrated'
                WHEN best_day_tags < tags_needed THEN 'too_few_tags' END""")
    return (
        app_stats_df.join(
            with_cleaned_app_columns(store.inputs.apps, store.rules), "app_id"
        )
        .withColumn("reason", rejection_reason)
        .filter("reason IS NOT NULL")
        .join(store.tags, "package_name", "left_anti")
        .selectExpr(
            "app_id",
            "package_name",
            "reason",
            "best_day",
            "best_day_tags",
            "total_nodes",
            "if(reason = 'too_few_tags', tags_needed - best_day_tags, NULL) AS tags_short",
        )
    )


def cumulative_qualification(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Return the day each package would qualify if tags accumulated across days, with its actual tag day."""
    store = Store(spark, data, **options)
    with_package_id = make_package_id_transform(store.inputs.apps)
    cumulative_window = Window.partitionBy("package_id").orderBy("cumulative_day")
    qualified_df = (
        filter_human_links(store.inputs.links, store.rules, store.rules.reporting_days)
        .filter("node_id IS NOT NULL")
        .transform(with_package_id)
        .groupBy("package_id", "node_id")
        .agg(F.expr("min(server_day) AS cumulative_day"))
        .groupBy("package_id", "cumulative_day")
        .count()
        .withColumn("nodes_by_then", F.sum("count").over(cumulative_window))
        .join(
            with_package_id(filter_taggable_apps(store.inputs.apps, store.rules)),
            "package_id",
        )
        .filter("nodes_by_then >= tags_needed")
    )
    return (
        first_per_group(qualified_df, ["package_name"], ["cumulative_day", "app_id"])
        .select("package_name", "cumulative_day", "nodes_by_then")
        .join(store.tags.select("package_name", "server_day"), "package_name", "left")
    )


def threshold_sweep(
    spark: SparkSession, data: InputSource, max_threshold: int = 20, **options
) -> DataFrame:
    """Compute tagged package counts and first-week traffic for each threshold from 1 to ``max_threshold``.

    A day is a package's tag day for every threshold above the previous running maximum, up to that day's tag
    count. Only days that set a new maximum are measured, once each, so one tracking scan covers all thresholds.
    """
    store = Store(spark, data, **options)
    rules = store.rules
    with_package_id = make_package_id_transform(store.inputs.apps)
    preceding_window = (
        Window.partitionBy("package_name")
        .orderBy("server_day", "app_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_max_days_df = materialize(
        count_daily_tags(
            with_package_id(
                filter_human_links(store.inputs.links, rules, rules.reporting_days)
            )
        )
        .join(
            with_package_id(filter_taggable_apps(store.inputs.apps, rules)),
            "package_id",
        )
        .select(
            "package_name",
            "app_type",
            "server_day",
            (F.zeroifnull(F.max("number_of_tags").over(preceding_window)) + 1).alias(
                "lowest"
            ),
            F.expr(f"least(number_of_tags, {max_threshold}) AS highest"),
        )
        .filter("lowest <= highest")
    )
    measurable_df = (
        select_cohorts(new_max_days_df, rules.measurable_days)
        .select("package_name", "server_day")
        .distinct()
    )
    traffic_df = compute_first_week_totals(measurable_df, store.inputs.tracking)
    threshold_ranges_df = (
        new_max_days_df.join(traffic_df, ["package_name", "server_day"], "left")
        .groupBy("app_type", "lowest", "highest")
        .agg(
            F.expr("count(*) AS packages"),
            F.count_if(day_in_range("server_day", rules.measurable_days)).alias(
                "measured_packages"
            ),
            total("impression_7d"),
            total("install_7d"),
        )
    )
    full_range_df = spark.range(1).selectExpr(
        "explode(array('APPLICATION', 'GAME')) AS app_type",
        "1L AS lowest",
        f"{max_threshold}L AS highest",
    )
    return (
        threshold_ranges_df.unionByName(full_range_df, allowMissingColumns=True)
        .withColumn("threshold", F.expr("explode(sequence(int(lowest), int(highest)))"))
        .groupBy("app_type", "threshold")
        .agg(
            *map(
                total, ("packages", "measured_packages", "impression_7d", "install_7d")
            )
        )
    )


def catalog_coverage(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Compute tag coverage of the listed catalog as a cube over app type, category and download count.

    ``rolled_up`` is the grouping ID: a bitmask of the aggregated dimensions (4, 2 and 1, respectively).
    ``automatic_only`` counts packages whose links all come from automatic taggers.
    """
    store = Store(spark, data, **options)
    dimensions = ("app_type", "play_category", "min_downloads")
    automatic_flags_df = store.inputs.links.groupBy(
        F.col("target_id").alias("app_id")
    ).agg(F.bool_and(is_automatic(store.rules)).alias("only_automatic"))
    base_counts_df = (
        store.packages.filter("listed")
        .transform(mark_members, store.tags, "is_tagged")
        .join(automatic_flags_df, "app_id", "left")
        .groupBy(*dimensions)
        .agg(
            F.expr("count(*) AS packages"),
            F.expr("count_if(is_tagged) AS tagged"),
            F.expr("count_if(only_automatic) AS automatic_only"),
        )
    )
    count_cols = ("packages", "tagged", "automatic_only")
    return (
        base_counts_df.cube(*dimensions)
        .agg(F.expr("int(grouping_id()) AS rolled_up"), *map(total, count_cols))
        .select(
            "rolled_up",
            *dimensions,
            *count_cols,
            ratio("tagged", "packages").alias("coverage"),
        )
    )


def untagged_top_apps(
    spark: SparkSession,
    data: InputSource,
    per_category: int = 20,
    recent_days: int = 28,
    **options,
) -> DataFrame:
    """Return a worklist of the top listed, untagged packages per category, ranked by recent installs."""
    store = Store(spark, data, **options)
    today = store.rules.current_day
    recent_installs_df = (
        filter_valid_tracking(store.inputs.tracking)
        .filter(day_in_range("day", range(today - recent_days, today)))
        .groupBy("package_name")
        .agg(total("install", "installs"), total("impression", "impressions"))
        .filter("installs > 0")
    )
    sort_order = [F.desc("installs"), F.desc("impressions"), "package_name"]
    return (
        recent_installs_df.join(store.untagged_packages, "package_name")
        .transform(mark_members, store.inputs.queue, "queued")
        .transform(top_per_group, ["play_category"], sort_order, per_category)
        .select(
            "package_name",
            "play_category",
            "rank_no",
            "installs",
            "impressions",
            "queued",
        )
    )
