"""Reports on editor productivity, tagging agreement and rating bias."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagshelf.functions.days import to_week_start
from tagshelf.functions.values import ratio, total
from tagshelf.operators.catalog import (
    get_delisted_packages,
    make_package_id_transform,
    filter_taggable_apps,
)
from tagshelf.operators.enrichment import mark_members
from tagshelf.operators.joins import fits_broadcast, join_lookup, prepare_lookup_join
from tagshelf.operators.links import filter_human_links
from tagshelf.operators.pairs import self_join_by_key
from tagshelf.operators.performance import select_cohorts
from tagshelf.operators.ranking import rank_in_bands
from tagshelf.operators.tagging import count_daily_tags, find_completion_days
from tagshelf.session import run_concurrently
from tagshelf.sources.scratch import materialize
from tagshelf.store import InputSource, Store


def editor_scorecard(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return one row per editor with productivity, rating and post-tagging app performance metrics.

    ``rating_gap`` is the mean of the editor's rating minus the store's user rating.
    """
    store = Store(spark, data, **options)
    delisted_df = get_delisted_packages(store.inputs.apps, store.rules)
    return (
        mark_members(store.measured_tags, delisted_df, "is_delisted")
        .groupBy("tagged_by")
        .agg(
            F.expr("count(*) AS packages"),
            # collect_set and median buffer only distinct values, and days and ratings have low cardinality.
            F.expr("bigint(size(collect_set(server_day))) AS active_days"),
            F.expr("count_if(is_delisted) AS delisted"),
            F.expr("median(internal_rating) AS median_rating"),
            F.expr(
                "try_divide(double(sum(internal_rating - play_rating)), count(play_rating)) AS rating_gap"
            ),
            *map(total, ("impression_7d", "install_7d", "uninstall_7d")),
        )
        .withColumns(
            {
                "install_rate": ratio("install_7d", "impression_7d"),
                "uninstall_rate": ratio("uninstall_7d", "install_7d"),
            }
        )
    )


def editor_weekly_leaderboard(
    spark: SparkSession, data: InputSource, places: int = 10, **options
) -> DataFrame:
    """Return each week's top editors, with their share of that week's packages and their previous week's rank."""
    weekly_counts_df = materialize(
        Store(spark, data, **options)
        .tags.groupBy(to_week_start("server_day").alias("week_start"), "tagged_by")
        .agg(F.expr("count(*) AS packages"), total("number_of_tags", "nodes"))
    )
    previous_week_window = (
        Window.partitionBy("tagged_by")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        rank_in_bands(
            weekly_counts_df,
            ["week_start"],
            F.expr("struct(-packages, -nodes)"),
            ["tagged_by"],
        )
        .withColumn("rank_no", F.col("rank_no").cast("int"))
        .withColumn("previous_rank", F.max("rank_no").over(previous_week_window))
        .filter(f"rank_no <= {places}")
        .join(
            weekly_counts_df.groupBy("week_start").agg(
                total("packages", "week_packages")
            ),
            "week_start",
        )
        .withColumn("week_share", F.expr("packages / week_packages"))
        .select(
            "week_start",
            "tagged_by",
            "rank_no",
            "packages",
            "nodes",
            "previous_rank",
            "week_share",
        )
    )


def editor_rolling_output(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Compute each editor's package count for every day since their first active day, with rolling 7-day and
    28-day totals and their streak of consecutive active days."""
    store = Store(spark, data, **options)
    editor_window = Window.partitionBy("tagged_by").orderBy("server_day")
    daily_counts_df = (
        select_cohorts(store.tags, store.rules.reporting_days)
        .groupBy("tagged_by", "server_day")
        .count()
        .withColumn(
            "next_day",
            F.lead("server_day", 1, store.rules.current_day).over(editor_window),
        )
        .selectExpr(
            "tagged_by",
            "count",
            "posexplode(sequence(server_day, next_day - 1)) AS (idle, server_day)",
        )
        .selectExpr("tagged_by", "server_day", "if(idle = 0, count, 0) AS packages")
    )
    last_inactive_day = F.coalesce(
        F.max(F.expr("if(packages = 0, server_day, NULL)")).over(editor_window),
        F.min("server_day").over(editor_window) - 1,
    )
    return daily_counts_df.withColumns(
        {
            "packages_7d": F.sum("packages").over(editor_window.rowsBetween(-6, 0)),
            "packages_28d": F.sum("packages").over(editor_window.rowsBetween(-27, 0)),
            "streak_days": F.col("server_day") - last_inactive_day,
        }
    )


def editor_credit_split(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Attribute fractional credit for each tagged package to all editors who worked on it on its tag day.

    Each package is worth 1, split equally across its tags and then across the editors who linked each tag.
    ``packages_named`` counts how many of those packages the editor gets under single-editor attribution.
    """
    store = Store(spark, data, **options)
    with_package_id = make_package_id_transform(store.inputs.apps)
    links_df = with_package_id(
        filter_human_links(store.inputs.links, store.rules, store.rules.reporting_days)
    )
    contributions_df = materialize(
        links_df.select("package_id", "server_day", "node_id", "editor").distinct()
    )
    taggable_df = with_package_id(filter_taggable_apps(store.inputs.apps, store.rules))
    completed_df = find_completion_days(
        taggable_df, count_daily_tags(contributions_df), store.rules
    )

    package_day_keys = ["package_id", "server_day"]
    shares_df = (
        contributions_df.filter("node_id IS NOT NULL")
        .withColumn(
            "share",
            1 / F.count("*").over(Window.partitionBy(*package_day_keys, "node_id")),
        )
        .groupBy(*package_day_keys, "editor")
        .agg(total("share"))
        .withColumn("editors", F.count("*").over(Window.partitionBy(*package_day_keys)))
    )
    return (
        shares_df.join(completed_df, package_day_keys)
        .groupBy("editor")
        .agg(
            total("share / number_of_tags", "credit"),
            F.expr("count(*) AS packages_touched"),
            F.expr("count_if(editors = 1) AS packages_alone"),
            F.expr("count_if(editor = tagged_by) AS packages_named"),
        )
    )


def editor_agreement(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Compute the mean Jaccard similarity of each editor pair's tags on the apps both worked on.

    A self-join on app finds the common apps, and a self-join on app and tag counts the shared tags. This avoids
    collecting tags into arrays and limits skew by partitioning heavily linked apps by tag.
    """
    store = Store(spark, data, **options)
    editor_tags_df = materialize(
        filter_human_links(store.inputs.links, store.rules)
        .select("app_id", "node_id", "editor")
        .dropna()
        .distinct()
    )
    tag_counts_df = editor_tags_df.groupBy("app_id", "editor").agg(
        F.expr("count(*) AS nodes")
    )
    same_app_df, same_tag_df = run_concurrently(
        spark,
        lambda: self_join_by_key(tag_counts_df, ["app_id"], "editor"),
        lambda: self_join_by_key(editor_tags_df, ["app_id", "node_id"], "editor"),
    )
    join_keys = ["app_id", "editor_a", "editor_b"]
    return (
        same_app_df.join(
            same_tag_df.groupBy(*join_keys).agg(F.expr("count(*) AS shared")),
            join_keys,
            "left",
        )
        .fillna({"shared": 0})
        .groupBy("editor_a", "editor_b")
        .agg(
            F.expr("count(*) AS common_apps"),
            total("shared", "shared_nodes"),
            F.expr("avg(shared / (nodes_a + nodes_b - shared)) AS mean_jaccard"),
        )
    )


def editor_rating_bias(
    spark: SparkSession,
    data: InputSource,
    iterations: int = 10,
    shrinkage: float = 5,
    **options,
) -> DataFrame:
    """Estimate editor and category effects on ratings, and adjust each rating for editor bias.

    The effects are fitted by alternating least squares. ``shrinkage`` is a pseudo-count of average packages added
    to each editor and category, which shrinks small-sample effects towards 0. The fit needs only one aggregate
    per (editor, category) pair, so the iterations do not rescan the packages.
    """
    tags_df = Store(spark, data, **options).stored_tags.selectExpr(
        "package_name",
        "tagged_by",
        "struct(play_category) AS category",
        "internal_rating",
    )
    mean_rating = (
        tags_df.selectExpr(
            "try_divide(double(sum(internal_rating)), count(*))"
        ).first()[0]
        or 0.0
    )
    residual = F.expr(
        f"double(sum(internal_rating)) - count(*) * {mean_rating}D AS residual"
    )
    residuals_df = materialize(
        tags_df.groupBy("tagged_by", "category").agg(
            F.expr("count(*) AS packages"), residual
        )
    )
    editors_df = residuals_df.selectExpr("tagged_by", "0D AS editor_effect").distinct()
    categories_df = residuals_df.selectExpr(
        "category", "0D AS category_effect"
    ).distinct()
    join_editors = prepare_lookup_join(
        residuals_df, ["tagged_by"], fits_broadcast(editors_df)
    )
    join_categories = prepare_lookup_join(
        residuals_df, ["category"], fits_broadcast(categories_df)
    )

    def fit_effect(effect_col: str, other_effect_col: str) -> Column:
        return F.expr(
            f"sum(residual - packages * {other_effect_col}) / (sum(packages) + {shrinkage}D) AS {effect_col}"
        )

    for _ in range(iterations):
        editors_df = (
            join_categories(categories_df)
            .groupBy("tagged_by")
            .agg(fit_effect("editor_effect", "category_effect"))
        )
        categories_df = (
            join_editors(editors_df)
            .groupBy("category")
            .agg(fit_effect("category_effect", "editor_effect"))
        )
        categories_df = materialize(categories_df)

    effects_df = join_editors(editors_df).join(
        join_categories(categories_df), ["tagged_by", "category"]
    )
    effects_df = materialize(
        effects_df.select("tagged_by", "category", "editor_effect", "category_effect")
    )
    return join_lookup(tags_df, effects_df, ["tagged_by", "category"]).selectExpr(
        "package_name",
        "tagged_by",
        "editor_effect",
        "category_effect",
        "internal_rating - editor_effect AS adjusted_rating",
    )
