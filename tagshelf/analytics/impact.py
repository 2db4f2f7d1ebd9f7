"""Reports on the traffic impact of tagging by package, cohort and segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagshelf.config import FUNNEL_DAYS
from tagshelf.functions.days import day_in_range, to_week_start
from tagshelf.functions.values import ratio, total
from tagshelf.operators.bootstrap import bootstrap_mean_intervals
from tagshelf.operators.enrichment import with_publication_date
from tagshelf.operators.performance import select_cohorts
from tagshelf.operators.ranking import top_per_group
from tagshelf.operators.segments import (
    explode_segments,
    segment_condition,
    compute_segment_metrics,
)
from tagshelf.operators.traffic import join_traffic_in_window, join_package_traffic
from tagshelf.sources.scratch import materialize
from tagshelf.store import InputSource, Store


def tagging_lift(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Compare each measurable package's impressions and installs in the weeks before and after tagging.

    The tag day is excluded from both weeks.
    """
    store = Store(spark, data, **options)
    tags_df = select_cohorts(store.stored_tags, store.rules.measurable_days).select(
        "package_name", "server_day"
    )
    metric_exprs = {
        f"{metric}_{period}": f"if({condition}, {metric}, NULL)"
        for metric in ("impression", "install")
        for period, condition in (
            ("before", "day_offset < 0"),
            ("after", "day_offset > 0"),
        )
    }
    period_totals_df = (
        join_traffic_in_window(
            tags_df, store.inputs.tracking, -FUNNEL_DAYS, FUNNEL_DAYS
        )
        .groupBy("package_name")
        .agg(*(total(expression, name) for name, expression in metric_exprs.items()))
    )
    return (
        tags_df.join(period_totals_df, "package_name", "left")
        .fillna(0, list(metric_exprs))
        .withColumns(
            {
                f"{metric}_lift": ratio(f"{metric}_after", f"{metric}_before")
                for metric in ("impression", "install")
            }
        )
    )


def tagging_lift_vs_control(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Estimate incremental installs per tagged package by tag day and category, using difference-in-differences.

    The change between the weeks before and after tagging is compared with that of the category's listed, untagged
    packages over the same days, which controls for weekends and store-wide trends. Controls are pre-aggregated
    by category and day to avoid joining each control package to every tag day.
    """
    store = Store(spark, data, **options)
    days = store.rules.measurable_days
    tags_df = store.stored_tags.select("package_name", "play_category", "server_day")
    controls_df = store.untagged_packages.select("package_name", "play_category")
    # A null server_day identifies the control packages.
    packages_df = materialize(
        select_cohorts(tags_df, days).unionByName(controls_df, allowMissingColumns=True)
    )

    tracking_df = store.inputs.tracking.filter(
        day_in_range("day", range(days.start - FUNNEL_DAYS, days.stop + FUNNEL_DAYS))
    )
    changes_df = (
        join_package_traffic(packages_df, tracking_df)
        .groupBy("play_category", "server_day", "day")
        .agg(total("install"))
        .withColumn(
            "pivot_day",
            F.expr(f"explode(sequence(day - {FUNNEL_DAYS}, day + {FUNNEL_DAYS}))"),
        )
        .filter("server_day IS NULL OR server_day = pivot_day")
        .selectExpr(
            "play_category",
            "pivot_day AS server_day",
            "server_day IS NULL AS is_control",
            "bigint(sign(day - pivot_day)) * install AS change",
        )
    )
    package_counts_df = packages_df.groupBy("play_category", "server_day").count()
    category_window = Window.partitionBy("play_category")
    return (
        changes_df.unionByName(package_counts_df, allowMissingColumns=True)
        .groupBy("server_day", "play_category")
        .agg(
            total("count", "treated"),
            total("if(is_control, 0, change)", "treated_sum"),
            total("if(is_control, change, 0)", "control_sum"),
        )
        .withColumn(
            "controls",
            F.sum(F.expr("if(server_day IS NULL, treated, 0)")).over(category_window),
        )
        .filter("server_day IS NOT NULL AND treated > 0")
        .withColumns(
            {
                "treated_change": ratio("treated_sum", "treated"),
                "control_change": ratio("control_sum", "controls"),
            }
        )
        .withColumn("effect", F.expr("treated_change - control_change"))
        .drop("treated_sum", "control_sum")
    )


def cohort_curves(
    spark: SparkSession,
    data: InputSource,
    first_offset: int = -7,
    last_offset: int = 28,
    **options,
) -> DataFrame:
    """Aggregate traffic by weekly tagging cohort and day offset from the tag day.

    A package is counted at an offset only once that day is complete, so recent cohorts are not understated.
    """
    store = Store(spark, data, **options)
    last_day = store.rules.last_day
    tags_df = store.stored_tags.select(
        "package_name", "server_day", to_week_start("server_day").alias("cohort_week")
    )
    group_cols = ["cohort_week", "day_offset"]

    cohort_sizes_df = (
        tags_df.groupBy("cohort_week", "server_day")
        .count()
        .withColumn(
            "day_offset", F.expr(f"explode(sequence({first_offset}, {last_offset}))")
        )
        .filter(f"server_day + day_offset <= {last_day}")
        .groupBy(*group_cols)
        .agg(total("count", "packages"))
    )
    traffic_df = (
        join_traffic_in_window(
            tags_df,
            store.inputs.tracking.filter(f"day <= {last_day}"),
            first_offset,
            last_offset,
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count(DISTINCT package_name) AS active_packages"),
            total("impression", "impressions"),
            total("install", "installs"),
        )
    )
    curves_df = cohort_sizes_df.join(traffic_df, group_cols, "left").fillna(0)
    return curves_df.withColumn("installs_per_package", ratio("installs", "packages"))


def hidden_gems(
    spark: SparkSession,
    data: InputSource,
    per_category: int = 10,
    min_impressions: int = 100,
    **options,
) -> DataFrame:
    """Return the top listed apps per category in the Hidden segment, ranked by net installs per impression."""
    store = Store(spark, data, **options)
    sort_order = [F.desc("kept_rate"), F.desc("impression_7d"), "package_name"]
    return (
        with_publication_date(store.measured_tags, store.inputs.publications)
        .filter(
            f"{segment_condition('Hidden', store.rules)} AND impression_7d >= {min_impressions}"
        )
        .join(store.packages.filter("listed"), "package_name", "left_semi")
        .withColumn("kept_installs", F.expr("install_7d - uninstall_7d"))
        .withColumn("kept_rate", ratio("kept_installs", "impression_7d"))
        .transform(top_per_group, ["play_category"], sort_order, per_category)
        .select(
            "package_name",
            "play_category",
            "rank_no",
            "min_downloads",
            "impression_7d",
            "kept_installs",
            "kept_rate",
        )
    )


def segment_weekly_trend(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Compare each segment's weekly install rate with that of all tagged apps and with its own previous week."""
    store = Store(spark, data, **options)
    total_rate = F.max(F.expr("if(tag_segment = 'Total', install_rate, NULL)")).over(
        Window.partitionBy("week_start")
    )
    previous_rate = F.lag("install_rate").over(
        Window.partitionBy("tag_segment").orderBy("week_start")
    )
    return (
        compute_segment_metrics(store.enriched_tags, store.rules)
        .filter(day_in_range("server_day", store.rules.measurable_days))
        .groupBy(to_week_start("server_day").alias("week_start"), "tag_segment")
        .agg(*map(total, ("tag_count", "impression_7d", "install_7d")))
        .withColumn("install_rate", ratio("install_7d", "impression_7d"))
        .withColumn("rate_vs_total", ratio("install_rate", total_rate))
        .withColumn("rate_vs_previous", ratio("install_rate", previous_rate))
    )


def segment_rate_intervals(
    spark: SparkSession, data: InputSource, level: float = 0.95, **options
) -> DataFrame:
    """Compute each segment's mean per-package install rate with a bootstrap confidence interval."""
    store = Store(spark, data, **options)
    rates_df = store.enriched_tags.filter("impression_7d > 0").withColumn(
        "rate", ratio("install_7d", "impression_7d")
    )
    intervals_df = bootstrap_mean_intervals(
        explode_segments(rates_df, store.rules),
        "tag_segment",
        "package_name",
        "rate",
        level,
    )
    return intervals_df.toDF(
        "tag_segment", "packages", "mean_rate", "rate_low", "rate_high"
    )
