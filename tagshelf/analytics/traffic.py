"""Traffic reports for all apps, tagged or not. Each report aggregates tracking before any shuffle join or sort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagshelf.functions.days import day_in_range, to_week_start
from tagshelf.functions.values import ratio, total
from tagshelf.operators.calendar import generate_server_days
from tagshelf.operators.ranking import with_cumulative_counts
from tagshelf.operators.traffic import daily_totals, filter_valid_tracking
from tagshelf.store import InputSource, Store
from tagshelf.tables import FUNNEL_STEPS, TOTAL_COLUMNS

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# At most one in this many apps shares a hash bucket with a heavy hitter.
_BUCKETS_PER_HEAVY_APP = 20


def funnel_rollup(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Roll up the weekly funnel by app type and category, with subtotals and conversion rates.

    ``rollup_level`` is the number of dimensions rolled up, from the right: 0 is the finest grain and 3 the
    grand total. Traffic from unknown apps is grouped under a null type and category.
    """
    store = Store(spark, data, **options)
    dimensions = ("week_start", "app_type", "play_category")
    weekly_totals = (
        store.inputs.tracking.filter("day IS NOT NULL")
        .groupBy(
            F.col("app").alias("package_name"), to_week_start("day").alias("week_start")
        )
        .agg(*map(total, FUNNEL_STEPS, TOTAL_COLUMNS))
        .join(store.packages, "package_name", "left")
        .groupBy(*dimensions)
        .agg(*map(total, TOTAL_COLUMNS))
    )
    return (
        weekly_totals.rollup(*dimensions)
        .agg(
            F.expr("bit_count(grouping_id()) AS rollup_level"),
            *map(total, TOTAL_COLUMNS),
        )
        .select("rollup_level", *dimensions, *TOTAL_COLUMNS)
        .withColumns(
            {
                "detail_rate": ratio("details", "impressions"),
                "install_rate": ratio("installs", "impressions"),
            }
        )
    )


def traffic_spikes(
    spark: SparkSession,
    data: InputSource,
    factor: int = 5,
    lookback_days: int = 14,
    min_days: int = 7,
    **options,
) -> DataFrame:
    """Detect days on which an app's impressions exceed ``factor`` times its trailing daily mean.

    Spikes can distort an app's seven-day metrics. The mean covers the days with traffic in the preceding
    ``lookback_days``, and at least ``min_days`` such days are required.
    """
    traffic = filter_valid_tracking(
        Store(spark, data, **options).inputs.tracking
    ).filter("impression IS NOT NULL")
    lookback_window = (
        Window.partitionBy("package_name")
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily_totals(traffic)
        .withColumns(
            {
                "days": F.count("*").over(lookback_window),
                "baseline": F.sum("impression").over(lookback_window),
            }
        )
        .filter(
            f"days >= {min_days} AND baseline > 0 AND impression * days > {factor} * baseline"
        )
        .selectExpr(
            "package_name AS app",
            "day AS tracking_day",
            "impression AS impressions",
            "int(days) AS baseline_days",
            "baseline / days AS baseline_mean",
            "impression / (baseline / days) AS spike_ratio",
        )
    )


def traffic_concentration(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Measure how concentrated each week's impressions are across apps.

    Returns the Gini coefficient and the impression shares of the top 1% of apps and of apps tagged before the
    week began. Apps with equal totals are grouped into a histogram, so only a week's distinct totals are
    sorted: fewer than ``sqrt(2 * impressions)`` rows.
    """
    store = Store(spark, data, **options)
    histogram = (
        _aggregate_weekly_impressions(store.inputs.tracking)
        .filter("impressions > 0")
        .join(store.tags.select("package_name", "date"), "package_name", "left")
        .groupBy("week_start", F.col("impressions").alias("each"))
        .agg(
            F.expr("count(*) AS count"), F.expr("count_if(date < week_start) AS tagged")
        )
    )
    non_top_count_sql = "group_size - ceil(group_size / 100)"
    return (
        with_cumulative_counts(histogram, ["week_start"], "each")
        .groupBy("week_start")
        .agg(
            total("count", "app_count"),
            total("each * count", "impressions"),
            total(
                f"each * least(count, greatest(0, below + count - ({non_top_count_sql})))",
                "to_top",
            ),
            total(
                "CAST(each * count AS decimal(19, 0)) * (2 * below + count - group_size)",
                "inequality",
            ),
            total("each * tagged", "to_tagged"),
        )
        .selectExpr(
            "week_start",
            "app_count",
            "impressions",
            "to_top / impressions AS top_share",
            "double(inequality) / (double(app_count) * impressions) AS gini",
            "to_tagged / impressions AS tagged_share",
        )
    )


def approx_active_apps(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Estimate the number of distinct apps installed in the 1-, 7- and 28-day windows ending on each day.

    Tracking is scanned once to build a HyperLogLog sketch per day, and each window is a union of those sketches.
    """
    store = Store(spark, data, **options)
    days = store.rules.reporting_days
    window_sizes = (1, 7, 28)
    lookback_days = max(window_sizes) - 1
    estimates = (
        filter_valid_tracking(store.inputs.tracking)
        .filter(day_in_range("day", range(days.start - lookback_days, days.stop)))
        .filter("install > 0")
        .groupBy("day")
        .agg(
            F.expr(f"hll_sketch_agg(xxhash64(package_name), {_SKETCH_BITS}) AS sketch")
        )
        .withColumn(
            "server_day", F.expr(f"explode(sequence(day, day + {lookback_days}))")
        )
        .groupBy("server_day")
        .agg(
            *(
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE server_day - day < {n})) AS apps_{n}d"
                )
                for n in window_sizes
            )
        )
    )
    return (
        generate_server_days(spark, days)
        .join(estimates, "server_day", "left")
        .fillna(0)
    )


def approx_funnel_quantiles(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of daily impressions per app in each category."""
    store = Store(spark, data, **options)
    return (
        daily_totals(
            filter_valid_tracking(store.inputs.tracking).filter(
                "impression IS NOT NULL"
            )
        )
        .join(store.packages, "package_name")
        .groupBy("play_category")
        .agg(
            F.expr("count(*) AS app_days"),
            F.percentile_approx(
                "impression", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .selectExpr(
            "play_category",
            "app_days",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def approx_heavy_apps(
    spark: SparkSession, data: InputSource, one_in: int = 100, **options
) -> DataFrame:
    """Find heavy hitters: apps with at least ``1 / one_in`` of a week's impressions, excluding reversals.

    The first pass sums each week by hash bucket, as in a Count-Min sketch. A heavy hitter can only be in a heavy
    bucket, so the second pass shuffles only the apps in those few buckets. The results are exact.
    """
    bucketed_df = filter_valid_tracking(
        Store(spark, data, **options).inputs.tracking.filter("impression > 0")
    ).select(
        to_week_start("day").alias("week_start"),
        F.expr(
            f"pmod(hash(package_name), {one_in * _BUCKETS_PER_HEAVY_APP}) AS bucket"
        ),
        F.col("package_name").alias("app"),
        "impression",
    )
    is_heavy = f"impressions * {one_in} >= week_impressions"
    buckets = bucketed_df.groupBy("week_start", "bucket").agg(
        total("impression", "impressions")
    )
    buckets = buckets.withColumn(
        "week_impressions", F.sum("impressions").over(Window.partitionBy("week_start"))
    )
    # Safe to broadcast: at most ``one_in`` rows per calendar week, regardless of traffic volume.
    heavy_buckets = F.broadcast(buckets.filter(is_heavy).drop("impressions"))
    return (
        bucketed_df.join(heavy_buckets, ["week_start", "bucket"])
        .groupBy("week_start", "app")
        .agg(
            total("impression", "impressions"),
            F.max("week_impressions").alias("week_impressions"),
        )
        .filter(is_heavy)
    )


def _aggregate_weekly_impressions(tracking: DataFrame) -> DataFrame:
    return (
        filter_valid_tracking(tracking)
        .groupBy(to_week_start("day").alias("week_start"), "package_name")
        .agg(total("impression", "impressions"))
    )
