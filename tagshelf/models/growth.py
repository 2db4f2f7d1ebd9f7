"""Forecasts of download growth per app and traffic per category."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagshelf.functions.days import to_server_day, day_in_range
from tagshelf.functions.values import ratio, total
from tagshelf.models.regression import fit, logged
from tagshelf.operators.enrichment import get_first_releases
from tagshelf.operators.traffic import join_package_traffic, filter_valid_tracking
from tagshelf.sources.inputs import Inputs
from tagshelf.sources.scratch import materialize
from tagshelf.store import InputSource, Store

_HISTORY_DAYS = 28

_GROWTH_FEATURES = (
    logged("base_downloads"),
    # Download tiers are unevenly spaced: the next tier is 2x from a count like 500, but 5x from one like 1,000.
    "startswith(string(base_downloads), '5')",
    "peak_downloads > base_downloads",
    "earlier_downloads IS NULL",
    "base_downloads > earlier_downloads",
    "base_downloads > lately_downloads",
    "days_unseen > 10",
    "age >= 0",
    "age BETWEEN 0 AND 60",
    logged("age"),
    "impressions > 0",
    logged("impressions"),
    logged("impressions_lately"),
    logged("installs"),
    logged("uninstalls"),
)

# Weights of the last four weeks in a category's weekly level, most recent first.
_WEEK_WEIGHTS = (0.5, 0.25, 0.15, 0.1)


def predict_tier_jump(
    spark: SparkSession,
    data: InputSource,
    score_days_ago: int = 31,
    horizon_days: int = 28,
    **options,
) -> DataFrame:
    """Predict the probability that an app's download count rises within ``horizon_days``, to detect growth early.

    Apps are scored as of ``score_days_ago`` by a logistic regression trained one horizon earlier, so no data after
    the scoring day leaks into a score. ``rose`` is the outcome observed since then. Set ``score_days_ago`` to 0
    for a live forecast.
    """
    store = Store(spark, data, **options)
    score_day = store.rules.current_day - score_days_ago
    train_day = score_day - horizon_days
    apps_df = materialize(
        _build_growth_history(store.inputs, train_day, score_day, horizon_days)
    )
    score = fit(
        apps_df.filter(f"as_of = {train_day}"), "rose", _GROWTH_FEATURES, "binomial"
    )
    scoring_df = apps_df.filter(f"as_of = {score_day}")
    return scoring_df.select(
        "package_name", "base_downloads", "rose", score.alias("rise_score")
    )


def forecast_category_impressions(
    spark: SparkSession,
    data: InputSource,
    start_days_ago: int = 16,
    max_growth: float = math.inf,
    **options,
) -> DataFrame:
    """Forecast each category's daily impressions for the week starting ``start_days_ago``, using only earlier
    data, and return the forecast alongside the actuals.

    A category's recent weekly level is extrapolated at the store-wide growth rate. It is then distributed across
    weekdays using the average of the category's day-of-week seasonality and the less noisy store-wide seasonality.

    ``max_growth`` caps the factor by which the level can rise or fall per week. It is uncapped by default.
    """
    store = Store(spark, data, **options)
    start_day = store.rules.current_day - start_days_ago
    week_lags = range(1, len(_WEEK_WEIGHTS) + 1)
    categories_df = materialize(
        store.packages.select("package_name", "play_category").dropna()
    )
    daily_df = (
        join_package_traffic(
            categories_df, store.inputs.tracking.filter(f"day < {start_day + 7}")
        )
        .groupBy("play_category", "day")
        .agg(total("impression"))
    )
    # One row per category and forecast day, with a lag column for the same weekday of each previous week.
    lagged_df = (
        daily_df.withColumn(
            "server_day", F.expr(f"explode(sequence({start_day}, {start_day + 6}))")
        )
        .groupBy("play_category", "server_day")
        .agg(
            F.expr("min(day) AS first_seen"),
            total("if(day = server_day, impression, 0)", "actual_impressions"),
            *(
                total(
                    f"if(day = server_day - {7 * n}, greatest(impression, 0), 0)",
                    f"week_{n}",
                )
                for n in week_lags
            ),
        )
        .filter(f"first_seen < {start_day}")
        .withColumn("on_weekday", F.expr(" + ".join(f"week_{n}" for n in week_lags)))
    )
    lagged_df = materialize(lagged_df)

    recent_total, prior_total = lagged_df.selectExpr(
        "sum(week_1 + week_2)", "sum(week_3 + week_4)"
    ).first()
    growth = (
        min(max((recent_total / prior_total) ** 0.5, 1 / max_growth), max_growth)
        if prior_total
        else 1.0
    )
    category_window = Window.partitionBy("play_category")
    weekday_window = Window.partitionBy("server_day")
    level = sum(
        weight * growth**n * F.sum(f"week_{n}").over(category_window)
        for n, weight in zip(week_lags, _WEEK_WEIGHTS)
    )
    category_share = ratio("on_weekday", F.sum("on_weekday").over(category_window))
    store_share = ratio(
        F.sum("on_weekday").over(weekday_window),
        F.lit((recent_total or 0) + (prior_total or 0)),
    )
    forecast = F.zeroifnull(level * (category_share + store_share) / 2)
    return lagged_df.select(
        "play_category",
        "server_day",
        "actual_impressions",
        forecast.alias("forecast_impressions"),
    )


def _build_growth_history(
    inputs: Inputs, train_day: int, score_day: int, horizon_days: int
) -> DataFrame:
    """Build point-in-time features per package and ``as_of`` day, labelled with whether downloads later ``rose``."""
    as_of_days = F.expr(f"explode(array({train_day}, {score_day}))")
    key_cols = ["package_name", "as_of"]

    def latest_downloads_sql(days_before: int) -> str:
        return f"max_by(downloads, if(server_day <= as_of - {days_before}, server_day, NULL))"

    downloads_df = (
        inputs.download_counts.dropna()
        .withColumn("as_of", as_of_days)
        .filter(f"server_day <= as_of + {horizon_days}")
        .groupBy(*key_cols)
        .agg(
            F.expr(f"{latest_downloads_sql(0)} AS base_downloads"),
            F.expr(f"{latest_downloads_sql(_HISTORY_DAYS // 2)} AS lately_downloads"),
            F.expr(f"{latest_downloads_sql(_HISTORY_DAYS)} AS earlier_downloads"),
            F.expr("max(if(server_day <= as_of, downloads, NULL)) AS peak_downloads"),
            F.expr(
                "min(if(server_day <= as_of, as_of - server_day, NULL)) AS days_unseen"
            ),
            F.expr("max(if(server_day > as_of, downloads, NULL)) AS later_downloads"),
        )
        .filter("base_downloads IS NOT NULL")
        .withColumn("rose", F.expr("(later_downloads > base_downloads) IS TRUE"))
    )
    traffic_df = (
        filter_valid_tracking(inputs.tracking)
        .filter(
            day_in_range("day", range(train_day - _HISTORY_DAYS + 1, score_day + 1))
        )
        .withColumn("as_of", as_of_days)
        .filter(f"as_of - day BETWEEN 0 AND {_HISTORY_DAYS - 1}")
        .groupBy(*key_cols)
        .agg(
            total("impression", "impressions"),
            total(
                f"if(as_of - day < {_HISTORY_DAYS // 2}, impression, 0)",
                "impressions_lately",
            ),
            total("install", "installs"),
            total("samedayuninstall", "uninstalls"),
        )
    )
    return (
        downloads_df.join(traffic_df, key_cols, "left")
        .join(get_first_releases(inputs.publications), "package_name", "left")
        .withColumn("age", F.col("as_of") - to_server_day("first_release"))
    )
