"""Models that predict installs for tagged apps and estimate the uplift from tagging."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.config import FUNNEL_DAYS
from tagshelf.functions.days import to_server_day
from tagshelf.functions.values import total
from tagshelf.models.regression import (
    build_catalog_features,
    fit,
    logged,
    predict_by_category,
)
from tagshelf.operators.enrichment import get_first_releases, mark_members
from tagshelf.operators.joins import join_with_preaggregation
from tagshelf.operators.performance import select_cohorts
from tagshelf.operators.traffic import join_traffic_in_window
from tagshelf.session import run_concurrently
from tagshelf.sources.scratch import materialize
from tagshelf.store import InputSource, Store

_ANCHOR_KEY = ["package_name", "server_day"]
_LOOKBACK_DAYS = (7, 28)

# Expressions to sum over the lookback windows before a package's server_day, keyed by output column name.
_RECENT_TRAFFIC_EXPRS = {
    f"{step}_last_{days}": f"if(day_offset BETWEEN -{days} AND -1, {step}, NULL)"
    for step in ("impression", "market", "install")
    for days in _LOOKBACK_DAYS
}
_TRAFFIC_FEATURES = [
    *(f"{column} > 0" for column in _RECENT_TRAFFIC_EXPRS),
    *map(logged, _RECENT_TRAFFIC_EXPRS),
]


def predict_installs(
    spark: SparkSession, data: InputSource, holdout_days: int = 30, **options
) -> DataFrame:
    """Predict a newly tagged app's first-week installs as of its tag day, before they can be measured.

    Fits a linear regression of ln(1 + installs) on catalog features and traffic before the tag day. It trains on
    packages tagged at least ``holdout_days`` ago and scores those tagged later. ``actual_installs`` is the ground
    truth for packages whose measurement window has closed.
    """
    store = Store(spark, data, **options)
    rules = store.rules
    is_training = F.col("server_day") <= rules.current_day - holdout_days
    apps_df = materialize(
        _with_traffic_features(store.stored_tags, store.inputs.tracking)
    )

    features = [*build_catalog_features(), logged("number_of_tags"), *_TRAFFIC_FEATURES]
    training_df = select_cohorts(apps_df, rules.measurable_days).filter(is_training)
    holdout_df = apps_df.filter(~is_training)
    return predict_by_category(
        holdout_df,
        training_df,
        logged("installs"),
        features,
        "gaussian",
        "trim(play_category)",
    ).select(
        *_ANCHOR_KEY,
        F.expr(
            f"if(server_day <= {rules.last_measurable_day}, installs, NULL) AS actual_installs"
        ),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_installs"),
    )


def tagging_uplift_scores(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Predict the coming week's installs for each listed, untagged app, with and without tagging it today.
    The difference, ``extra_installs``, ranks the queue by expected uplift.

    Fits two Poisson models (a T-learner). The treatment model trains on the week after each tagged app's tag day, and
    the control model on the week after a random day for each untagged app. Both use only data known on that day, plus
    the catalog. Editors do not choose apps at random, so the estimate also includes selection bias.
    """
    store = Store(spark, data, **options)
    rules = store.rules
    days = store.rules.measurable_days
    catalog_cols = (
        "package_name",
        "app_type",
        "play_category",
        "play_rating",
        "size",
        "price",
    )
    treated_df = select_cohorts(store.stored_tags, days).selectExpr(
        *catalog_cols, "'treated' AS role", "server_day"
    )
    random_day_sql = (
        f"int({days.stop - 1} - pmod(xxhash64(package_name), {max(len(days), 1)}))"
    )
    untreated_df = store.untagged_packages.selectExpr(
        *catalog_cols,
        f"stack(2, 'control', {random_day_sql}, 'scored', {rules.current_day}) AS (role, server_day)",
    )
    anchors_df = materialize(treated_df.unionByName(untreated_df))
    apps_df = materialize(
        _with_traffic_features(anchors_df, store.inputs.tracking)
        .join(
            _get_downloads_as_of(anchors_df, store.inputs.download_counts),
            _ANCHOR_KEY,
            "left",
        )
        .join(get_first_releases(store.inputs.publications), "package_name", "left")
        .withColumn("age", F.col("server_day") - to_server_day("first_release"))
    )

    # Exclude current downloads and the editor rating: tagging changes both, so they are post-treatment variables.
    features = [
        *build_catalog_features(editor_rating=False, downloads=False),
        "downloads_then > 0",
        logged("downloads_then"),
        f"age BETWEEN 0 AND {rules.new_app_days}",
        *_TRAFFIC_FEATURES,
    ]
    control_prediction, treated_prediction = run_concurrently(
        spark,
        *(
            partial(
                fit,
                apps_df.filter(F.col("role") == role),
                "greatest(installs, 0)",
                features,
                "poisson",
            )
            for role in ("control", "treated")
        ),
    )
    return mark_members(
        apps_df.filter("role = 'scored'"), store.inputs.queue, "queued"
    ).select(
        "package_name",
        "play_category",
        "queued",
        control_prediction.alias("installs_if_untagged"),
        treated_prediction.alias("installs_if_tagged"),
        (treated_prediction - control_prediction).alias("extra_installs"),
    )


def _with_traffic_features(anchors_df: DataFrame, tracking: DataFrame) -> DataFrame:
    """Add recent traffic features and the following week's ``installs`` to ``anchors_df`` in a single scan."""
    sum_exprs = {**_RECENT_TRAFFIC_EXPRS, "installs": "if(day_offset > 0, install, 0)"}
    traffic_df = (
        join_traffic_in_window(
            anchors_df.select(*_ANCHOR_KEY), tracking, -max(_LOOKBACK_DAYS), FUNNEL_DAYS
        )
        .groupBy(*_ANCHOR_KEY)
        .agg(*(total(expression, name) for name, expression in sum_exprs.items()))
    )
    return anchors_df.join(traffic_df, _ANCHOR_KEY, "left").fillna({"installs": 0})


def _get_downloads_as_of(
    anchors_df: DataFrame, download_counts_df: DataFrame
) -> DataFrame:
    snapshots_df = download_counts_df.filter("downloads IS NOT NULL").withColumnRenamed(
        "server_day", "snapshot_day"
    )
    return (
        join_with_preaggregation(
            snapshots_df,
            anchors_df.select(*_ANCHOR_KEY),
            ["package_name"],
            DataFrame.distinct,
        )
        .filter("snapshot_day < server_day")
        .groupBy(*_ANCHOR_KEY)
        .agg(F.expr("max_by(downloads, snapshot_day) AS downloads_then"))
    )
