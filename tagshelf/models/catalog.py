"""Models that score every app in the catalog to prioritise editorial review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.functions.values import total
from tagshelf.models.regression import (
    HOLDOUT_CONDITION,
    build_catalog_features,
    logged,
    predict_by_category,
)
from tagshelf.operators.links import is_automatic
from tagshelf.operators.traffic import filter_valid_tracking
from tagshelf.sources.scratch import materialize
from tagshelf.store import InputSource, Store
from tagshelf.tables import FUNNEL_STEPS

_CATEGORY_SQL = "trim(play_category)"


def predict_delisting(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Predict each app's delisting probability using logistic regression on catalog features and link counts.

    ``delisted`` is the ground-truth label where the status is known. ``held_out`` apps are excluded from training.
    """
    store = Store(spark, data, **options)
    is_automatic_link = is_automatic(store.rules)
    link_counts_df = store.inputs.links.groupBy(F.col("target_id").alias("app_id")).agg(
        F.count_if(~is_automatic_link).alias("human_links"),
        F.count_if(is_automatic_link).alias("automatic_links"),
    )
    apps_df = materialize(
        store.packages.join(link_counts_df, "app_id", "left").withColumns(
            {
                "held_out": F.expr(HOLDOUT_CONDITION),
                "delisted": F.expr(f"status = {store.rules.delisted_status}"),
            }
        )
    )
    features = [
        *build_catalog_features(),
        "human_links > 0",
        logged("human_links"),
        "automatic_links > 0",
        logged("automatic_links"),
    ]
    training_df = apps_df.filter("NOT held_out AND delisted IS NOT NULL")
    scored_df = predict_by_category(
        apps_df, training_df, "delisted", features, "binomial", _CATEGORY_SQL
    )
    return scored_df.selectExpr(
        "package_name", "held_out", "delisted", "prediction AS delist_score"
    )


def predict_internal_rating(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Predict each app's editor rating, so that promising unrated apps can be queued first.

    Uses linear regression on catalog features and conversion funnel metrics. ``held_out`` apps are excluded
    from training.
    """
    store = Store(spark, data, **options)
    traffic_df = (
        filter_valid_tracking(store.inputs.tracking)
        .groupBy("package_name")
        .agg(*map(total, FUNNEL_STEPS))
    )
    apps_df = materialize(
        store.packages.join(traffic_df, "package_name", "left").withColumns(
            {
                "held_out": F.expr(HOLDOUT_CONDITION),
                "actual_rating": F.expr("if(internalrating > 0, internalrating, NULL)"),
            }
        )
    )
    # Log conversion rates are differences of these log counts, so they need no separate features.
    features = [
        *build_catalog_features(editor_rating=False),
        *(f"{step} > 0" for step in FUNNEL_STEPS),
        *map(logged, FUNNEL_STEPS),
    ]
    training_df = apps_df.filter("NOT held_out AND actual_rating IS NOT NULL")
    scored_df = predict_by_category(
        apps_df, training_df, "actual_rating", features, "gaussian", _CATEGORY_SQL
    )
    clamped_rating_sql = "least(greatest(prediction, 0), 10) AS predicted_rating"
    return scored_df.selectExpr(
        "package_name", "held_out", "actual_rating", clamped_rating_sql
    )
