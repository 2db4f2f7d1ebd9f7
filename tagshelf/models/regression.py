"""Fit generalised linear models and return their predictions as native column expressions."""

from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagshelf.functions.values import exact_sum_sql
from tagshelf.operators.joins import join_lookup
from tagshelf.sources.scratch import materialize

# Hold out every fifth app from training for model evaluation.
HOLDOUT_CONDITION = "app_id % 5 = 0"

_L2_PENALTY = 1e-3
_TOLERANCE = 1e-4

# Prior weight that shrinks each category's offset towards 0. In a linear model, each row has a weight of 1.
_CATEGORY_SHRINKAGE = 5

# Floating-point sums across partitions vary slightly between runs. Rounding coefficients makes scores reproducible.
_COEFFICIENT_DIGITS = 6


def logged(expression: str) -> str:
    """Return SQL for ln(1 + x), treating null and negative counts as 0."""
    return f"ln(1D + greatest({expression}, 0))"


def build_catalog_features(
    editor_rating: bool = True, downloads: bool = True
) -> list[str]:
    """Return SQL feature expressions for the catalog columns, with an indicator for each value that may be missing."""
    features = [
        "app_type = 'GAME'",
        "app_type = 'APPLICATION'",
        "price > 0",
        "size > 0",
        logged("size"),
        "play_rating > 0",
        "play_rating",
    ]
    if editor_rating:
        features += ["internal_rating > 0", "greatest(internal_rating, 0)"]
    if downloads:
        features += ["min_downloads > 0", logged("min_downloads")]
    return features


def fit(
    training: DataFrame, label: str, features: Sequence[str], family: str
) -> Column:
    """Fit a model on all rows of ``training`` and return its prediction as a non-null column.

    Args:
        training: Training data. It is scanned several times, so it should be materialized.
        label: SQL expression for the label.
        features: SQL expression for each feature. Booleans are cast to 0 or 1, and nulls are treated as 0.
        family: ``gaussian`` for a continuous value, ``binomial`` for a probability, ``poisson`` for a count.
    """
    return _fit_predictor(training, label, features, family)(F.lit(0.0))


def predict_by_category(
    df: DataFrame,
    training: DataFrame,
    label: str,
    features: Sequence[str],
    family: str,
    category_sql: str,
) -> DataFrame:
    """Add a ``prediction`` column to ``df``, fitted as in ``fit`` but with an offset per value of ``category_sql``.

    Each offset is one regularised Newton step on the residuals in its category. Offsets are kept in a DataFrame, so
    category cardinality is unlimited. Null and unseen categories get no offset.
    """
    predict = _fit_predictor(training, label, features, family)
    hessian_sql = {
        "gaussian": "1",
        "binomial": "expected * (1 - expected)",
        "poisson": "expected",
    }[family]
    offset_sql = f"{exact_sum_sql(f'double({label}) - expected')} / ({exact_sum_sql(hessian_sql)} + {_CATEGORY_SHRINKAGE})"
    fitted_df = training.withColumns(
        {"_level": F.expr(category_sql), "expected": predict(F.lit(0.0))}
    )
    offsets_df = materialize(
        fitted_df.groupBy("_level").agg(F.expr(f"{offset_sql} AS _offset"))
    )
    joined_df = join_lookup(
        df.withColumn("_level", F.expr(category_sql)), offsets_df, ["_level"], "left"
    )
    return joined_df.select(
        *df.columns, predict(F.zeroifnull("_offset")).alias("prediction")
    )


def _fit_predictor(
    training: DataFrame, label: str, features: Sequence[str], family: str
) -> Callable[[Column], Column]:
    """Fit the model and return a function that maps an offset on the linear predictor to a prediction column."""
    min_label, max_label = training.selectExpr(
        f"min(double({label}))", f"max(double({label}))"
    ).first()
    if min_label == max_label:
        return lambda offset: F.lit(min_label or 0.0)

    feature_exprs = [f"coalesce(double({feature}), 0D)" for feature in features]
    feature_vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    examples_df = training.select(
        feature_vector.alias("features"), F.expr(f"double({label}) AS label")
    )
    try:
        model = GeneralizedLinearRegression(
            family=family, regParam=_L2_PENALTY, tol=_TOLERANCE
        ).fit(examples_df.persist())
    finally:
        examples_df.unpersist()
    intercept, *weights = (
        round(float(w), _COEFFICIENT_DIGITS)
        for w in (model.intercept, *model.coefficients)
    )

    linear_predictor = F.expr(
        " + ".join(
            [
                f"{intercept}D",
                *(f"{w}D * {expr}" for w, expr in zip(weights, feature_exprs)),
            ]
        )
    )
    return {
        "gaussian": lambda offset: linear_predictor + offset,
        "binomial": lambda offset: 1 / (1 + F.exp(-linear_predictor - offset)),
        "poisson": lambda offset: F.exp(linear_predictor + offset),
    }[family]
