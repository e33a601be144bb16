"""Regression helpers that combine numeric features and categorical effects known at booking time.

Effects are stored in lookup tables and joined back, so every category level gets one regardless of cardinality.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup_join
from farehouse.rides import RIDE_TYPES
from farehouse.sources.scratch import materialize

CATEGORICAL_FEATURES = {
    "hour": f"left({RIDE_TYPES['booking_time'].convert_or_null('booking_time')}, 2)",
    "weekday": "string(weekday(booking_date))",
    "vehicle": "lower(trim(vehicle_type))",
    "pickup": "lower(trim(pickup_location))",
    "drop": "lower(trim(drop_location))",
}

# Regularisation strength as a pseudo-count: shrinks rare levels' effects toward zero and matters less with more data.
PENALTY_ROWS = 5.0


class Family(NamedTuple):
    """A GLM family, with SQL expressions over ``link`` for the predicted ``mean`` and the working ``weight``."""

    name: str
    mean: str
    weight: str


LINEAR = Family("gaussian", "link", "1")
LOGISTIC = Family("binomial", "1 / (1 + exp(-link))", "1 / (2 + 2 * cosh(link))")


def build_features(
    rides: DataFrame, numeric_features: Mapping[str, str], *passthrough_exprs: str
) -> DataFrame:
    """Select ``passthrough_exprs``, the category levels, a numeric ``features`` vector and an ``offset`` of 0."""
    level_exprs = (
        f"concat_ws('', {expr}) AS {name}_level"
        for name, expr in CATEGORICAL_FEATURES.items()
    )
    numeric_exprs = (
        f"double({expr}) AS {name}" for name, expr in numeric_features.items()
    )
    features_df = rides.selectExpr(
        *passthrough_exprs, *level_exprs, *numeric_exprs, "0D AS offset"
    )
    return (
        VectorAssembler(inputCols=list(numeric_features), outputCol="features")
        .transform(features_df)
        .drop(*numeric_features)
    )


def build_estimator(family: Family, num_rows: int) -> GeneralizedLinearRegression:
    """Build a GLM estimator. Its IRLS solver needs a few passes over the data where gradient methods need dozens."""
    return GeneralizedLinearRegression(
        family=family.name,
        regParam=1 / num_rows,
        tol=0.02,
        offsetCol="offset",
        linkPredictionCol="link",
    )


def _add_effects(df: DataFrame, effects_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, effects_df, effects_df.columns[:1]).fillna(
        {"effect": 0}
    )
    updated_cols = {
        name: F.col(name) + F.col("effect")
        for name in ("offset", "link")
        if name in df.columns
    }
    return joined_df.withColumns(updated_cols).drop("effect")


def predict_with_effects(
    fitted_df: DataFrame, scoring_df: DataFrame, family: Family, num_rows: int
) -> DataFrame:
    """Fit categorical effects and add a ``prediction`` to ``scoring_df``, an output of ``build_features``.

    ``fitted_df`` holds the training rows with their ``link`` from a numeric-only fit. Each categorical feature is
    fitted to the residuals in turn, with one penalised Newton step per level; unseen levels have zero effect.
    The numeric features are then refitted with the summed effects as the offset.
    """
    newton_step = F.expr(
        f"sum(label - {family.mean}) / (sum({family.weight}) + {PENALTY_ROWS}D) AS effect"
    )
    train_df = materialize(fitted_df.drop("prediction"))
    for name in CATEGORICAL_FEATURES:
        effects_df = materialize(train_df.groupBy(f"{name}_level").agg(newton_step))
        train_df = _add_effects(train_df, effects_df)
        scoring_df = _add_effects(scoring_df, effects_df)
    return (
        build_estimator(family, num_rows)
        .fit(train_df.drop("link"))
        .transform(scoring_df)
    )


def clamp(expr: str, low: float, high: float) -> str:
    """Return SQL that clamps ``expr`` to ``[low, high]`` so an outlier cannot dominate a fit. Null becomes ``low``."""
    return f"least(greatest(double({expr}), {low}D), {high}D)"
