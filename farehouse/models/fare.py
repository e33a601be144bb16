"""Fare model: a regression of log fare on distance, trip duration, hour, weekday, vehicle type and locations."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.models.features import (
    LINEAR,
    clamp,
    build_features,
    build_estimator,
    predict_with_effects,
)
from farehouse.sources.scratch import materialize

# Linear spline knots in kilometres. A fare is a base price plus a rate, which is non-linear on a log scale.
DISTANCE_KNOTS = (1, 2, 4, 8, 16)
LOG_DISTANCE = f"ln({clamp('ride_distance', 0.1, 1000)})"
NUMERIC_FEATURES = {
    "log_distance": LOG_DISTANCE,
    **{
        f"beyond_{knot}": f"greatest({LOG_DISTANCE} - ln({knot}), 0)"
        for knot in DISTANCE_KNOTS
    },
    "log_minutes": f"log1p({clamp('avg_ctat', 0, 600)})",
    "no_minutes": "avg_ctat IS NULL",
}

GROSS_ERROR_FACTOR = 8


def predict_fares(rides: DataFrame, cutoff: date) -> DataFrame:
    """Train on fares before ``cutoff`` and predict ``expected_value`` for rides on or after it.

    An initial fit on the numeric features is used to exclude outliers, such as misplaced decimal points, from training.
    """
    valid_df = rides.filter("booking_id IS NOT NULL AND ride_distance > 0")
    history_df = valid_df.filter(
        (F.col("booking_date") < cutoff) & (F.col("booking_value") > 0)
    )
    train_df = materialize(
        build_features(history_df, NUMERIC_FEATURES, "ln(booking_value) AS label")
    )
    scoring_df = build_features(
        valid_df.filter(F.col("booking_date") >= cutoff),
        NUMERIC_FEATURES,
        "booking_id",
        "booking_value",
    )

    min_max_exprs = "coalesce(min(label), 0D)", "coalesce(max(label), 0D)"
    num_rows, min_label, max_label = train_df.selectExpr(
        "count(*)", *min_max_exprs
    ).first()
    if min_label == max_label:
        # Fitting needs at least two distinct fares, so fall back to a constant prediction.
        return scoring_df.select(
            "booking_id",
            "booking_value",
            F.lit(math.exp(min_label)).alias("expected_value"),
        )
    initial_model = build_estimator(LINEAR, num_rows).fit(train_df)
    inliers_df = initial_model.transform(train_df).filter(
        f"abs(label - link) < ln({GROSS_ERROR_FACTOR})"
    )
    can_refit = inliers_df.selectExpr("min(label) < max(label)").first()[0]
    predictions_df = (
        predict_with_effects(inliers_df, scoring_df, LINEAR, num_rows)
        if can_refit
        else initial_model.transform(scoring_df)
    )
    expected_fare_expr = (
        f"exp({clamp('prediction', min_label - 1, max_label + 1)}) AS expected_value"
    )
    return predictions_df.selectExpr("booking_id", "booking_value", expected_fare_expr)
