"""Cancellation risk model: a logistic regression on wait time, hour, weekday, vehicle type and locations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.models.features import (
    LOGISTIC,
    clamp,
    build_features,
    build_estimator,
    predict_with_effects,
)
from farehouse.rides import IS_CANCELLED
from farehouse.sources.scratch import materialize

WAIT_EXPR = clamp("avg_vtat", 0, 60)
NUMERIC_FEATURES = {
    "wait": WAIT_EXPR,
    "log_wait": f"log1p({WAIT_EXPR})",
    "no_wait": "avg_vtat IS NULL",
}


def score_cancellation_risk(rides: DataFrame, cutoff: date) -> DataFrame:
    """Train on bookings before ``cutoff`` and return ``risk`` and ``was_cancelled`` for those on or after it."""
    valid_df = rides.filter("booking_id IS NOT NULL")
    history_df = valid_df.filter(F.col("booking_date") < cutoff)
    holdout_df = valid_df.filter(F.col("booking_date") >= cutoff)
    train_df = materialize(
        build_features(history_df, NUMERIC_FEATURES, f"double({IS_CANCELLED}) AS label")
    )
    scoring_df = build_features(
        holdout_df, NUMERIC_FEATURES, "booking_id", f"{IS_CANCELLED} AS was_cancelled"
    )

    num_rows, num_cancelled = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_cancelled in (0, num_rows):
        # Fitting needs both classes, so fall back to the Laplace-smoothed cancellation rate.
        return scoring_df.select(
            "booking_id",
            "was_cancelled",
            F.lit((num_cancelled + 1) / (num_rows + 2)).alias("risk"),
        )
    fitted_df = build_estimator(LOGISTIC, num_rows).fit(train_df).transform(train_df)
    predictions_df = predict_with_effects(fitted_df, scoring_df, LOGISTIC, num_rows)
    return predictions_df.selectExpr(
        "booking_id", "was_cancelled", "prediction AS risk"
    )
