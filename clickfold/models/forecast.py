"""Per-link click and dormancy forecasts, from models trained on earlier weeks of all links."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.models.history import (
    HISTORY_DAYS,
    build_link_histories,
    training_cutoffs,
)
from clickfold.models.regression import fit_median_regression, fit_logistic_regression
from clickfold.runtime import checkpointed

# The minimum of the four weeks estimates a link's baseline traffic, as opposed to a temporary spike.
CLICK_FEATURES = {
    "latest": "last_two_days",
    "rest_of_week": "week_1 - last_two_days",
    "week_before": "week_2",
    "older": "week_3 + week_4",
    "lasting": "least(week_1, week_2, week_3, week_4)",
}
DORMANCY_FEATURES = {
    "volume": "log1p(recent_clicks)",
    "latest_volume": "log1p(week_1)",
    "regularity": "log1p(active_days)",
    "idleness": f"idle_days / {HISTORY_DAYS}",
    "age": f"age_days / {HISTORY_DAYS}",
}


def _with_features(histories: DataFrame, features: Mapping[str, str]) -> DataFrame:
    feature_exprs = (f"double({expr}) AS {name}" for name, expr in features.items())
    return histories.selectExpr(
        "url_id", "recent_clicks", "week_1", "following", *feature_exprs
    )


def forecast_link_clicks(
    time_counts: DataFrame, cutoff: date, training_weeks: int = 4
) -> DataFrame:
    """Predict clicks in the week after ``cutoff`` for every link clicked in the four weeks up to it.

    The model learns the week-over-week change, so without training data it predicts no change. It minimises
    absolute error because a few viral links would dominate squared error. Only rows up to ``cutoff``
    influence ``predicted``; ``actual`` is included for evaluation once the week has passed.
    """
    examples = build_link_histories(
        time_counts, training_cutoffs(cutoff, 7, training_weeks), 7
    )
    training_df = checkpointed(_with_features(examples, CLICK_FEATURES))
    predicted_change = fit_median_regression(
        training_df,
        list(CLICK_FEATURES),
        F.expr("following - week_1"),
        F.expr("1 + recent_clicks / 4"),
    )
    scoring_df = _with_features(
        build_link_histories(time_counts, [cutoff], 7), CLICK_FEATURES
    )
    predictions = scoring_df.withColumn(
        "predicted", F.greatest(F.col("week_1") + predicted_change, F.lit(0.0))
    )
    return predictions.selectExpr(
        "url_id", "week_1 AS last_week", "following AS actual", "predicted"
    )


def predict_dormant_links(
    time_counts: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    training_weeks: int = 3,
) -> DataFrame:
    """Predict the ``probability`` that a link clicked in the four weeks up to ``cutoff`` gets no clicks in the horizon.

    Only rows up to ``cutoff`` influence it; ``dormant`` is included for evaluation once the horizon has passed.
    """
    is_dormant = F.col("following") == 0
    examples = build_link_histories(
        time_counts,
        training_cutoffs(cutoff, horizon_days, training_weeks),
        horizon_days,
    )
    training_df = checkpointed(_with_features(examples, DORMANCY_FEATURES))
    probability = fit_logistic_regression(
        training_df, list(DORMANCY_FEATURES), is_dormant
    )
    scoring_df = _with_features(
        build_link_histories(time_counts, [cutoff], horizon_days), DORMANCY_FEATURES
    )
    return scoring_df.select(
        "url_id",
        "recent_clicks",
        is_dormant.alias("dormant"),
        probability.alias("probability"),
    )
