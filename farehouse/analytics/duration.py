"""Trip duration prediction from features available at pickup.

The model is linear in log duration, so traffic and geography have multiplicative effects on the travel time
for a given distance, and outliers such as a meter left running for a day have little influence on the fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from farehouse.functions.columns import aliased_exprs
from farehouse.reports.star import Star
from farehouse.sources.scratch import materialize

# Value imputed for NaN or infinite distances.
NON_FINITE_MILES = 1000

# Regularization strength: each category's coefficient shrinks toward zero as if it had this many extra average trips.
PRIOR_TRIPS = 5

_CATEGORIES = {
    "distance_band": "CAST(floor(log_miles * 3) AS STRING)",
    "time_slot": "concat_ws(' ', if(weekday(pickup_date) >= 5, 'weekend', 'weekday'), string(pickup_hour))",
    "corridor": "concat(coalesce(pickup_borough, '?'), ' to ', coalesce(dropoff_borough, '?'))",
}


def _with_features(star: Star) -> DataFrame:
    trips = star.trips(["pickup_borough", "dropoff_borough"])
    miles_sql = f"if(trip_distance < double('inf'), trip_distance, {NON_FINITE_MILES})"
    trips = trips.selectExpr("*", f"ln({miles_sql}) AS log_miles")
    return trips.select(
        "trip_id", "trip_duration_minutes", "log_miles", *aliased_exprs(**_CATEGORIES)
    )


def fit_duration_model(history: Star) -> PipelineModel:
    """Fit the duration model on all trips in `history`.

    Trips are pre-aggregated in one pass to means per combination of categories. The regression is fitted
    on those means, weighted by trip count, so its cost does not grow with the number of trips.
    """
    training_groups = _with_features(history).groupBy(*_CATEGORIES)
    training_groups = training_groups.agg(
        *aliased_exprs(
            trips="count(*)",
            log_miles="avg(log_miles)",
            log_minutes="avg(log1p(trip_duration_minutes))",
        )
    )
    training_groups = materialize(training_groups, "durations")
    (trip_count,) = training_groups.selectExpr("sum(trips)").first()
    if not trip_count:
        raise ValueError("There are no trips to learn durations from.")
    formula = RFormula(
        formula=f"log_minutes ~ log_miles + {' + '.join(_CATEGORIES)}",
        handleInvalid="keep",
    )
    regression = LinearRegression(
        weightCol="trips",
        solver="normal",
        standardization=False,
        regParam=PRIOR_TRIPS / trip_count,
    )
    return Pipeline(stages=[formula, regression]).fit(training_groups)


def predict_durations(model: PipelineModel, star: Star) -> DataFrame:
    """Return each trip's actual duration and `predicted_minutes`."""
    return model.transform(_with_features(star)).selectExpr(
        "trip_id",
        "trip_duration_minutes",
        "greatest(expm1(prediction), 0) AS predicted_minutes",
    )
