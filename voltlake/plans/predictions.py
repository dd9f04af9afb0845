"""Filling in what the registry does not say: ranges, vehicle types and next year's registrations.

Vehicles whose registry id ends in 0 or 5 are held out from training and used to measure the error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.operators.group_means import fit_group_means, predict_group_means
from voltlake.plans.marts import REPORTED_YEARS, in_reported_years
from voltlake.plans.registrations import BATTERY_ELECTRIC, PLUG_IN_HYBRID
from voltlake.sources.scratch import materialize

VEHICLE_KEY = ("vin", "model_year", "dol_vehicle_id")

RANGE_CONTEXTS = (
    ("ev_type_short",),
    ("ev_type_short", "model_year"),
    ("ev_type_short", "model"),
    ("make", "model"),
    ("make", "model", "ev_type_short"),
    ("make", "model", "ev_type_short", "model_year"),
)
TYPE_CONTEXTS = (
    ("range_band",),
    ("model",),
    ("make", "model"),
    ("make", "model", "range_band"),
)


def _train_test_split(has_label: Column) -> Column:
    is_test = F.expr("right(dol_vehicle_id, 1) IN ('0', '5')")
    return (
        F.when(~has_label.eqNullSafe(True), "unknown")
        .when(is_test, "test")
        .otherwise("train")
    )


def impute_range(fact: DataFrame) -> DataFrame:
    """Return a ``predicted_range`` for every registration, trained on vehicles that report 1 to 1000 miles."""
    split = _train_test_split(F.col("electric_range").between(1, 1000)).alias("role")
    dataset = materialize(
        fact.select(
            *VEHICLE_KEY, "make", "model", "ev_type_short", "electric_range", split
        )
    )
    model = fit_group_means(
        dataset.where("role = 'train'"), RANGE_CONTEXTS, F.col("electric_range")
    )
    predictions = predict_group_means(dataset, model, RANGE_CONTEXTS)
    return predictions.selectExpr(
        *VEHICLE_KEY, "electric_range", "role", "estimate AS predicted_range"
    )


def range_errors(predictions: DataFrame) -> DataFrame:
    """Compute the test set mean absolute error of the model and of a baseline that predicts the training mean."""
    training_mean = (
        predictions.where("role = 'train'").agg(F.avg("electric_range")).scalar()
    )
    test_set = predictions.where("role = 'test'").withColumn("baseline", training_mean)
    return test_set.selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted_range - electric_range)) AS test_error",
        "avg(abs(baseline - electric_range)) AS baseline_error",
    )


def infer_type(silver: DataFrame) -> DataFrame:
    """Return a ``predicted_type`` for every registration, trained on vehicles with a recognized type.

    Ranges are bucketed on a log2 scale, since a hybrid's range is a fraction of a battery electric vehicle's.
    """
    ev_type = F.col("ev_type")
    known_type = F.when(ev_type == BATTERY_ELECTRIC, "BEV").when(
        ev_type == PLUG_IN_HYBRID, "PHEV"
    )
    dataset = materialize(
        silver.select(
            *VEHICLE_KEY,
            "make",
            "model",
            F.floor(F.log2("electric_range")).alias("range_band"),
            known_type.alias("known_type"),
            _train_test_split(F.isnotnull(known_type)).alias("role"),
        )
    )
    model = fit_group_means(
        dataset.where("role = 'train'"),
        TYPE_CONTEXTS,
        F.expr("if(known_type = 'BEV', 1, 0)"),
    )
    return predict_group_means(dataset, model, TYPE_CONTEXTS).selectExpr(
        *VEHICLE_KEY,
        "known_type",
        "role",
        "CASE WHEN estimate >= 0.5 THEN 'BEV' WHEN estimate < 0.5 THEN 'PHEV' END AS predicted_type",
    )


def type_errors(predictions: DataFrame) -> DataFrame:
    """Compute the test set misclassification rate of the model and of a majority-class baseline."""
    majority_class = (
        predictions.where("role = 'train'")
        .agg(F.mode("known_type", deterministic=True))
        .scalar()
    )
    test_set = predictions.where("role = 'test'").withColumn("baseline", majority_class)
    return test_set.selectExpr(
        "count(*) AS test_rows",
        "avg(CAST(predicted_type <> known_type AS int)) AS test_error",
        "avg(CAST(baseline <> known_type AS int)) AS baseline_error",
    )


def forecast_adoption(fact: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit steady percentage growth to each county's yearly registrations and project the next model year.

    Years are counted from the forecast year, so the line's intercept is the forecast itself.
    """
    next_year = REPORTED_YEARS[1] + 1
    yearly_counts = (
        in_reported_years(fact)
        .groupBy("state", "county", "model_year")
        .agg(F.expr("count(*) AS n"))
    )
    regression_args = (F.log("n"), F.col("model_year") - next_year)
    forecasts = yearly_counts.groupBy("state", "county").agg(
        F.expr("count(*) AS years_used"),
        F.sum("n").alias("registrations"),
        F.exp(F.regr_slope(*regression_args)).alias("growth_factor"),
        F.exp(F.regr_intercept(*regression_args)).alias(f"forecast_{next_year}"),
    )
    return forecasts.where(F.col("years_used") >= min_years)
