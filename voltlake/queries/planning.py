"""Planning queries: charging coverage gaps, missing-value imputation and adoption forecasts."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voltlake.plans import geography, predictions
from voltlake.queries.inputs import (
    build_station_dimension,
    build_fact,
    publish_and_read,
    build_silver,
)

log = logging.getLogger(__name__)


def _publish_and_evaluate(
    name: str, predictions_df: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Publish the predictions and log the model and baseline errors on the holdout set."""
    published_df = publish_and_read(name, predictions_df)
    log.info(
        "%s: %s held-out rows, error %s, baseline error %s",
        name,
        *evaluate(published_df).first()
    )
    return published_df


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within 50 km of each vehicle location, regardless of city boundaries."""
    return geography.nearest_stations(
        build_fact(spark, data_dir), build_station_dimension(spark, data_dir)
    )


def fast_charging_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of fast-charging coverage, including isolated clusters."""
    return geography.fast_charging_corridors(build_station_dimension(spark, data_dir))


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose 20 station sites near vehicles registered in cities with no station."""
    return geography.propose_sites(
        build_fact(spark, data_dir), build_station_dimension(spark, data_dir)
    )


def electric_range_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the electric range of every registration, training on those that report one."""
    return _publish_and_evaluate(
        "predicted_ranges",
        predictions.impute_range(build_fact(spark, data_dir)),
        predictions.range_errors,
    )


def ev_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the vehicle type of every registration, since the fact table counts unknown types as hybrids."""
    return _publish_and_evaluate(
        "predicted_types",
        predictions.infer_type(build_silver(spark, data_dir)),
        predictions.type_errors,
    )


def adoption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's growth trend and its projected registrations for model year 2026."""
    return predictions.forecast_adoption(build_fact(spark, data_dir))
