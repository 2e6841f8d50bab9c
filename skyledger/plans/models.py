"""Queries that train models on the daily series. Predictions are returned alongside the held-out values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth

from skyledger.climate.heat import compute_cell_anomalies
from skyledger.models import (
    extremes,
    forecast,
    location,
    patterns,
    seasonal,
    whereabouts,
    zones,
)
from skyledger.plans.dataset import Dataset

FORECAST_SPLIT_DATE = date(2011, 1, 1)


def climate_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the stations into six zones by their annual temperature profile."""
    return zones.climate_zones(Dataset(spark, sf_dir).months())


def seasonal_cycle_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an intercept and an annual harmonic to each station's series."""
    return seasonal.fit_seasonal_cycles(Dataset(spark, sf_dir).means())


def forecast_next_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a next-day mean temperature model on data before 2011 and predict the remaining days."""
    return forecast.forecast_next_day(
        Dataset(spark, sf_dir).means(), FORECAST_SPLIT_DATE
    )


def estimate_temp_from_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each station's monthly normals from its location alone, using five-fold cross-validation."""
    data = Dataset(spark, sf_dir)
    return location.cross_validate_normals(data.months(), data.stations())


def impute_min_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily minimum and maximum temperatures, training on odd days and holding out even days."""
    return extremes.estimate_extremes(
        Dataset(spark, sf_dir).series(), dayofmonth("obs_date") % 2 == 1
    )


def leading_anomaly_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the three spatial patterns that explain the most variance in the daily anomalies."""
    data = Dataset(spark, sf_dir)
    return patterns.compute_leading_patterns(
        compute_cell_anomalies(data.months(), data.stations())
    )


def locate_unknown_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer missing station coordinates from readings, holding out about a fifth of known stations for validation."""
    data = Dataset(spark, sf_dir)
    return whereabouts.locate_by_weather(
        data.months(), data.stations(), col("station_number") % 5 == 0
    )
