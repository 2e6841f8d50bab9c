"""Queries on the cleaned daily series."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.climate import (
    areas,
    events,
    heat,
    homogenization,
    maps,
    neighbours,
    series,
    summaries,
)
from skyledger.jobs.publishing import publish_located_series
from skyledger.plans.dataset import Dataset
from skyledger.sources.scratch import create_scratch_folder


def daily_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the observations and deduplicate them to one reading per station and date."""
    return Dataset(spark, sf_dir).series()


def located_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the daily series with coordinates and grid cells, organised by year and location."""
    data = Dataset(spark, sf_dir)
    return (
        publish_located_series(
            data.months(), data.stations(), create_scratch_folder(spark)
        )
        .read()
        .drop("year")
    )


def reporting_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the gaps in each station's daily series."""
    return series.find_reporting_gaps(Dataset(spark, sf_dir).means())


def fill_short_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill gaps of up to three days by linear interpolation."""
    return series.fill_short_gaps(Dataset(spark, sf_dir).means())


def station_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report date range and completeness per station, including those with no readings or no catalog entry."""
    data = Dataset(spark, sf_dir)
    return series.compute_station_coverage(data.months(), data.stations())


def station_monthly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, extremes, frost days and degree days per station and month."""
    return summaries.compute_monthly_summary(daily_series(spark, sf_dir))


def station_normals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute temperature normals per station and calendar month."""
    return summaries.compute_normals(Dataset(spark, sf_dir).months())


def daily_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each reading's anomaly relative to the station's monthly normal."""
    return summaries.compute_anomalies(Dataset(spark, sf_dir).months())


def station_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each station's temperature trend per decade."""
    return summaries.compute_trends(Dataset(spark, sf_dir).months())


def suspect_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag one-day spikes and stuck sensors."""
    return events.detect_sensor_faults(Dataset(spark, sf_dir).means())


def record_temperatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the days on which a station broke its own all-time high or low."""
    return events.find_record_breaking_days(Dataset(spark, sf_dir).means())


def temperature_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heat waves and cold spells."""
    return events.find_temperature_spells(Dataset(spark, sf_dir).months())


def track_heat_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group grid cells at least ten degrees above normal into heat events connected in space and time."""
    data = Dataset(spark, sf_dir)
    return heat.detect_heat_events(
        heat.compute_cell_anomalies(data.months(), data.stations())
    )


def neighbour_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag readings that are outliers relative to nearby stations on the same day."""
    data = Dataset(spark, sf_dir)
    return neighbours.find_spatial_outliers(data.months(), data.stations())


def neighbour_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of daily anomalies between nearby stations with long histories."""
    data = Dataset(spark, sf_dir)
    return neighbours.compute_neighbour_correlations(data.months(), data.stations())


def station_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect changepoints in each station's series relative to its neighbours."""
    data = Dataset(spark, sf_dir)
    return homogenization.detect_changepoints(data.months(), data.stations())


def homogenize_station_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adjust each station's earlier readings for level shifts caused by relocations and sensor changes."""
    data = Dataset(spark, sf_dir)
    return homogenization.homogenize(data.months(), data.stations())


def region_daily_temps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily temperatures and a 30-day moving average for the default bounding box."""
    data = Dataset(spark, sf_dir)
    return areas.compute_box_daily_temps(data.months(), data.stations())


def interpolate_area_temps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interpolate the daily temperature at each target area's centre from the nearest reporting stations."""
    data = Dataset(spark, sf_dir)
    return areas.interpolate_at_centers(
        data.months(), data.stations(), data.table("target_areas")
    )


def blend_area_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a monthly series per target area, adjusted for changes in station coverage."""
    data = Dataset(spark, sf_dir)
    return areas.blend_area_months(
        data.months(), data.stations(), data.table("target_areas")
    )


def grid_time_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up temperatures at three grid resolutions by month, by year and overall."""
    data = Dataset(spark, sf_dir)
    return maps.grid_time_rollup(data.months(), data.stations())


def fill_grid_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interpolate monthly temperatures for empty grid cells within five cells of an observed one."""
    data = Dataset(spark, sf_dir)
    return maps.interpolate_monthly_maps(data.months(), data.stations())


def global_anomaly_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a monthly global temperature anomaly, weighted by area."""
    data = Dataset(spark, sf_dir)
    return maps.global_anomaly_index(data.months(), data.stations())


def daily_hottest_coldest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each day's three hottest and three coldest stations."""
    data = Dataset(spark, sf_dir)
    return maps.rank_daily_extremes(data.months(), data.stations())


def approx_temp_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of temperature per latitude band and calendar month."""
    data = Dataset(spark, sf_dir)
    return maps.estimate_latitude_quantiles(data.readings(), data.stations())
