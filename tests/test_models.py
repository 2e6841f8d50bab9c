"""Evaluate models and approximations against simple baselines on held-out rows of the sample tables."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, substring, when

from skyledger.climate.months import pack_daily_series
from skyledger.models import (
    extremes,
    forecast,
    location,
    patterns,
    seasonal,
    whereabouts,
    zones,
)
from skyledger.plans import (
    catalog_sql,
    cells,
    cells_sql,
    climate,
    climate_sql,
    models,
    readings_sql,
)
from skyledger.plans.dataset import Dataset
from tests.support import (
    make_date_range,
    create_df,
    great_circle_distance_m,
    create_station_months_df,
    collect_sorted_rows,
    run_sql,
    create_series_df,
)

START_DATE = date(2007, 1, 1)


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


def table(df, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT coalesce(row_key[21:24], 'all') AS period, count(*) AS readings,
            count(DISTINCT station_id) AS stations, count(DISTINCT row_key[1:19]) AS places,
            count(DISTINCT row_key) AS row_keys
        FROM ({cells_sql.GEO_DATE_ROW_KEY}) GROUP BY ROLLUP (row_key[21:24]) ORDER BY period""",
    ).to_pandas()
    estimated = table(cells.approx_distinct_counts(spark, str(folder)), "period")
    assert estimated[["period", "readings"]].equals(exact[["period", "readings"]])
    np.testing.assert_allclose(estimated.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.05)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = f"FROM ({readings_sql.ENRICH_OBSERVATIONS}) WHERE abs(lat) <= 90 AND month BETWEEN 1 AND 12"
    readings = run_sql(folder, query).to_pandas()
    groups = readings.groupby([readings.lat // 10 * 10, "month"]).mean_temp
    estimates = climate.approx_temp_quantiles(spark, str(folder)).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        temps = groups.get_group((row.band, row.month))
        assert row.readings == len(temps)
        for quantile, value in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert (temps == value).any()
            assert (temps < value).sum() <= (quantile + 0.002) * len(temps) + 1
            assert (temps <= value).sum() >= (quantile - 0.002) * len(temps) - 1


def test_climate_zones_converge_with_lower_inertia_than_temperature_bins(spark, folder):
    normals = run_sql(folder, climate_sql.STATION_NORMALS).to_pandas()
    profiles = normals.pivot(
        index="station_id", columns="month", values="avg_temp"
    ).dropna()
    assignments = table(models.climate_zones(spark, str(folder)), "station_id")
    assert list(assignments.station_id) == list(profiles.index)

    centroids = profiles.groupby(assignments.zone.to_numpy()).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(assignments)), centroids.index.get_indexer(assignments.zone)
    ]
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95

    temp_bins = np.array_split(
        profiles.to_numpy()[np.argsort(profiles.mean(axis=1).to_numpy())], 6
    )
    assert (assigned_distances**2).sum() < sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in temp_bins
    )


def test_identical_profiles_are_assigned_to_same_zone(spark):
    temps = {
        f"{label}{i}": [temp] * 365
        for label, temp in (("cold", 10), ("warm", 70))
        for i in range(7)
    }
    assignments_df = zones.climate_zones(
        create_station_months_df(spark, START_DATE, partial=[40] * 300, **temps)
    )
    label_zones_df = assignments_df.select(
        substring("station_id", 1, 4), "zone", "distance"
    ).distinct()
    (cold, cold_zone, cold_distance), (warm, warm_zone, warm_distance) = (
        collect_sorted_rows(label_zones_df)
    )
    assert (cold, warm, cold_distance, warm_distance) == ("cold", "warm", 0, 0)
    assert cold_zone != warm_zone


def test_seasonal_fits_are_least_squares_solutions(spark, folder):
    daily_series = run_sql(folder, climate_sql.DAILY_SERIES).to_pandas(
        date_as_object=False
    )
    expected = {}
    for station, station_series in daily_series.groupby("station_id"):
        if (
            len(station_series) >= 365
            and station_series.obs_date.dt.month.nunique() == 12
        ):
            angle = (
                2
                * np.pi
                * (station_series.obs_date - pd.Timestamp("2000-01-01")).dt.days
                / 365.25
            )
            design_matrix = np.column_stack(
                [np.ones(len(station_series)), np.cos(angle), np.sin(angle)]
            )
            weights, (rss,), *_ = np.linalg.lstsq(
                design_matrix, station_series.mean_temp
            )
            fit = [
                len(station_series),
                *weights,
                np.hypot(*weights[1:]),
                np.sqrt(rss / len(station_series)),
            ]
            expected[station] = pytest.approx(fit, abs=1e-8)
    assert {
        station: fit
        for station, *fit in models.seasonal_cycle_fit(spark, str(folder)).collect()
    } == expected


def test_seasonal_fit_of_pure_sinusoid_has_zero_residual(spark):
    angles = [
        2 * math.pi * (day - seasonal.EPOCH).days / 365.25
        for day in make_date_range(START_DATE, 400)
    ]
    sinusoid = [60 - 30 * math.cos(angle) + 40 * math.sin(angle) for angle in angles]
    fit = seasonal.fit_seasonal_cycles(
        create_series_df(spark, START_DATE, a=sinusoid)
    ).first()
    assert fit[1:] == pytest.approx((400, 60, -30, 40, 50, 0), abs=1e-9)


def test_forecast_beats_persistence_baseline_without_leakage(spark, folder):
    forecasts = table(
        models.forecast_next_day(spark, str(folder)), "obs_date", "station_id"
    )
    consecutive_days_sql = f"""
        WITH days AS ({climate_sql.DAILY_SERIES})
        SELECT station_id, today.obs_date, today.mean_temp AS actual, before.mean_temp AS previous
        FROM days today JOIN days before USING (station_id)
        WHERE today.obs_date = before.obs_date + 1 AND year(today.obs_date) >= 2011 ORDER BY 2, 1"""
    assert forecasts.drop(columns="predicted").equals(
        run_sql(folder, consecutive_days_sql).to_pandas()
    )
    assert np.linalg.norm(
        forecasts.actual - forecasts.predicted
    ) <= 0.98 * np.linalg.norm(forecasts.actual - forecasts.previous)

    cutoff = date(2011, 6, 1)
    perturbed_temp = when(col("obs_date") >= cutoff, 0.0).otherwise(col("mean_temp"))
    perturbed_df = (
        Dataset(spark, str(folder)).means().withColumn("mean_temp", perturbed_temp)
    )
    rerun = table(
        forecast.forecast_next_day(perturbed_df, models.FORECAST_SPLIT_DATE),
        "obs_date",
        "station_id",
    )
    np.testing.assert_allclose(
        rerun.predicted[forecasts.obs_date <= cutoff],
        forecasts.predicted[forecasts.obs_date <= cutoff],
    )


def test_location_model_halves_baseline_error_without_fold_leakage(spark, folder):
    normals = table(
        models.estimate_temp_from_location(spark, str(folder)), "station_id", "month"
    )
    assert (normals.fold == normals.station_id.astype(int) % 5).all()
    by_month = normals.groupby("month").actual
    by_month_fold = normals.groupby(["month", "fold"]).actual
    out_of_fold = {
        agg: by_month.transform(agg) - by_month_fold.transform(agg)
        for agg in ("sum", "count")
    }
    baseline = out_of_fold["sum"] / out_of_fold["count"]
    assert (normals.actual - normals.predicted).abs().mean(skipna=False) <= 0.5 * (
        normals.actual - baseline
    ).abs().mean()

    dataset = Dataset(spark, str(folder))
    perturbed_temp = when(col("station_id").cast("long") % 5 == 2, 0.0).otherwise(
        col("mean_temp")
    )
    perturbed_df = pack_daily_series(
        dataset.means().withColumn("mean_temp", perturbed_temp)
    )
    rerun_df = location.cross_validate_normals(perturbed_df, dataset.stations())
    is_held_out = normals.fold == 2
    np.testing.assert_allclose(
        table(rerun_df, "station_id", "month").predicted[is_held_out],
        normals.predicted[is_held_out],
    )


def test_imputed_extremes_beat_constant_offset_baseline_on_held_out_days(spark, folder):
    imputed = table(models.impute_min_max(spark, str(folder)), "station_id", "obs_date")
    assert (
        (imputed.est_min <= imputed.mean_temp) & (imputed.mean_temp <= imputed.est_max)
    ).all()
    is_odd_day = pd.to_datetime(imputed.obs_date).dt.day % 2 == 1
    for actual, estimate in (
        (imputed.min_temperature, imputed.est_min),
        (imputed.max_temperature, imputed.est_max),
    ):
        baseline = imputed.mean_temp + (actual - imputed.mean_temp)[is_odd_day].mean()
        assert (actual - estimate)[~is_odd_day].abs().mean() <= 0.9 * (
            actual - baseline
        )[~is_odd_day].abs().mean()

    is_training = dayofmonth("obs_date") % 2 == 1
    masked_cols = {
        name: when(is_training, col(name))
        for name in ("min_temperature", "max_temperature")
    }
    rerun_df = extremes.estimate_extremes(
        Dataset(spark, str(folder)).series().withColumns(masked_cols), is_training
    )
    estimate_cols = ["est_min", "est_max"]
    np.testing.assert_allclose(
        table(rerun_df, "station_id", "obs_date")[estimate_cols],
        imputed[estimate_cols],
        atol=1e-9,
    )


def test_most_detected_step_changes_match_catalog_relocations(spark, data_root):
    data_dir = data_root / "sf0.1"
    step_changes = table(climate.station_steps(spark, str(data_dir)), "station_id")
    catalog = (
        run_sql(data_dir, catalog_sql.INGEST_STATIONS_QUOTED)
        .to_pandas()
        .dropna(subset="opened")
    )
    joined = step_changes.merge(catalog, on="station_id")
    is_close = (
        pd.to_datetime(joined.step_date) - pd.to_datetime(joined.opened)
    ).abs() <= pd.Timedelta(days=120)
    confirmed_count = len(joined[is_close].drop_duplicates(["station_id", "step_date"]))
    assert confirmed_count >= 25
    assert confirmed_count >= 0.75 * len(step_changes)


def test_leading_patterns_are_singular_vectors_of_weighted_anomalies(spark, folder):
    weighted_anomalies = run_sql(
        folder,
        f"""SELECT grid_lat, grid_lon, obs_date, avg(anomaly) * sqrt(cos(radians(grid_lat + 0.5))) AS value
        FROM ({climate_sql.LOCATED_SERIES}) JOIN ({climate_sql.DAILY_ANOMALIES}) USING (station_id, obs_date)
        GROUP BY grid_lat, grid_lon, obs_date""",
    ).to_pandas()
    matrix = (
        weighted_anomalies.pivot(
            index=["grid_lat", "grid_lon"], columns="obs_date", values="value"
        )
        .sort_index()
        .fillna(0)
    )
    modes = table(
        models.leading_anomaly_patterns(spark, str(folder)),
        "mode",
        "grid_lat",
        "grid_lon",
    )
    loadings = modes.loading.to_numpy().reshape(3, -1)
    explained = modes.groupby("mode").explained.first().to_numpy()
    variances = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-9)
    assert explained == pytest.approx(variances[:3] / variances.sum(), rel=1e-5)
    assert explained == pytest.approx(
        ((loadings @ matrix.to_numpy()) ** 2).sum(axis=1) / variances.sum(), rel=1e-9
    )


def test_zero_variance_patterns_are_omitted(spark):
    rows = [
        (0, lon, day, lon * sign)
        for lon in (0, 3, 4)
        for day, sign in zip(make_date_range(START_DATE, 2), (1.0, -1.0))
    ]
    modes_df = patterns.compute_leading_patterns(
        create_df(
            spark, "grid_lat int, grid_lon int, obs_date date, anomaly double", rows
        )
    )
    expected = [pytest.approx((1, loading, 1)) for loading in (0, 0.6, 0.8)]
    assert (
        collect_sorted_rows(modes_df.select("mode", F.abs("loading"), "explained"))
        == expected
    )


def test_held_out_stations_are_geolocated_from_weather_only(spark, folder):
    dataset = Dataset(spark, str(folder))
    is_test = col("station_id").try_cast("long") % 5 == 0
    estimates = table(models.locate_unknown_stations(spark, str(folder)), "station_id")
    known_locations = run_sql(
        folder,
        f"SELECT DISTINCT station_id, lat, lon FROM ({climate_sql.LOCATED_SERIES})",
    ).to_pandas()
    median_location = known_locations[known_locations.station_id.astype(int) % 5 > 0][
        ["lat", "lon"]
    ].median()
    test_set = estimates[estimates.role == "test"].merge(known_locations)
    baseline_error_m = np.median(
        [
            great_circle_distance_m(median_location, position)
            for position in zip(test_set.lat, test_set.lon)
        ]
    )
    assert len(test_set) >= 20 and test_set.error_m.median() <= baseline_error_m / 20
    assert estimates.est_lat.notna().all() and estimates.error_m.isna().equals(
        estimates.role == "unknown"
    )

    perturbed_df = dataset.stations().withColumn(
        "lat", when(is_test, -col("lat")).otherwise(col("lat"))
    )
    rerun = table(
        whereabouts.locate_by_weather(dataset.months(), perturbed_df, is_test),
        "station_id",
    )
    assert rerun.est_lat.to_numpy() == pytest.approx(estimates.est_lat.to_numpy())
