"""Tests that models are accurate on held-out data, free of data leakage, and independent of row order and partitioning."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, when, xxhash64

from skyledger.functions.time import timestamp_lit
from skyledger.models import anomalies, bias_correction, curves, next_day, zones
from skyledger.queries import models as model_queries
from skyledger.sources.inputs import Inputs
from tests.builders import NOON, at, make_df, hours, reading, station_record, slot
from tests.support import assert_same_rows, to_tuples

TEMPERATURE_CUTOFF = date(2025, 2, 20)
RAIN_CUTOFF = date(2024, 7, 1)
FORECAST_CUTOFF = at("2025-03-10")
CLIMATE_SCHEMA = "station_id STRING, mean_temperature DOUBLE, temperature_spread DOUBLE, mean_range DOUBLE"


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    return Inputs(spark, sample_dir)


def perturb_rows(df, column, condition, value):
    """Replace non-null values of `column` with `value` where `condition` holds, then repartition."""
    return df.withColumn(
        column, when(condition, value + 0 * col(column)).otherwise(col(column))
    ).repartition(5)


def test_next_day_temperature_beats_persistence_baseline_without_leakage(spark, inputs):
    predictions_df = model_queries.next_day_temperature_model(
        spark, inputs.folder, TEMPERATURE_CUTOFF
    )
    pdf = predictions_df.toPandas()
    mae = (pdf.predicted_temperature - pdf.actual_temperature).abs().mean()
    assert (
        len(pdf) >= 400
        and mae
        <= 0.95 * (pdf.previous_temperature - pdf.actual_temperature).abs().mean()
    )

    perturbed_df = perturb_rows(
        inputs.readings(),
        "temperature",
        col("dt") >= timestamp_lit(at("2025-03-01")),
        0.0,
    )
    rerun_df = next_day.predict_next_day_temperatures(perturbed_df, TEMPERATURE_CUTOFF)
    expected_df, actual_df = (
        df.where("date <= '2025-03-01'").drop("actual_temperature")
        for df in (predictions_df, rerun_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_next_day_rain_beats_base_rate_without_leakage(spark, inputs):
    predictions_df = model_queries.next_day_rain_model(
        spark, inputs.folder, RAIN_CUTOFF
    )
    pdf = predictions_df.toPandas()
    train_df = inputs.records().where(f"datatype = 'PRCP' AND date < '{RAIN_CUTOFF}'")
    base_rate = train_df.agg(avg((col("value") >= 1).cast("int"))).first()[0]
    assert len(pdf) >= 2000 and pdf.wet_probability.between(0, 1).all()
    assert ((pdf.wet_probability - pdf.is_wet) ** 2).mean() <= 0.95 * (
        (base_rate - pdf.is_wet) ** 2
    ).mean()

    rerun_df = next_day.predict_next_day_rain(
        perturb_rows(inputs.records(), "value", col("date") >= "2024-09-01", 50.0),
        RAIN_CUTOFF,
    )
    expected_df, actual_df = (
        df.where("date <= '2024-09-01'").drop("is_wet")
        for df in (predictions_df, rerun_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_bias_correction_beats_raw_forecasts_without_leakage(spark, inputs):
    corrections_df = model_queries.forecast_bias_correction(
        spark, inputs.folder, FORECAST_CUTOFF
    )
    pdf = corrections_df.toPandas()
    holdout_filter = f"forecast_time >= '{FORECAST_CUTOFF}' AND extracted_at <= forecast_time AND temperature IS NOT NULL"
    assert (
        len(pdf)
        == inputs.table("weather_forecast").where(holdout_filter).distinct().count()
    )
    assert np.isfinite(pdf.corrected_temperature).all()
    pdf = pdf.dropna()
    mae = (pdf.corrected_temperature - pdf.observed_temperature).abs().mean()
    assert (
        len(pdf) >= 1000
        and mae <= 0.85 * (pdf.raw_temperature - pdf.observed_temperature).abs().mean()
    )

    perturbed_df = perturb_rows(
        inputs.readings(),
        "temperature",
        col("dt") >= timestamp_lit(FORECAST_CUTOFF),
        0.0,
    )
    rerun_df = bias_correction.correct_forecasts(
        inputs.issues(), perturbed_df, FORECAST_CUTOFF
    )
    assert_same_rows(
        rerun_df.drop("observed_temperature"),
        corrections_df.drop("observed_temperature"),
    )


def test_models_fall_back_to_baselines_without_training_data(spark):
    readings_df = make_df(
        spark,
        "weather_current",
        [reading(NOON - hours(24), temperature=3.0), reading()],
    )
    assert to_tuples(
        next_day.predict_next_day_temperatures(readings_df, TEMPERATURE_CUTOFF),
        "predicted_temperature",
    ) == [(3.0,)]
    records_df = make_df(
        spark,
        "climate_data",
        [station_record(date(2025, 3, day), "PRCP", 5.0) for day in (1, 2, 4)],
    )
    assert to_tuples(
        next_day.predict_next_day_rain(records_df, RAIN_CUTOFF), "wet_probability"
    ) == [(0.5,)]
    forecasts_df = make_df(
        spark, "weather_forecast", [slot(), slot(site=2, city_name=None)]
    )
    corrections_df = bias_correction.correct_forecasts(
        forecasts_df, readings_df, FORECAST_CUTOFF
    )
    assert_same_rows(
        corrections_df.select("observed_temperature", "corrected_temperature"),
        [(10.0, 11.0), (None, 11.0)],
    )


@pytest.mark.parametrize("amount", [0.0, 5.0])
def test_next_day_models_fit_constant_series(spark, amount):
    days = [date(2025, 3, day) for day in range(1, 9)]
    records_df = make_df(
        spark, "climate_data", [station_record(day, "PRCP", amount) for day in days]
    )
    assert next_day.predict_next_day_rain(
        records_df, days[-1]
    ).first().wet_probability == pytest.approx(amount / 5, abs=0.1)
    readings_df = make_df(
        spark,
        "weather_current",
        [reading(at(str(day)), temperature=amount) for day in days],
    )
    assert next_day.predict_next_day_temperatures(
        readings_df, days[-1]
    ).first().predicted_temperature == pytest.approx(amount)


@pytest.mark.parametrize("day_count", [3, 9])
def test_next_day_temperature_fits_linear_trend(spark, day_count):
    rows = [
        reading(NOON - hours(24 * days_ago), temperature=20.0 - days_ago)
        for days_ago in range(day_count)
    ]
    prediction = next_day.predict_next_day_temperatures(
        make_df(spark, "weather_current", rows), NOON.date()
    ).first()
    assert prediction.predicted_temperature == pytest.approx(20.0, abs=1.0)


def test_seasonal_model_recovers_annual_sinusoid(spark):
    def compute_tmax(day):
        angle = math.tau * (day - date(1970, 1, 1)).days / 365.25
        return 12 + 7 * math.sin(angle) - 3 * math.cos(angle)

    train_dates = [NOON.date() - timedelta(days=days_ago) for days_ago in range(1, 366)]
    rows = [station_record(day, "TMAX", compute_tmax(day)) for day in train_dates] + [
        station_record(day, "TMAX", 1.0, "Short") for day in train_dates[1:]
    ]
    rows.append(station_record(NOON.date(), "TMAX", 99.0))
    predictions = curves.predict_seasonal_maxima(
        make_df(spark, "climate_data", rows), NOON.date()
    ).collect()
    assert len(predictions) == 30 and predictions[0].rmse == pytest.approx(0, abs=1e-5)
    assert [row.predicted_tmax for row in predictions] == pytest.approx(
        [compute_tmax(row.date) for row in predictions]
    )


def test_exponential_smoothing_breaks_ties_by_smallest_alpha(spark):
    series = {"Flat": [4.0, 4.0, 4.0], "Jump": [0.0, 10.0, 10.0], "Single": [1.0]}
    rows = [
        (date(2025, 3, 1 + 2 * n), name, "XA", value)
        for name in series
        for n, value in enumerate(series[name])
    ]
    temperatures_df = make_df(
        spark,
        "date DATE, city_name STRING, country_code STRING, avg_temperature DOUBLE",
        rows[::-1],
    )
    forecasts_df = curves.forecast_exponential_smoothing(temperatures_df).select(
        "city_name", "alpha", "rmse", "forecast_temperature"
    )
    assert_same_rows(
        forecasts_df, [("Flat", 0.1, 0.0, 4.0), ("Jump", 0.9, math.sqrt(101 / 2), 9.9)]
    )


def test_climate_zone_clusters_are_compact_converged_and_deterministic(spark, inputs):
    zones_df = model_queries.climate_zones(spark, inputs.folder)
    pdf = zones_df.toPandas()
    features = pdf[list(zones.FEATURES)]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(pdf.zone).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        set(pdf.zone) <= set(range(6))
        and centroids.mean_temperature.is_monotonic_increasing
    )
    assert (centroids.index[squared_distances.argmin(axis=1)] == pdf.zone).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.45 * (scaled_features**2).to_numpy().sum()
    )
    assert_same_rows(
        zones.assign_climate_zones(
            zones_df.drop("zone").orderBy("mean_range").repartition(3)
        ),
        zones_df,
    )


@pytest.mark.parametrize(
    ("temperatures", "expected"),
    [([5.0], [0]), ([5.0] * 3, [0] * 3), ([9.0, 5.0, 9.0], [1, 0, 1])],
)
def test_climate_zones_handle_few_or_identical_stations(spark, temperatures, expected):
    climates_df = make_df(
        spark,
        CLIMATE_SCHEMA,
        [(f"S{n}", value, 1.0, 2.0) for n, value in enumerate(temperatures)],
    )
    assert [
        row.zone
        for row in zones.assign_climate_zones(climates_df)
        .orderBy("station_id")
        .collect()
    ] == expected


def test_station_climate_requires_enough_days_with_tmin_and_tmax(spark):
    days = [date(2025, 1, day) for day in range(1, 32)]
    rows = [
        station_record(day, "TMAX", 10.0 + 4 * (day.day % 2), station)
        for day in days
        for station in ("S1", "S2")
    ]
    rows += [station_record(day, "TMIN", 0.0) for day in days[1:]] + [
        station_record(day, "TMIN", 0.0, "S2") for day in days[2:]
    ]
    climates_df = zones.compute_station_climates(make_df(spark, "climate_data", rows))
    assert_same_rows(climates_df, [("S1", 6.0, math.sqrt(30 / 29), 12.0)])


def test_injected_anomalies_score_higher_than_real_readings(inputs):
    # Inject synthetic anomalies: add 20 °C to 1% of readings, which leaves most of them within the plausible range.
    is_injected = (pmod(xxhash64("id", "dt"), lit(100)) == 0) & col(
        "temperature"
    ).isNotNull()
    readings_df = inputs.readings().withColumn(
        "temperature", col("temperature") + when(is_injected, 20).otherwise(0)
    )
    scores_pdf = (
        anomalies.score_readings(readings_df)
        .withColumn("is_planted", is_injected)
        .toPandas()
    )
    injected_pdf = scores_pdf[scores_pdf.is_planted]
    real_pdf = scores_pdf[~scores_pdf.is_planted]
    assert (
        len(scores_pdf) == readings_df.count()
        and np.isfinite(scores_pdf.anomaly_score).all()
    )
    assert (
        injected_pdf.anomaly_score > real_pdf.anomaly_score.quantile(0.97)
    ).mean() > 0.9
    assert (injected_pdf.leading_measure == "temperature").mean() > 0.9
    assert (
        real_pdf.is_anomaly.mean() < 0.02
        and real_pdf[real_pdf.temperature > 200].is_anomaly.all()
    )


def test_regional_cold_snap_is_less_anomalous_than_isolated_one(spark):
    rng, rows = Random(4), []
    for day in range(120):
        regional_offset = {10: -12.0, 20: 0.0}.get(day, rng.gauss(0, 4))
        for site_id in range(6):
            temperature = (
                10
                + regional_offset
                + rng.gauss(0, 0.5)
                - (12 if (day, site_id) == (20, 0) else 0)
            )
            rows.append(
                reading(
                    NOON - hours(24 * day),
                    id=site_id,
                    latitude=51 + site_id / 10,
                    temperature=temperature,
                )
            )
    scores = (
        anomalies.score_readings(make_df(spark, "weather_current", rows))
        .where("id = 0")
        .collect()
    )
    regional_row, isolated_row = (
        next(row for row in scores if row.dt == NOON - hours(24 * day))
        for day in (10, 20)
    )
    assert (
        isolated_row.is_anomaly
        and not regional_row.is_anomaly
        and isolated_row.anomaly_score > 4 * regional_row.anomaly_score
    )
