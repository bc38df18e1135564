"""Column functions: AQI scale and categories, dates, windows, the fixed forest and recursion."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aqicast.functions.aqi import aqi_category, concentration_to_aqi, truncate_aqi
from aqicast.functions.dates import day_end_epoch, day_start_epoch, forecast_dates, local_date, short_day_label, weekday_name
from aqicast.functions.window import fill_window, fixed_forest_on_window, recursive_forecast, window_features

AQI_CASES = [
    # lower bounds of each band
    (0.0, 0), (12.1, 51), (35.5, 101), (55.5, 151), (150.5, 201), (250.5, 301),
    # upper bounds
    (12.0, 50), (35.4, 100), (55.4, 150), (150.4, 200), (250.4, 300), (500.4, 500),
    # between bands: the upper band applies
    (12.05, 51), (35.45, 101), (55.45, 151), (150.45, 201), (250.45, 301),
    # inside a band
    (6.0, 25), (20.0, 68), (40.0, 112), (100.0, 174),
    # ties round to even
    (0.12, 0), (0.6, 2), (3.0, 12), (9.0, 38),
    # off the scale, including the sensor fault value
    (-1.0, -4), (500.5, 501), (999.9, 501),
    # missing
    (None, None), (float("nan"), None),
]


def test_concentration_to_aqi_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in AQI_CASES], "pm25 double")
    got = [r["aqi"] for r in df.select(concentration_to_aqi("pm25").alias("aqi")).collect()]
    assert got == [a for _, a in AQI_CASES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-5, max_value=600, allow_nan=False), min_size=2, max_size=40))
def test_aqi_never_falls_as_concentration_rises(spark, values):
    df = spark.createDataFrame([(v,) for v in sorted(values)], "pm25 double")
    got = [r[0] for r in df.select(concentration_to_aqi("pm25")).collect()]
    assert got == sorted(got)


def test_categories_use_truncated_aqi(spark):
    values = [50.9, 51.0, 100.9, 300.9, 301.0, 501.0, -3.0, None]
    df = spark.createDataFrame([(v,) for v in values], "aqi double")
    rows = df.select(truncate_aqi("aqi").alias("r"), aqi_category("aqi").alias("c")).collect()
    assert [r["r"] for r in rows] == [50, 51, 100, 300, 301, 501, -3, None]
    assert [r["c"]["category"] if r["c"] else None for r in rows] == [
        "Good", "Moderate", "Moderate", "Very Unhealthy", "Hazardous", "Hazardous", "Good", None,
    ]
    assert rows[1]["c"]["background"] == "#f7d44c" and rows[1]["c"]["text_colour"] == "yellow"


def test_local_day_and_bounds_follow_the_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 11, 3, 6, 30), "America/Los_Angeles", dt.date(2025, 3, 9))], "ts timestamp, tz string, d date"
    )
    row = df.select(
        local_date("ts", "tz").alias("day"),
        (day_end_epoch("d", "tz") - day_start_epoch("d", "tz")).alias("spring"),
        (day_end_epoch(F.lit(dt.date(2024, 11, 3)), "tz") - day_start_epoch(F.lit(dt.date(2024, 11, 3)), "tz")).alias("fall"),
    ).first()
    assert row["day"] == dt.date(2024, 11, 2)
    assert row["spring"] == 82_800 and row["fall"] == 90_000


def test_forecast_dates_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), 1), (dt.date(2025, 7, 3), 1)], "as_of date, h int")
    target, display = forecast_dates("as_of", "h")
    rows = df.select(target.alias("t"), display.alias("d"), weekday_name(display).alias("w"), short_day_label(display).alias("l")).collect()
    assert rows[0]["t"] == dt.date(2024, 1, 31) and rows[0]["d"] == dt.date(2024, 2, 1)
    assert rows[1]["w"] == "Friday" and rows[1]["l"] == "Jul 04"


def test_fill_window_uses_only_the_window(spark):
    df = spark.createDataFrame([([None, None, 30.0, None, 0.0, None, 80.0],)], "w array<double>")
    assert df.select(fill_window(F.col("w"))).first()[0] == [50.0, 50.0, 30.0, 30.0, 0.0, 0.0, 80.0]


def test_serving_features_population_std(spark):
    df = spark.createDataFrame([([10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0],)], "w array<double>")
    f = window_features(F.col("w"))
    row = df.select(*[v.alias(k) for k, v in f.items()]).first()
    assert [row[f"lag_{i}"] for i in range(1, 8)] == [70.0, 60.0, 50.0, 40.0, 30.0, 20.0, 10.0]
    assert row["mean"] == pytest.approx(40.0) and row["std"] == pytest.approx(20.0)


FORECASTS = [
    ([10, 20, 30, 40, 50, 60, 70], 0, [55.0] * 7),
    ([30, 30, 30, 30, 30, 180, 260], 0, [120.0, 111.6667, 111.6667] + [121.6667] * 4),
    ([150] * 7, 0, [141.6667] * 7),
]


@pytest.mark.parametrize("seed,ddof,expected", FORECASTS)
def test_recursive_fixed_forest_forecast(spark, seed, ddof, expected):
    df = spark.createDataFrame([([float(v) for v in seed], 7)], "w array<double>, horizon int")
    got = df.select(recursive_forecast(F.col("w"), F.col("horizon"))).first()[0]
    assert [round(v, 4) for v in got] == expected


def test_sample_std_serving_matches_training_variant(spark):
    df = spark.createDataFrame([([10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0], 7)], "w array<double>, horizon int")
    got = df.select(
        recursive_forecast(F.col("w"), F.col("horizon"), lambda w: fixed_forest_on_window(w, 7, 1))
    ).first()[0]
    assert [round(v, 4) for v in got] == [65.0] + [55.0] * 6
    assert not any(math.isnan(v) for v in got)


def test_local_days_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(local_date(F.timestamp_seconds(F.lit(1730615400)), F.lit("America/Denver")).alias("day")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.day == dt.date(2024, 11, 3)  # 06:30 UTC is 00:30 in Denver
