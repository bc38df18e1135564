"""Small public helpers: window slide, full windows, timestamps, ordering, first-write and actuals filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aqicast.functions.dates import previous_day, timestamp_text
from aqicast.functions.window import slide_window
from aqicast.operators.observations import observation_keys
from aqicast.operators.predictions import new_days_only, sort_by_date, valid_actuals
from aqicast.operators.serving import full_windows


def test_slide_window_drops_oldest(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0],)], "w array<double>")
    assert df.select(slide_window(F.col("w"), F.lit(8))).first()[0] == [2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]


def test_full_windows_and_dates(spark):
    df = spark.createDataFrame(
        [([1.0] * 7, dt.datetime(2025, 7, 4, 6, 30)), ([1.0] * 6, dt.datetime(2025, 7, 4, 6, 30))],
        "window array<double>, ts timestamp",
    )
    assert full_windows(df).count() == 1
    row = df.select(timestamp_text("ts").alias("t"), previous_day("ts").alias("d")).first()
    assert row["t"] == "2025-07-04 06:30:00" and row["d"] == dt.date(2025, 7, 3)


def test_new_days_only_and_zero_actuals(spark):
    log = spark.createDataFrame([(1, dt.date(2024, 1, 2))], "site_id long, target_date date")
    cand = spark.createDataFrame([(1, dt.date(2024, 1, d)) for d in (1, 2, 3)], "site_id long, target_date date")
    assert sorted(r["target_date"].day for r in new_days_only(cand, log).collect()) == [1, 3]
    actuals = spark.createDataFrame([(0,), (12,), (None,)], "aqi int")
    assert sorted(r["aqi"] for r in valid_actuals(actuals).collect()) == [0, 12]
    assert [r["aqi"] for r in valid_actuals(actuals, drop_zero=True).collect()] == [12]


def test_observation_keys_and_ordering(spark):
    typed = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2)), ("A", dt.date(2024, 1, 2)), (None, dt.date(2024, 1, 1)), ("B", dt.date(2024, 1, 1))],
        "site_code string, date date",
    )
    assert sorted((r["site_code"], r["date"].day) for r in observation_keys(typed).collect()) == [("A", 2), ("B", 1)]
    ordered = sort_by_date(typed.filter(F.col("site_code").isNotNull()), ["site_code"]).collect()
    assert [(r["site_code"], r["date"].day) for r in ordered] == [("A", 2), ("A", 2), ("B", 1)]


def test_dense_numbering_across_partitions(spark):
    from aqicast.operators.common import number_rows

    df = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("site_id"), F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 400).cast("int")).alias("target_date")
    ).repartition(16)
    rows = number_rows(df, ["target_date", "site_id"], 100, "seq").collect()
    seqs = sorted(r["seq"] for r in rows)
    assert seqs == list(range(101, 5101))
    ordered = sorted(rows, key=lambda r: r["seq"])
    keys = [(r["target_date"], r["site_id"]) for r in ordered]
    assert keys == sorted(keys)
