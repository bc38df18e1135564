"""Training tables and serving windows built from small series, including gaps and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aqicast.operators.features import rolling_stats_all_rows, training_table
from aqicast.operators.serving import dense_windows, recent_windows

D0 = dt.date(2024, 1, 1)


def series(spark, values, step_days=1, gap_after=None, key="A"):
    rows, day = [], D0
    for i, v in enumerate(values):
        rows.append((key, day, v))
        day += dt.timedelta(days=step_days)
        if gap_after is not None and i == gap_after:
            day += dt.timedelta(days=30)
    return spark.createDataFrame(rows, "county string, date date, aqi double")


@pytest.mark.parametrize("gap_after", [None, 3])
def test_eight_values_give_one_training_row(spark, gap_after):
    df = series(spark, [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0], gap_after=gap_after)
    rows = training_table(df, ["county"], "date").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["aqi"] == 80 and [r[f"aqi_lag_{i}"] for i in range(1, 8)] == [70, 60, 50, 40, 30, 20, 10]
    assert r["aqi_rolling_mean_7"] == pytest.approx(40.0)
    assert r["aqi_rolling_std_7"] == pytest.approx(21.602469, abs=1e-6)


def test_seven_values_give_no_training_row(spark):
    assert training_table(series(spark, [1.0] * 7), ["county"], "date").count() == 0


def test_null_day_drops_itself_and_the_next_seven(spark):
    values = [float(i) for i in range(1, 21)]
    values[9] = None
    rows = training_table(series(spark, values), ["county"], "date").collect()
    # rows 8, 9 (1-based) survive before the null at 10; 11..17 go; 18..20 survive
    assert sorted(r["aqi"] for r in rows) == [8.0, 9.0, 18.0, 19.0, 20.0]


def test_series_do_not_affect_each_other(spark):
    a = series(spark, [float(i) for i in range(10)], key="A")
    b = series(spark, [float(100 + i) for i in range(10)], key="B")
    both = training_table(a.unionByName(b), ["county"], "date")
    alone = training_table(a, ["county"], "date")
    assert both.filter(F.col("county") == "A").exceptAll(alone).count() == 0


def test_rolling_stats_keep_every_row(spark):
    df = series(spark, [float(i) for i in range(10)])
    rows = rolling_stats_all_rows(df, ["county"], "date").orderBy("date").collect()
    assert len(rows) == 10
    assert [r["n_prev"] for r in rows] == [0, 1, 2, 3, 4, 5, 6, 7, 7, 7]
    assert rows[6]["aqi_rolling_mean_7"] is None and rows[7]["aqi_rolling_mean_7"] == pytest.approx(3.0)


def test_sparse_and_dense_windows_agree(spark):
    days = [D0 + dt.timedelta(days=i) for i in range(20) if i not in (4, 5, 11)]
    daily = spark.createDataFrame([(1, d, float(i * 3)) for i, d in enumerate(days)], "site_id long, day date, aqi double")
    targets = spark.createDataFrame([(1, D0 + dt.timedelta(days=i)) for i in range(8, 20)], "site_id long, as_of date")
    sparse = recent_windows(targets, daily, ["site_id"]).select("site_id", F.col("as_of").alias("target_date"), "window")
    dense = dense_windows(daily, daily.select("site_id").distinct(), ["site_id"], D0 + dt.timedelta(days=8), D0 + dt.timedelta(days=19))
    assert sparse.count() == 12 and sparse.exceptAll(dense).count() == 0 and dense.exceptAll(sparse).count() == 0


def test_serving_with_sample_std_matches_training_without_gaps(spark):
    from aqicast.operators.serving import serving_features

    values = [float((i * 13) % 17 + 20) for i in range(15)]
    daily = spark.createDataFrame(
        [(1, D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)], "site_id long, day date, aqi double"
    )
    targets = spark.createDataFrame([(1, D0 + dt.timedelta(days=i)) for i in range(7, 15)], "site_id long, as_of date")
    served = serving_features(recent_windows(targets, daily, ["site_id"]), ["site_id"], ddof=1)
    trained = training_table(daily, ["site_id"], "day").drop("aqi").withColumnRenamed("day", "as_of")
    a = {r["as_of"]: r for r in served.collect()}
    b = {r["as_of"]: r for r in trained.collect()}
    assert sorted(a) == sorted(b) and len(a) == 8
    for day in a:
        for col in trained.columns[2:]:
            assert a[day][col] == pytest.approx(b[day][col], abs=1e-9)
