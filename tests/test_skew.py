"""Hot keys: one reading delivered thousands of times and one site holding most rows stay exact."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from aqicast.operators import common
from aqicast.operators.features import training_table
from aqicast.operators.readings import reading_quality, site_daily_mean_pm25


@pytest.fixture(scope="module")
def hot(spark):
    zones = spark.createDataFrame(
        [(1, 1, "A", "UTC"), (2, 1, "A", "UTC")], "site_id long, county_id long, county_name string, tz string"
    )
    start = dt.datetime(2024, 1, 1)
    # made-up readings: site 1 holds almost all rows; reading 1 arrives 5,000 times
    rows = [(1, 1, start, 10.0, start)] * 5000
    rows += [(100 + h, 1, start + dt.timedelta(hours=h), 20.0, start) for h in range(1, 48)]
    rows += [(900, 2, start, 30.0, start)]
    readings = spark.createDataFrame(rows, "reading_id long, site_id long, ts timestamp, pm25 double, received_at timestamp")
    return readings.repartition(8), zones


def test_partitions_grow_with_the_readings(hot, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    plan = site_daily_mean_pm25(*hot)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[reading_id#\d+L\], 51\b", plan)


def test_copies_count_once(spark, hot):
    readings, zones = hot
    daily = {(r["site_id"], r["day"].day): r for r in site_daily_mean_pm25(readings, zones).collect()}
    assert daily[(1, 1)]["n_readings"] == 24
    assert daily[(1, 1)]["mean_pm25"] == pytest.approx((10.0 + 23 * 20.0) / 24)
    assert daily[(2, 1)]["n_readings"] == 1
    quality = {(r["site_id"], r["day"].day): r for r in reading_quality(readings, zones).collect()}
    assert quality[(1, 1)]["n_rows"] == 5023 and quality[(1, 1)]["n_distinct"] == 24


def test_daily_means_spread_readings_before_they_group_them(spark, hot):
    plan = site_daily_mean_pm25(*hot)._jdf.queryExecution().optimizedPlan().toString()
    by_id = plan.index("Aggregate [reading_id")
    assert "RepartitionByExpression [reading_id" in plan[by_id:]


def test_features_ignore_the_current_and_later_rows(spark):
    base = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i % 9) * 7) for i in range(20)]
    changed = base[:15] + [(d, v + 1000.0) for d, v in base[15:]]

    def table(rows):
        df = spark.createDataFrame([("A", d, v) for d, v in rows], "county string, date date, aqi double")
        return training_table(df, ["county"], "date").drop("aqi")

    a = table(base).filter(F.col("date") <= F.lit(base[15][0]))
    b = table(changed).filter(F.col("date") <= F.lit(base[15][0]))
    assert a.count() == 9 and a.exceptAll(b).count() == 0


def test_exact_mean_survives_absurd_values(spark):
    from aqicast.operators.common import exact_mean

    df = spark.createDataFrame([(1, 1e30), (1, 2.0), (2, 0.1), (2, 0.2), (3, None)], "k int, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert got[1] == pytest.approx(5e29)
    assert got[2] == 0.15000000000000002 or got[2] == pytest.approx(0.15)
    assert got[3] is None


def test_large_wanted_sets_give_the_same_daily_values(spark, tiny_dir, monkeypatch):
    from aqicast.operators import readings as reading_ops
    from aqicast.sources.tables import Tables

    t = Tables(spark, tiny_dir)
    zones = reading_ops.site_zones(t.monitor_sites, t.counties)
    wanted = spark.createDataFrame(
        [(10, dt.date(2024, 11, d)) for d in (2, 3, 5)] + [(20, dt.date(2024, 11, 4)), (20, dt.date(2024, 12, 1))],
        "site_id long, day date",
    )
    small = reading_ops.site_daily_aqi(t.hourly_readings, zones, wanted).collect()
    monkeypatch.setattr(reading_ops, "BROADCAST_MAX_ROWS", 1)
    large = reading_ops.site_daily_aqi(t.hourly_readings, zones, wanted).collect()
    assert sorted(small) == sorted(large)
    assert sorted((r["site_id"], r["day"].day) for r in small) == [(10, 2), (10, 3), (10, 5), (20, 4)]
