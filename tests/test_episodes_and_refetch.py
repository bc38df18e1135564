"""Pollution episodes, requests to repeat, and held-out forecast errors on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from aqicast.operators.observations import unhealthy_episodes
from aqicast.plans import observations, payloads, readings


def day(n: int) -> dt.date:
    return dt.date(2024, 9, n)


def test_episodes_end_at_healthy_and_missing_days(spark):
    values = [("A", 1, 100.9), ("A", 2, 101.0), ("A", 3, 180.0), ("A", 5, 180.0), ("A", 6, 180.0), ("A", 7, None), ("A", 8, 150.0),
              ("A", 9, float("nan")), ("A ", 4, 500.0), ("B", 1, 40.0)]
    series = spark.createDataFrame([(c, day(d), v) for c, d, v in values], "county string, date date, aqi double")
    got = sorted(tuple(r) for r in unhealthy_episodes(series).collect())
    assert got == [
        ("A", day(2), day(3), 2, 140.5, 180.0, day(3)),
        ("A", day(5), day(6), 2, 180.0, 180.0, day(5)),
        ("A", day(8), day(8), 1, 150.0, 150.0, day(8)),
        ("A ", day(4), day(4), 1, 500.0, 500.0, day(4)),
    ]


def test_episode_days_are_the_unhealthy_days(spark, sf001):
    episodes = observations.smoke_episodes(spark, sf001).groupBy("county").sum("n_days").collect()
    unhealthy = observations.county_category_days(spark, sf001).filter("category not in ('Good', 'Moderate')")
    assert {tuple(r) for r in episodes} == {tuple(r) for r in unhealthy.groupBy("county").sum("n_days").collect()} != set()


def test_refetch_lists_days_without_a_mean(spark, tiny_dir):
    rows = {(r["site_id"], r["day"]): r for r in payloads.responses_to_refetch(spark, tiny_dir).collect()}
    # one site has stored responses; those of two days give a mean
    assert len(rows) == 91 - 2 and {site for site, _ in rows} == {10}
    november = {d: rows.get((10, dt.date(2024, 11, d))) for d in range(1, 7)}
    assert {d: (r["n_tries"], r["last_status"]) for d, r in november.items() if r} == {
        2: (1, 200), 3: (1, 200), 4: (1, 200), 6: (0, None)
    }
    bounds = readings.day_request_bounds(spark, tiny_dir).filter("site_id = 10").collect()
    expected = {r["day"]: (r["start_epoch"], r["end_epoch"]) for r in bounds}
    assert all((r["start_epoch"], r["end_epoch"]) == expected[d] for (_, d), r in rows.items())
