"""Cleaned observations, late corrections and ranks over partitions; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from aqicast.operators import cleaning
from aqicast.operators import readings as rops
from aqicast.operators.common import counted_before
from aqicast.operators.observations import OBSERVATION_COLUMNS
from aqicast.plans import corrections
from aqicast.sources.tables import Tables


def test_cleaning_again_changes_nothing_and_loses_no_row(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    row = t.observations.where("county = 'Alder' AND pm25 IS NOT NULL").limit(1)
    forms = [(" aLDER\t", "NORTH", "01/05/2024", None), ("Alder", "North", "2024-01-05", float("nan")), ("Alde", "North", "2024-01-05", 1.0)]
    forms += [("Alder", "North", "2024-02-30", 1.0), ("Alder", None, "2024-01-05", 1.0)]
    texts = spark.createDataFrame(forms, "county string, state string, obs_date string, daily_aqi double")
    raw = row.drop("county", "state", "obs_date", "daily_aqi").crossJoin(texts).select(*t.observations.columns)
    judged = cleaning.judged_observations(raw, t.counties)
    clean = cleaning.merged_repeats(judged)
    (only,) = clean.collect()
    assert (only.county, only.state, str(only.date), only.n_copies) == ("Alder", "North", "2024-01-05", 2)
    assert sorted(r.reason for r in judged.where("reason IS NOT NULL").collect()) == ["county", "county", "date"]
    again = clean.select(F.col("date").cast("string").alias("obs_date"), *OBSERVATION_COLUMNS)
    repeated = cleaning.merged_repeats(cleaning.judged_observations(again, t.counties))
    assert repeated.drop("n_copies").collect() == clean.drop("n_copies").collect()


def test_means_with_late_readings_take_one_shuffle_and_are_the_same_for_large_sites(spark, monkeypatch):
    offset = {1: dt.timedelta(0), 2: dt.timedelta(hours=9)}
    zones = spark.createDataFrame([(1, 1, "A", "UTC"), (2, 1, "A", "Asia/Tokyo")], "site_id long, county_id long, county_name string, tz string")
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 1 if i % 4 else 2, start + dt.timedelta(hours=i % 72), float(i % 9)) for i in range(400)]
    rows = [(*row, row[2] + dt.timedelta(hours=60 if row[0] % 10 == 0 else 1)) for row in rows]
    want: dict = {(1, None): (0, [], [2.0])}
    for _, site, ts, value, received in rows:
        day = (ts + offset[site]).date()
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc) - offset[site]
        late = received > end + dt.timedelta(hours=2)
        n_late, on_time, every = want.get((site, day), (0, [], []))
        want[site, day] = (n_late + late, on_time + [value] * (not late), [*every, value])
    # made-up rows without a site, instant, known site or usable value
    rows += [(500, None, start, 1.0, start), (501, 1, None, 2.0, start), (502, 3, start, 1.0, start)]
    rows += [(503, 1, start, None, start), (504, 1, start, float("nan"), start)]
    schema = "reading_id long, site_id long, ts timestamp, pm25 double, received_at timestamp"
    readings = spark.createDataFrame(rows + rows[:60] * 3 + rows[-5:], schema)
    means = rops.daily_means_with_late(readings, zones)
    assert means._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1

    def mean(values):
        return sum(values) / len(values) if values else None

    for rows_per_task in (rops.ROWS_PER_TASK, 150):  # with 150, site 1 is a large one
        monkeypatch.setattr(rops, "ROWS_PER_TASK", rows_per_task)
        got = {(r.site_id, r.day): (r.n_late, r.collected_pm25, r.mean_pm25) for r in rops.daily_means_with_late(readings, zones).collect()}
        assert got == {key: (n_late, mean(on_time), mean(every)) for key, (n_late, on_time, every) in want.items()}
    assert rops.daily_means_with_late(readings.limit(0), zones).isEmpty()


def test_ranks_across_partitions_match_a_plain_count(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 2), round(rng.random(), 1), rng.random() < 0.7) for _ in range(400)]
    table = spark.createDataFrame(rows, "h int, error double, is_past boolean")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = counted_before(table, "h", "error", "is_past", "rank").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for h in (1, 2):
        past = sorted(error for group, error, is_past in rows if group == h and is_past)
        assert sorted((r.rank, r.error) for r in got if r.h == h and r.is_past) == [(i + 1, e) for i, e in enumerate(past)]
        assert all(r.rank == sum(e < r.error for e in past) for r in got if r.h == h and not r.is_past)
