"""Streaming jobs on landed files: exactly-once ingest across a restart, day close equals batch."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from aqicast.operators.readings import site_zones
from aqicast.sources.tables import Tables
from aqicast.streaming import readings as stream


def land(df, folder, cut):
    df.filter(F.col("received_at") < F.lit(cut)).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_survives_restart_and_drops_repeats(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="ingest-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    readings = Tables(spark, tiny_dir).hourly_readings
    cut = "2024-11-05 00:00:00"
    readings.filter(F.col("received_at") < F.lit(cut)).coalesce(1).write.mode("append").parquet(landing)
    stream.start_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    # the second delivery repeats a few rows of the first one
    rest = readings.filter(F.col("received_at") >= F.lit(cut)).unionByName(readings.limit(20))
    rest.coalesce(1).write.mode("append").parquet(landing)
    stream.start_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    stream.start_ingest(spark, landing, table, ckpt).awaitTermination()
    got = stream.read_ingested(spark, table)
    want = readings.dropDuplicates(["reading_id"])
    assert got.count() == want.count() == got.select("reading_id").distinct().count()


def test_ingest_writes_one_small_file_a_day_and_keeps_rows_without_values(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="ingest-files-"), "table")
    start = dt.datetime(2024, 11, 1)
    # made-up readings: each delivered twice, some without a site, county, instant or value
    rows = [(i, None if i % 7 == 0 else 1, None if i % 5 == 0 else "X", start + dt.timedelta(hours=i), None if i % 3 == 0 else 4.0, None, start)
            for i in range(240)]
    rows.append((240, 1, "X", None, 4.0, None, start))
    readings = spark.createDataFrame(rows + rows, stream.READINGS_SCHEMA)
    handle = stream.ingest_batch(table)
    handle(readings, 0)
    handle(readings.filter("ts IS NOT NULL"), 1)
    got = stream.read_ingested(spark, table)
    assert got.exceptAll(readings.distinct()).isEmpty() and got.count() == len(rows)
    assert len(got.inputFiles()) == 11


def test_day_close_stream_equals_batch(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="close-")
    landing, state, ckpt = (os.path.join(root, p) for p in ("landing", "state", "ckpt"))
    t = Tables(spark, tiny_dir)
    zones = site_zones(t.monitor_sites, t.counties)
    readings = t.hourly_readings
    for cut in ("2024-11-03", "2024-11-06", "2024-11-09", "2024-12-31"):
        part = readings.filter(F.col("received_at") < F.lit(cut))
        if cut != "2024-11-03":
            part = part.filter(F.col("received_at") >= F.lit(prev))
        part.coalesce(1).write.mode("append").parquet(landing)
        stream.start_day_close(spark, landing, zones, state, ckpt, max_files_per_trigger=1).awaitTermination()
        prev = cut
    streamed = stream.read_closed_days(spark, state)
    batch = stream.closed_days_batch(readings, zones)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0
    dropped = stream.dropped_readings(readings, zones).collect()
    assert sorted((r["site_id"], r["n_dropped"]) for r in dropped) == [(10, 1), (20, 1)]


def test_first_arrivals_match_a_plain_version_and_order_instants_by_day(spark):
    start, rng = dt.datetime(2024, 1, 1), random.Random(3)

    def instant() -> dt.datetime:
        return start + dt.timedelta(seconds=rng.randrange(6 * 86400))

    rows = [(instant(), instant()) for _ in range(300)]
    marks = [instant() for _ in range(60)] + [rows[0][0], start, start + dt.timedelta(days=9)]
    arrivals = stream.first_arrival_after(
        spark.createDataFrame(rows, "ts timestamp, received_at timestamp"), spark.createDataFrame([(m,) for m in marks], "threshold timestamp")
    )
    want = [(m, min((at for ts, at in rows if ts >= m), default=None)) for m in marks]
    assert sorted(map(str, (tuple(r) for r in arrivals.collect()))) == sorted(map(str, want))
    plan = arrivals._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "_at#" in line]
    assert windows and all("[_day#" in line for line in windows)


def test_closing_instants_cover_every_local_day_and_repeats_are_removed_once(spark):
    names = ["Pacific/Kiritimati", "Pacific/Pago_Pago", "America/Denver", "UTC"]
    zones = spark.createDataFrame(list(enumerate(names)), "site_id long, tz string")
    start, rng = dt.datetime(2024, 11, 2, tzinfo=dt.timezone.utc), random.Random(5)
    # made-up readings around the end of daylight saving, received up to two days later
    rows = [(i, i % 4, start + dt.timedelta(minutes=rng.randrange(4320)), 5.0) for i in range(200)]
    rows = [(*row, row[2] + dt.timedelta(minutes=rng.randrange(2880))) for row in rows]
    readings = spark.createDataFrame(rows, "reading_id long, site_id long, ts timestamp, pm25 double, received_at timestamp")
    decided = stream.mark_arrivals(readings, zones)
    counted = {r["reading_id"]: (r["day"], r["counted"]) for r in decided.collect()}
    for reading_id, site_id, ts, _, received_at in rows:
        zone = ZoneInfo(names[site_id])
        day = ts.astimezone(zone).date()
        limit = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), zone).astimezone(dt.timezone.utc) + dt.timedelta(hours=2)
        assert counted[reading_id] == (day, not any(r[2] >= limit and r[4] < received_at for r in rows))
    assert decided._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [reading_id#") == 1


def test_arrivals_are_decided_in_one_pass_and_rows_without_an_instant_stay(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    zones = site_zones(t.monitor_sites, t.counties)
    readings = t.hourly_readings.select("reading_id", "site_id", "ts", "pm25", "received_at")
    decided = stream.mark_arrivals(readings, zones)
    assert decided._jdf.queryExecution().optimizedPlan().toString().count("Relation [reading_id#") == 1
    # a made-up reading without an instant, delivered twice: it lies on no day, so it can't be too late
    odd = spark.createDataFrame([(-1, 10, None, 5.0, dt.datetime(2024, 11, 2))] * 2, readings.schema)
    rows = stream.mark_arrivals(readings.unionByName(odd), zones)
    assert [(r["day"], r["counted"]) for r in rows.filter("reading_id = -1").collect()] == [(None, True)]
    assert sorted(map(str, rows.filter("reading_id > 0").collect())) == sorted(map(str, decided.collect()))
    assert stream.mark_arrivals(readings.limit(0), zones).isEmpty()


def test_watermarked_close_matches_exact_close_without_late_rows(spark):
    root = tempfile.mkdtemp(prefix="wm-")
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    zones = spark.createDataFrame([(1, "America/Denver"), (2, "America/Denver")], "site_id long, tz string")
    start = dt.datetime(2024, 11, 1, 6, 0)
    # made-up readings, each received right after its hour, one repeated delivery
    rows = [(i * 10 + s, s, start + dt.timedelta(hours=i), float(5 + (i % 7) + s), start + dt.timedelta(hours=i, minutes=5))
            for i in range(24 * 6) for s in (1, 2)]
    rows.append(rows[30])
    readings = spark.createDataFrame(rows, "reading_id long, site_id long, ts timestamp, pm25 double, received_at timestamp")
    for day in range(6):
        lo, hi = start + dt.timedelta(days=day), start + dt.timedelta(days=day + 1)
        readings.filter((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi))).withColumn(
            "county", F.lit("X")).withColumn("pm10", F.lit(None).cast("double")).select(*stream.READING_COLUMNS).coalesce(1).write.mode(
            "append").parquet(landing)
    stream.start_watermarked_day_close(spark, landing, zones, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {(r["site_id"], r["day"]): r for r in spark.read.parquet(table).collect()}
    exact = {(r["site_id"], r["day"]): r for r in stream.closed_days_batch(readings, zones).collect()}
    assert got and set(got) <= set(exact)
    for key, row in got.items():
        assert row["n_readings"] == exact[key]["n_readings"] and row["aqi"] == exact[key]["aqi"]
