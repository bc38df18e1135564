"""Observations load and checks, CSV round trips, service responses, prediction-log operators."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from aqicast.operators import observations as obs
from aqicast.operators.predictions import compare_predictions, first_writes
from aqicast.plans import observations as obs_jobs
from aqicast.plans import payloads as payload_jobs
from aqicast.plans import predictions as log_jobs
from aqicast.sources import payloads
from aqicast.sources.tables import Tables


def test_date_forms_and_quarantine(spark, tiny_dir):
    raw = Tables(spark, tiny_dir).observations
    typed = obs.typed_observations(raw)
    quarantined = obs.quarantined_observations(raw)
    assert typed.count() + quarantined.count() == raw.count()
    dates = sorted({r["date"] for r in typed.collect()})
    assert dates == [dt.date(2024, 11, 3), dt.date(2024, 11, 4), dt.date(2024, 11, 5)]
    bad = {r["obs_date"]: r["n_rows"] for r in obs.bad_date_texts(raw).collect()}
    assert bad == {"2024-02-30": 1, "N/A": 1}


def test_strict_load_names_bad_dates(spark, tiny_dir):
    with pytest.raises(obs.BadObservationDates, match="2024-02-30"):
        obs.strict_typed_observations(Tables(spark, tiny_dir).observations)


def test_county_series_keeps_labels_as_stored(spark, tiny_dir):
    rows = {(r["county"], r["date"]): r for r in obs_jobs.county_daily_mean_aqi(spark, tiny_dir).collect()}
    assert rows[("Alder", dt.date(2024, 11, 3))]["aqi"] == pytest.approx(42.0)
    assert rows[("Alder", dt.date(2024, 11, 4))]["aqi"] is None
    assert rows[("Alder ", dt.date(2024, 11, 4))]["aqi"] == pytest.approx(41.0)


def test_duplicates_counted(spark, tiny_dir):
    rows = obs_jobs.observation_duplicates(spark, tiny_dir).collect()
    assert [(r["county"], r["copies"]) for r in rows] == [("Birch", 2)]


def test_prediction_log_csv_round_trip(spark, tiny_dir):
    folder = os.path.join(tempfile.mkdtemp(prefix="log-csv-"), "out")
    rows = log_jobs.export_prediction_log_csv(spark, tiny_dir, folder).collect()
    log = {r["log_seq"]: r for r in Tables(spark, tiny_dir).prediction_log.collect()}
    assert len(rows) == len(log)
    for r in rows:
        assert r["predicted_aqi"] == log[r["log_seq"]]["predicted_aqi"]
        assert r["date"] == log[r["log_seq"]]["target_date"].isoformat()
    assert {"site_id=10", "site_id=20"} <= set(os.listdir(folder))


def test_payload_values_and_reasons(spark, tiny_dir):
    daily = {r["request_date"].day: r for r in payload_jobs.payload_daily_aqi(spark, tiny_dir).collect()}
    assert daily[1]["mean_pm25"] == pytest.approx(3.0) and daily[1]["n_values"] == 2
    assert daily[2]["mean_pm25"] is None and daily[3]["mean_pm25"] is None and daily[4]["mean_pm25"] is None
    assert daily[5]["payload_id"] == 6 and daily[5]["mean_pm25"] == pytest.approx(15.0)
    reasons = {r["reason"]: r["n_payloads"] for r in payloads.reason_counts(Tables(spark, tiny_dir).pollution_payloads).collect()}
    assert reasons == {"usable": 2, "empty": 2, "unparseable": 1, "failed": 1}
    entries = payload_jobs.ingest_payloads(spark, tiny_dir)
    assert entries.filter(F.col("pos").isNull()).count() == 4
    assert entries.filter(F.col("payload_id") == 6).count() == 3


def test_first_write_wins_and_pairs_repeat(spark):
    log = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 2), 10.0, "a", None), (2, 1, dt.date(2024, 1, 1), 11.0, "a", None),
         (3, 1, dt.date(2024, 1, 2), 12.0, "b", None), (4, 1, dt.date(2024, 1, 4), 13.0, "a", None)],
        "log_seq long, site_id long, target_date date, predicted_aqi double, model_variant string, logged_at timestamp",
    )
    actual = spark.createDataFrame([(1, dt.date(2024, 1, d), 40 + d) for d in (1, 2, 3)], "site_id long, day date, aqi int")
    pairs = compare_predictions(log, actual)
    assert sorted(r["date"].day for r in pairs.collect()) == [1, 2, 2]
    firsts = {r["target_date"].day: (r["log_seq"], r["n_logged"]) for r in first_writes(log).collect()}
    assert firsts == {1: (2, 1), 2: (1, 2), 4: (4, 1)}


def test_site_daily_table_round_trip(spark, tiny_dir):
    from aqicast.plans import readings as reading_jobs

    folder = os.path.join(tempfile.mkdtemp(prefix="daily-"), "site_daily")
    written = reading_jobs.write_site_daily_table(spark, tiny_dir, folder)
    direct = reading_jobs.site_daily_aqi(spark, tiny_dir)
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0


def test_payload_bodies_are_judged_by_validity_and_never_fail_the_job(spark):
    # Invented response bodies, some deliberately corrupted.
    bodies = {
        " ": ("unparseable", None),
        '{"list":[{"main":{"aqi":2.0},"components":{"pm2_5":5.5},"dt":1}]}': ("usable", 5.5),
        '{"list":[{"components":{"pm2_5":1e25},"dt":1}]}': ("usable", 1e25),
        '{"list":[]}': ("empty", None),
        "[]": ("empty", None),
        '{"list":[{"dt":1}]} tail': ("unparseable", None),
        '{"list":[{"dt":1}]}}': ("unparseable", None),
        '{"li': ("unparseable", None),
    }
    day = dt.date(2024, 9, 1)
    rows = [(i, 1, day, dt.datetime(2024, 9, 1), 200, body) for i, body in enumerate(bodies)]
    kinds = "payload_id long, site_id long, request_date date, fetched_at timestamp, status_code int, body string"
    table = spark.createDataFrame(rows, kinds)
    reasons = {r.payload_id: r.reason for r in payloads.with_parsed(table).collect()}
    means = {r.payload_id: r.mean_pm25 for r in payloads.payload_means(table).collect()}
    assert [(reasons[i], means[i]) for i in range(len(bodies))] == list(bodies.values())
