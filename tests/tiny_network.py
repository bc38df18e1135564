"""A tiny monitoring network written as a data folder; all rows are made up for the tests.

Two counties (one with daylight saving, one without), three sites of which
one is in a county that is not registered, ten days of hourly readings with
repeated deliveries, nulls, NaN and a late arrival, a prediction log with a
day logged twice, observations with several date forms and a bad date, and a
few forecast requests and service responses.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

START = dt.datetime(2024, 11, 1, 0, 0)
DAYS = 10


def write_network(spark: SparkSession, folder: str) -> str:
    os.makedirs(folder, exist_ok=True)

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    save(
        "counties",
        [
            (1, "Alder", "North", "01", "001", 30.0, -110.0, "America/Los_Angeles", None),
            (2, "Birch", "North", "01", "003", 31.0, -111.0, "America/Phoenix", "Birch Area"),
        ],
        "county_id long, county_name string, state_name string, state_code string, county_code string, "
        "latitude double, longitude double, tz string, cbsa_name string",
    )
    save(
        "monitor_sites",
        [
            (10, "01-001-0000010", "Alder One", 1, 30.1, -110.1, None, "regulatory", 1, dt.date(2000, 1, 1), None),
            (20, "01-003-0000020", "Birch Two", 2, 31.1, -111.1, 12.0, "regulatory", 1, dt.date(2001, 1, 1), None),
            (30, "01-009-0000030", "Nowhere", 9, 32.0, -112.0, None, "sensor", 1, dt.date(2002, 1, 1), None),
        ],
        "site_id long, aqs_code string, site_name string, county_id long, latitude double, longitude double, "
        "elevation_m double, monitor_kind string, poc int, opened_on date, closed_on date",
    )
    readings, rid = [], 1
    for site, base, label in ((10, 8.0, "Alder"), (20, 40.0, "BIRCH"), (30, 5.0, "Nowhere")):
        for hour in range(DAYS * 24):
            ts = START + dt.timedelta(hours=hour)
            value = base + (hour % 24) * 0.5
            if hour % 50 == 7:
                value = None
            elif hour % 61 == 3:
                value = float("nan")
            received = ts + dt.timedelta(hours=1)
            if hour == 30:
                received = ts + dt.timedelta(days=4)  # arrives far too late
            row = (rid, site, label, ts, value, None, received)
            readings.append(row)
            if hour % 40 == 0:
                readings.append(row)  # repeated delivery
            rid += 1
    save(
        "hourly_readings",
        readings,
        "reading_id long, site_id long, county string, ts timestamp, pm25 double, pm10 double, received_at timestamp",
    )
    log = [
        (1, 10, dt.date(2024, 11, 3), 30.0, "standard", START + dt.timedelta(days=3)),
        (2, 10, dt.date(2024, 11, 4), 31.0, "fire_aware", START + dt.timedelta(days=4)),
        (3, 10, dt.date(2024, 11, 4), 99.0, "fire_aware", START + dt.timedelta(days=6)),
        (4, 20, dt.date(2024, 11, 6), 120.0, "standard", START + dt.timedelta(days=6)),
        (5, 10, dt.date(2024, 11, 7), 28.0, "standard", START + dt.timedelta(days=7)),
    ]
    save("prediction_log", log, "log_seq long, site_id long, target_date date, predicted_aqi double, "
         "model_variant string, logged_at timestamp")
    obs_cols = ("obs_date string, county string, state string, daily_aqi double, site_latitude double, "
                "site_longitude double, source string, site_code string, poc int, pm25 double, units string, "
                "daily_obs_count int, percent_complete double, aqs_parameter_code int, aqs_parameter_desc string, "
                "cbsa_code string, cbsa_name string, state_code string, county_code string, site_name string")

    def obs(date_text, county, aqi, code, pm):
        return (date_text, county, "North", aqi, 30.1, -110.1, "AQS", code, 1, pm, "ug/m3", 24, 100.0, 88101,
                "PM2.5 - Local Conditions", None, None, "01", "001", "Alder One")

    observations = [
        obs("11/03/2024", "Alder", 40.0, "01-001-0000010", 9.6),
        obs("2024-11-03", "Alder", 44.0, "01-001-0000010", 10.6),
        obs(" 2024-11-04", "Alder", None, "01-001-0000010", 10.0),
        obs("11/4/2024", "Alder ", 41.0, "01-001-0000010", 9.8),
        obs("2024-02-30", "Alder", 41.0, "01-001-0000010", 9.8),
        obs("N/A", "Alder", 41.0, "01-001-0000010", 9.8),
        obs(None, "Alder", 41.0, "01-001-0000010", 9.8),
        obs("", "Alder", 41.0, "01-001-0000010", 9.8),
        obs("11/05/2024", "Birch", 120.0, "01-003-0000020", 43.0),
        obs("11/05/2024", "Birch", 120.0, "01-003-0000020", 43.0),
    ]
    save("observations", observations, obs_cols)
    save(
        "forecast_requests",
        [(1, 10, dt.date(2024, 11, 9), 7, None, START), (2, 10, dt.date(2024, 11, 9), 7, "standard", START),
         (3, 20, dt.date(2024, 11, 8), 3, "fire_aware", START)],
        "request_id long, site_id long, as_of date, horizon int, model_variant string, requested_at timestamp",
    )

    def body(values):
        return json.dumps({"coord": {"lon": -110.1, "lat": 30.1},
                           "list": [{"components": {"pm2_5": v}, "dt": 1730419200 + 3600 * i} for i, v in enumerate(values)]})

    payloads = [
        (1, 10, dt.date(2024, 11, 1), 200, body([2.0, 4.0]), START + dt.timedelta(days=1)),
        (2, 10, dt.date(2024, 11, 2), 200, '{"coord": {}, "list": []}', START + dt.timedelta(days=2)),
        (3, 10, dt.date(2024, 11, 3), 200, "{}", START + dt.timedelta(days=3)),
        (4, 10, dt.date(2024, 11, 4), 200, '{"list": [{"compo', START + dt.timedelta(days=4)),
        (5, 10, dt.date(2024, 11, 5), 503, None, START + dt.timedelta(days=5)),
        (6, 10, dt.date(2024, 11, 5), 200, body([10.0, None, 20.0]), START + dt.timedelta(days=6)),
    ]
    save("pollution_payloads", payloads, "payload_id long, site_id long, request_date date, status_code int, "
         "body string, fetched_at timestamp")
    return folder
