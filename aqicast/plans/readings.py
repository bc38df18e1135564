"""Jobs over hourly readings: reading and daily AQI, quality, gaps, county views.

Every job takes the session and the folder holding the tables, and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqicast.functions.aqi import aqi_category
from aqicast.operators import readings as ops
from aqicast.sources.tables import Tables
from aqicast.streaming import readings as stream_ops

# First and last local day of the reading span of the network.
SPAN_START = "2024-09-01"
SPAN_END = "2024-11-30"


def zones_of(t: Tables) -> DataFrame:
    return ops.site_zones(t.monitor_sites, t.counties)


def site_daily_aqi_table(t: Tables, wanted: DataFrame | None = None) -> DataFrame:
    """Site daily mean PM2.5 and AQI of a data folder (shared by many jobs)."""
    return ops.site_daily_aqi(t.hourly_readings, zones_of(t), wanted)


def reading_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct hourly reading with the AQI of its concentration."""
    return ops.reading_aqi(Tables(spark, data_dir).hourly_readings)


def site_daily_mean_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean PM2.5 of each site's valid distinct readings per local day."""
    t = Tables(spark, data_dir)
    return ops.site_daily_mean_pm25(t.hourly_readings, zones_of(t))


def site_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's daily AQI: the AQI of its daily mean concentration."""
    return site_daily_aqi_table(Tables(spark, data_dir))


def county_daily_aqi_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """County daily AQI from the mean of all its sites' readings of the local day."""
    t = Tables(spark, data_dir)
    return ops.county_daily_aqi_from_readings(t.hourly_readings, zones_of(t)).select(
        "county_id", "county_name", "day", "n_readings", "mean_pm25", "aqi"
    )


def site_daily_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health category and display colours of every site-day: the data of a daily AQI map."""
    daily = site_daily_aqi_table(Tables(spark, data_dir))
    card = aqi_category("aqi")
    return daily.select(
        "site_id",
        "day",
        "aqi",
        card["category"].alias("category"),
        card["colour"].alias("colour"),
        card["background"].alias("background"),
        card["text_colour"].alias("text_colour"),
    )


def day_request_bounds(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Epoch-second bounds of each site's local days over the span, as used to request history."""
    return ops.day_request_bounds(zones_of(Tables(spark, data_dir)), start, end)


def site_missing_days(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Site-days of the span with no valid reading, with the length of their gap."""
    t = Tables(spark, data_dir)
    zones = zones_of(t)
    daily = ops.site_daily_mean_pm25(t.hourly_readings, zones)
    return ops.missing_site_days(daily, zones, start, end)


def reading_quality_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, repeats, missing, invalid, out-of-scale and late readings per site-day."""
    t = Tables(spark, data_dir)
    return ops.reading_quality(t.hourly_readings, zones_of(t))


def county_label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """County labels on readings that differ from the registered name, and whether only in form."""
    t = Tables(spark, data_dir)
    return ops.county_label_mismatches(t.hourly_readings, zones_of(t))


def distinct_reporting_sites_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct sites with a valid reading per county and local day."""
    t = Tables(spark, data_dir)
    zones = zones_of(t)
    daily = ops.site_daily_mean_pm25(t.hourly_readings, zones)
    return ops.reporting_sites_per_county_day(daily, zones)


def county_aqi_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of site daily AQI per county."""
    t = Tables(spark, data_dir)
    zones = zones_of(t)
    return ops.county_aqi_quantiles(ops.site_daily_aqi(t.hourly_readings, zones), zones)


def readings_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings of known sites with their local day (for ad hoc analysis)."""
    t = Tables(spark, data_dir)
    return ops.localize(t.hourly_readings, zones_of(t)).drop("tz").withColumn(
        "reading_date", F.to_date("ts")
    )


def stream_dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the streaming daily close drops as too late, per site and local day."""
    t = Tables(spark, data_dir)
    return stream_ops.dropped_readings(t.hourly_readings, zones_of(t))


def daily_aqi_closed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the streaming daily close emits, computed as one batch over the whole table."""
    t = Tables(spark, data_dir)
    return stream_ops.closed_days_batch(t.hourly_readings, zones_of(t))


def write_site_daily_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write site daily mean PM2.5 and AQI to a Parquet table partitioned by day; return it as read back.

    Downstream jobs that only need daily values (features, windows, forecasts,
    comparisons) can read this compact table (one row per site-day, about a
    twentieth of the readings) instead of aggregating the raw readings again.
    """
    daily = site_daily_aqi_table(Tables(spark, data_dir))
    daily.write.mode("errorifexists").partitionBy("day").parquet(out_dir)
    return spark.read.parquet(out_dir).select("site_id", "day", "n_readings", "mean_pm25", "aqi")
