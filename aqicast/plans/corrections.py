"""Correction of collected daily values once late readings are in.

The daily collection stores a day's mean soon after the day ends. Readings that arrive later would leave the
stored value, and every model trained on it, at an incomplete day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqicast.operators import readings as rops
from aqicast.plans.collection import FEED_SITE_NAME, FEED_SOURCE, feed_observation_rows
from aqicast.session import checkpoint_dir
from aqicast.sources import observations_store as store
from aqicast.sources.tables import Tables

_KEY = ["site_code", "date"]


def daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-day: late readings, and mean and AQI without and with them."""
    t = Tables(spark, data_dir)
    means = rops.daily_means_with_late(t.hourly_readings, rops.site_zones(t.monitor_sites, t.counties))
    return rops.with_aqi(rops.with_aqi(means), "collected_pm25", "collected_aqi")


def collected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site daily values as the collection stored them, without late readings."""
    return daily_values(spark, data_dir).select("site_id", "day", F.col("collected_pm25").alias("mean_pm25"), F.col("collected_aqi").alias("aqi"))


def _is_collected() -> Column:
    """Did the collection write this observation row?"""
    return (F.col("source") == FEED_SOURCE) & (F.col("site_name") == FEED_SITE_NAME) & F.col("site_code").isNotNull()


def correct_late_actuals(spark: SparkSession, data_dir: str, observations_path: str) -> DataFrame:
    """Bring collected observation rows up to date with readings that came late; a second run changes nothing.

    Only ``pm25`` and ``daily_aqi`` of rows that the collection wrote are replaced, and days whose readings were
    all late are appended. Days with observations from elsewhere stay as they are. Year partitions without
    a changed row are not rewritten. Returns every collected site-day with late readings, with its
    collected and its corrected values.
    """
    t = Tables(spark, data_dir)
    sites = rops.site_zones(t.monitor_sites, t.counties).withColumn("site_code", F.col("aqs_code"))
    stored = spark.read.parquet(observations_path)
    elsewhere = stored.where(~F.coalesce(_is_collected(), F.lit(False))).select(*_KEY)
    late = daily_values(spark, data_dir).where("n_late > 0 AND aqi IS NOT NULL").withColumn("date", F.col("day"))
    checkpoint_dir(spark)
    due = late.join(sites, "site_id").join(elsewhere, _KEY, "left_anti").checkpoint()
    corrected = due.select(*_KEY, F.col("mean_pm25").alias("_pm25"), F.col("aqi").cast("double").alias("_aqi"))
    both = stored.where(_is_collected()).join(corrected, _KEY)
    outdated = both.where(~(F.col("pm25").eqNullSafe(F.col("_pm25")) & F.col("daily_aqi").eqNullSafe(F.col("_aqi"))))
    years = [row.year for row in outdated.select("year").distinct().collect()]
    missing = due.join(stored.where(_is_collected()).select(*_KEY), _KEY, "left_anti").checkpoint()
    if years:
        rows = stored.where(F.col("year").isin(years)).join(corrected, _KEY, "left")
        replaced = _is_collected() & F.col("_aqi").isNotNull()
        values = {"pm25": F.when(replaced, F.col("_pm25")).otherwise(F.col("pm25"))}
        values["daily_aqi"] = F.when(replaced, F.col("_aqi")).otherwise(F.col("daily_aqi"))
        rows = rows.withColumns(values).select(*stored.columns).checkpoint()  # read in full before its files are replaced
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(observations_path)
    if not missing.isEmpty():
        actuals = missing.select("*", F.col("day").alias("target_date"), F.col("mean_pm25").alias("actual_pm25"), F.col("aqi").alias("actual_aqi"))
        store.append_typed(feed_observation_rows(actuals), observations_path)
    return due.select("site_id", "day", "n_late", "collected_pm25", "collected_aqi", "mean_pm25", "aqi")
