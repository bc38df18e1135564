"""Jobs over stored service responses: hourly entries, failure audit, daily AQI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqicast.functions.aqi import concentration_to_aqi
from aqicast.operators.readings import day_request_bounds
from aqicast.plans.readings import SPAN_END, SPAN_START, site_daily_aqi_table, zones_of
from aqicast.sources import payloads as src
from aqicast.sources.tables import Tables


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per hourly entry of every usable response; one empty row per unusable one."""
    return src.hourly_entries(Tables(spark, data_dir).pollution_payloads)


def payload_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored responses were failed, unparseable, empty or usable."""
    return src.reason_counts(Tables(spark, data_dir).pollution_payloads)


def payload_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: payloads, requested days, failed, unreadable and empty responses,
    entries without PM2.5, and days fetched more than once."""
    parsed = src.with_parsed(Tables(spark, data_dir).pollution_payloads)
    entries = F.when(F.col("readable") & (F.size("doc.list") > 0), F.col("doc.list"))
    n_entries = F.coalesce(F.size(entries), F.lit(0))
    n_no_pm25 = F.coalesce(F.size(F.filter(entries, lambda e: e["components"]["pm2_5"].isNull())), F.lit(0))
    per_day = parsed.groupBy("site_id", "request_date").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.count_if((F.col("status_code") != 200) | F.col("body").isNull()).alias("n_failed"),
        F.count_if(F.col("body").isNotNull() & ~F.col("readable")).alias("n_unparseable"),
        F.count_if(F.col("readable") & F.coalesce(F.size("doc.list") <= 0, F.lit(True))).alias("n_empty"),
        F.sum(n_entries).alias("n_entries"),
        F.sum(n_no_pm25).alias("n_entries_no_pm25"),
    )
    return per_day.groupBy("site_id").agg(
        F.sum("n_payloads").alias("n_payloads"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n_failed").alias("n_failed"),
        F.sum("n_unparseable").alias("n_unparseable"),
        F.sum("n_empty").alias("n_empty"),
        F.sum("n_entries").cast("long").alias("n_entries"),
        F.sum("n_entries_no_pm25").cast("long").alias("n_entries_no_pm25"),
        F.count_if(F.col("n_payloads") > 1).alias("n_refetched_days"),
    )


def daily_payload_aqi(payloads: DataFrame) -> DataFrame:
    """Per requested site-day: the first usable response (earliest fetch, then smallest id),
    its number of values, mean PM2.5 and AQI."""
    means = src.payload_means(payloads)
    chosen = F.min(F.when(F.col("n_values") > 0, F.struct("fetched_at", "payload_id", "n_values", "mean_pm25")))
    picked = means.groupBy("site_id", "request_date").agg(chosen.alias("_c"))
    return picked.select(
        "site_id",
        "request_date",
        F.col("_c.payload_id").alias("payload_id"),
        F.coalesce(F.col("_c.n_values"), F.lit(0)).cast("int").alias("n_values"),
        F.col("_c.mean_pm25").alias("mean_pm25"),
        concentration_to_aqi(F.col("_c.mean_pm25")).alias("aqi"),
    )


def payload_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested site-day's daily mean PM2.5 and AQI from its first usable response."""
    return daily_payload_aqi(Tables(spark, data_dir).pollution_payloads)


def responses_to_refetch(spark: SparkSession, data_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """History requests still to be made: site-days of the span for which no stored response gives a daily mean.

    Covers the known sites with at least one stored response. Each row has the request's epoch-second
    bounds, how often it was tried, and the status of the last try (both empty-handed and failed tries count).
    """
    t = Tables(spark, data_dir)
    stored = t.pollution_payloads
    in_span = stored.filter(F.col("request_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    sites = zones_of(t).join(stored.select("site_id").distinct(), "site_id", "left_semi")
    answered = daily_payload_aqi(in_span).filter(F.col("payload_id").isNotNull()).select("site_id", F.col("request_date").alias("day"))
    tries = in_span.groupBy("site_id", F.col("request_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_tries"),
        F.max(F.struct("fetched_at", "payload_id", "status_code")).getField("status_code").alias("last_status"),
    )
    return (
        day_request_bounds(sites, start, end)
        .join(answered, ["site_id", "day"], "left_anti")
        .join(tries, ["site_id", "day"], "left")
        .select("site_id", "day", "start_epoch", "end_epoch", F.coalesce("n_tries", F.lit(0)).alias("n_tries"), "last_status")
    )


def payload_vs_readings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested site-day: the service-response AQI next to the reading-based AQI.

    The two collection paths should agree; ``diff = payload_aqi - readings_aqi``.
    Site-days with a usable response and at least one valid reading are compared.
    """
    t = Tables(spark, data_dir)
    from_payloads = daily_payload_aqi(t.pollution_payloads).filter(F.col("aqi").isNotNull())
    wanted = from_payloads.select("site_id", F.col("request_date").alias("day"))
    from_readings = site_daily_aqi_table(t, wanted=wanted)
    joined = from_payloads.select(
        "site_id", F.col("request_date").alias("day"), F.col("mean_pm25").alias("payload_pm25"), F.col("aqi").alias("payload_aqi")
    ).join(
        from_readings.select("site_id", "day", F.col("mean_pm25").alias("readings_pm25"), F.col("aqi").alias("readings_aqi")),
        ["site_id", "day"],
    )
    return joined.withColumn("diff", F.col("payload_aqi") - F.col("readings_aqi"))
