"""Incremental collection over landed service responses, as a Structured Streaming job.

Responses land as Parquet files in fetch order. Each micro-batch records its
responses' daily means, finds the site-days seen for the first time, and for
each of them logs a one-day prediction and appends the measured AQI to the
observations table, first write wins, exactly as the daily collector does.

The prediction for day D uses only responses fetched no later than D's first
response, so the result does not depend on how arrivals were cut into batches.
Writes of batch N replace that batch's partitions, and reads of earlier work
take ``batch_id < N``, so a replayed batch rewrites what it wrote before. A batch records
what it is about to add before it adds it, and a replay keeps that record.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aqicast.functions.aqi import concentration_to_aqi
from aqicast.functions.window import fixed_forest_on_window
from aqicast.operators import serving
from aqicast.operators.predictions import first_writes
from aqicast.plans.collection import (
    FIXED_FOREST,
    CollectionStore,
    feed_observation_rows,
    logged_between,
    stored_observation_keys,
)
from aqicast.sources import observations_store as obs_store
from aqicast.sources import payloads as payload_src
from aqicast.sources import prediction_log as log_store
from aqicast.streaming.readings import earlier_batches, run_available, write_batch

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

OUTPUT_COLUMNS = ["site_id", "request_date", "predicted_aqi", "prediction_logged", "actual_aqi", "observation_appended"]


def payload_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed response files as a stream with the declared schema."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _chosen(limit_col: str | None = None) -> F.Column:
    """Earliest-fetched response with a mean (then smallest id), as a struct."""
    usable = F.col("n_values") > 0
    if limit_col is not None:
        usable = usable & (F.col("fetched_at") <= F.col(limit_col))
    return F.min(F.when(usable, F.struct("fetched_at", "payload_id", "mean_pm25")))


def collect_batch(state_dir: str, store: CollectionStore, zones: DataFrame) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler of the incremental collection.

    A site-day is emitted in the first micro-batch that holds a response for
    it. Its prediction uses only responses fetched no later than its first
    one, so it never changes. Its measured AQI comes from the first response
    that has values; when that response arrives in a later micro-batch (a
    re-fetch after a failure), the day is emitted again with the actual filled
    in and the observation appended then. Readers take the latest version of
    each site-day.
    """
    landed_path = os.path.join(state_dir, "landed")
    processed_path = os.path.join(state_dir, "processed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        means = payload_src.payload_means(batch).persist()
        write_batch(means, landed_path, batch_id, ["request_date"])
        in_batch = means.groupBy("site_id", "request_date").agg(F.max(F.col("n_values") > 0).alias("usable"))
        first_day, last_day = means.agg(F.min("request_date"), F.max("request_date")).first()
        if first_day is None:
            write_batch(spark.createDataFrame([], _output_schema()), processed_path, batch_id, ["request_date"])
            means.unpersist()
            return
        # only the batch's days and the week before them are read back (partition pruning)
        landed = spark.read.parquet(landed_path).filter(
            (F.col("batch_id") <= F.lit(batch_id))
            & F.col("request_date").between(F.lit(first_day - dt.timedelta(days=7)), F.lit(last_day))
        )
        schema = _output_schema() + ", batch_id long"
        seen = earlier_batches(spark, processed_path, batch_id, schema)
        if seen is None:
            seen = spark.createDataFrame([], schema)
        seen = seen.filter(F.col("request_date").between(F.lit(first_day), F.lit(last_day)))
        latest = latest_versions(seen)
        new_days = in_batch.join(latest.select("site_id", "request_date"), ["site_id", "request_date"], "left_anti")
        revisits = (
            in_batch.filter("usable")
            .join(latest.filter(F.col("actual_aqi").isNull()), ["site_id", "request_date"])
            .select("site_id", "request_date", "predicted_aqi", "prediction_logged")
        )
        first_fetch = landed.groupBy("site_id", "request_date").agg(F.min("fetched_at").alias("first_fetch"))
        targets = new_days.select("site_id", "request_date").join(first_fetch, ["site_id", "request_date"])
        targets = targets.checkpoint(eager=True)
        revisits = revisits.checkpoint(eager=True)
        if targets.isEmpty() and revisits.isEmpty():
            write_batch(spark.createDataFrame([], _output_schema()), processed_path, batch_id, ["request_date"])
            means.unpersist()
            return
        # history: each of the 7 days before D, from responses fetched no later than D's first one
        days = targets.select(
            "site_id", "request_date", "first_fetch",
            F.explode(F.sequence(F.date_sub("request_date", 7), F.date_sub("request_date", 1))).alias("day"),
        )
        hist = (
            days.join(
                landed.select("site_id", F.col("request_date").alias("day"), "fetched_at", "payload_id", "n_values", "mean_pm25"),
                ["site_id", "day"],
                "left",
            )
            .groupBy("site_id", "request_date", "day")
            .agg(_chosen("first_fetch").alias("_c"))
            .select("site_id", F.col("request_date").alias("as_of"), "day", concentration_to_aqi(F.col("_c.mean_pm25")).cast("double").alias("aqi"))
        )
        windows = serving.windows_from_lookback(hist, ["site_id"])
        predicted = windows.select(
            "site_id", F.col("as_of").alias("request_date"), fixed_forest_on_window(F.col("window")).alias("predicted_aqi")
        )
        keys = targets.select("site_id", "request_date").unionByName(revisits.select("site_id", "request_date"))
        actual = (
            landed.join(keys, ["site_id", "request_date"], "left_semi")
            .groupBy("site_id", "request_date")
            .agg(_chosen().alias("_c"))
            .select("site_id", "request_date", F.col("_c.mean_pm25").alias("actual_pm25"))
            .withColumn("actual_aqi", concentration_to_aqi("actual_pm25"))
        )
        log_first = first_writes(logged_between(spark, store, first_day, last_day)).select(
            "site_id", F.col("target_date").alias("request_date"), F.lit(True).alias("_logged")
        )
        fresh = (
            targets.join(predicted, ["site_id", "request_date"], "left")
            .join(log_first, ["site_id", "request_date"], "left")
            .withColumn("_log_new", F.col("_logged").isNull())
            .withColumn("prediction_logged", F.col("_log_new"))
            .select("site_id", "request_date", "first_fetch", "predicted_aqi", "prediction_logged", "_log_new")
        )
        again = revisits.select(
            "site_id", "request_date", F.lit(None).cast("timestamp").alias("first_fetch"), "predicted_aqi",
            "prediction_logged", F.lit(False).alias("_log_new"),
        )
        obs_keys = stored_observation_keys(spark, store, first_day, last_day).select(
            F.col("site_code").alias("aqs_code"), F.col("date").alias("target_date"), "stored"
        )
        # what an interrupted attempt at this batch had recorded
        recorded = earlier_batches(spark, processed_path, batch_id + 1, schema)
        recorded = spark.createDataFrame([], schema) if recorded is None else recorded.filter(F.col("batch_id") == batch_id)
        begun = recorded.select(
            "site_id",
            F.col("request_date").alias("target_date"),
            F.col("prediction_logged").alias("_begun_log"),
            F.col("observation_appended").alias("_begun_observation"),
        )
        site_cols = zones.select("site_id", "aqs_code", "county_name", "state_name", "latitude", "longitude")
        decided = (
            fresh.unionByName(again)
            .join(actual, ["site_id", "request_date"], "left")
            .join(site_cols, "site_id", "left")
            .withColumnRenamed("request_date", "target_date")
            .join(obs_keys, ["aqs_code", "target_date"], "left")
            .join(begun, ["site_id", "target_date"], "left")
            .withColumn("_obs_new", F.col("actual_aqi").isNotNull() & F.col("stored").isNull() & F.col("aqs_code").isNotNull())
            .withColumn("prediction_logged", F.coalesce("_begun_log", "prediction_logged"))
            .withColumn("observation_appended", F.coalesce("_begun_observation", "_obs_new"))
            .checkpoint(eager=True)
        )
        out = decided.select(
            "site_id", F.col("target_date").alias("request_date"), "predicted_aqi", "prediction_logged", "actual_aqi", "observation_appended"
        )
        write_batch(out, processed_path, batch_id, ["request_date"])
        new_log = decided.filter("_log_new").select(
            "site_id", "target_date", "predicted_aqi", F.lit(FIXED_FOREST).alias("model_variant"), F.col("first_fetch").alias("logged_at")
        )
        if not new_log.isEmpty():
            log_store.append_rows(spark, new_log, store.prediction_log)
        new_obs = feed_observation_rows(decided.filter("_obs_new"))
        if not new_obs.isEmpty():
            obs_store.append_typed(new_obs, store.observations)
        means.unpersist()

    return handle


def latest_versions(processed: DataFrame) -> DataFrame:
    """The latest emitted version of each site-day."""
    latest = F.max_by(F.struct(*OUTPUT_COLUMNS[2:]), "batch_id")
    return processed.groupBy("site_id", "request_date").agg(latest.alias("_l")).select("site_id", "request_date", "_l.*")


def _output_schema() -> str:
    return (
        "site_id bigint, request_date date, predicted_aqi double, prediction_logged boolean, "
        "actual_aqi int, observation_appended boolean"
    )


def start_collect_stream(
    spark: SparkSession,
    source_dir: str,
    store: CollectionStore,
    zones: DataFrame,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Run the incremental collection over every response landed so far, then stop."""
    stream = payload_stream(spark, source_dir, max_files_per_trigger)
    return run_available(stream, collect_batch(state_dir, store, zones), checkpoint)


def read_processed(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per collected site-day: its latest version."""
    processed = spark.read.schema(_output_schema() + ", batch_id long").parquet(os.path.join(state_dir, "processed"))
    return latest_versions(processed).select(*OUTPUT_COLUMNS)
