"""Streaming jobs over hourly readings: exactly-once ingest, and the daily close.

Both are Structured Streaming queries over a folder of landed Parquet files,
read with a declared schema and checkpointed, writing through ``foreachBatch``.
Every write of micro-batch ``N`` goes to partitions tagged ``batch_id=N`` and
replaces them (dynamic partition overwrite), and every read of earlier state
takes ``batch_id < N`` only. A batch replayed after a failure therefore
rewrites exactly what it wrote before: no loss and no repeats across restarts.

Lateness rule of the daily close. Readings arrive in ``received_at`` order. For
a reading r, ``cutoff(r)`` is the largest ``ts`` received strictly before r,
minus the allowed lateness L; r counts only while the end of its local day is
later than ``cutoff(r)``. That is the same as: no reading with
``ts >= day_end + L`` was received before r, so per batch it suffices to know,
for each distinct day end E, the first arrival of a reading with
``ts >= E + L`` (a suffix minimum over the batch's distinct instants, taken
within each UTC day and then over the days). A day is closed, and emitted once,
when the largest ``ts`` seen reaches its end plus L.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aqicast.functions.aqi import concentration_to_aqi
from aqicast.functions.dates import day_end, local_date
from aqicast.operators.common import broadcast_if_small, exact_mean
from aqicast.operators.readings import distinct_readings, valid_pm25
from aqicast.session import checkpoint_dir
from aqicast.sources.tables import read_parquet_if_present

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("county", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("pm25", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# Allowed lateness of the daily close.
LATENESS = "INTERVAL 2 HOURS"


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: T.StructType | str | None = None) -> DataFrame | None:
    """Rows written by batches before ``batch_id``; None when nothing was written yet."""
    table = read_parquet_if_present(spark, path, schema)
    return None if table is None else table.filter(F.col("batch_id") < F.lit(batch_id))


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str]) -> None:
    """Replace this batch's partitions of the table at ``path`` with ``df``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch_id")
        .parquet(path)
    )


def readings_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed reading files as a stream with the declared schema."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything landed so far, then stop (a scheduled incremental run)."""
    checkpoint_dir(stream.sparkSession)
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Exactly-once ingest ---------------------------------------------------------


def ingest_batch(table_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: append the batch's readings not stored yet, one row per reading_id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = distinct_readings(batch).withColumn("reading_day", F.to_date("ts"))
        batch_rows = rows = rows.persist()
        days = [r["reading_day"] for r in rows.select("reading_day").distinct().collect()]
        earlier = earlier_batches(spark, table_dir, batch_id)
        if earlier is not None and days:
            stored = earlier.filter(F.col("reading_day").isin(days)).select("reading_id")
            rows = rows.join(stored, "reading_id", "left_anti")
        # Dealt by id, every task would write a small file for every day, and later batches would open them all.
        by_day = rows.select(*READING_COLUMNS, "reading_day").hint("rebalance", "reading_day")
        write_batch(by_day, table_dir, batch_id, ["reading_day"])
        batch_rows.unpersist()

    return handle


def start_ingest(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Stream landed readings into ``table_dir`` (partitioned by UTC reading day) exactly once."""
    return run_available(readings_stream(spark, source_dir, max_files_per_trigger), ingest_batch(table_dir), checkpoint)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested readings, one row per reading_id, as delivered."""
    return spark.read.parquet(table_dir).select(*READING_COLUMNS)


# Daily close -----------------------------------------------------------------


def first_arrival_after(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """For each threshold instant X: the first ``received_at`` among rows with ``ts >= X``.

    Rows are reduced to their distinct ``ts`` first. Thresholds are then merged
    into that list, and a running minimum from the latest instant of each UTC
    day down gives each threshold the earliest arrival at or after it on its
    day. The earliest arrival of all later days comes from a second running
    minimum over one row per day: only that one is a single ordered pass.
    """
    per_ts = rows.groupBy("ts").agg(F.min("received_at").alias("_first"))
    marks = per_ts.select(F.col("ts").alias("_at"), "_first", F.lit(0).alias("_kind")).unionByName(
        thresholds.select(
            F.col("threshold").alias("_at"), F.lit(None).cast("timestamp").alias("_first"), F.lit(1).alias("_kind")
        )
    )
    # latest first; at equal instants a reading precedes a threshold, so ts == X counts
    down = Window.partitionBy("_day").orderBy(F.desc("_at"), F.asc("_kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = marks.withColumn("_day", F.expr("unix_seconds(_at) div 86400"))
    running = marks.select("_day", "_at", "_kind", F.min("_first").over(down).alias("_same_day"))
    days = marks.groupBy("_day").agg(F.min("_first").alias("_first"))
    later = days.select("_day", F.min("_first").over(Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later"))
    return (
        running.filter(F.col("_kind") == 1)
        .join(F.broadcast(later), "_day", "left")
        .select(F.col("_at").alias("threshold"), F.least("_same_day", "_later").alias("first_arrival"))
    )


def day_closings(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """(tz, day, day_end, threshold, first_arrival) of every local day that the rows may lie on.

    A local day lies within a day of its UTC date in every zone, so the rows' few UTC dates and the
    zones name all of them; no reading has to be tied to its site for this. The readings are passed
    once, for their distinct instants, which are kept for the steps that follow.
    """
    checkpoint_dir(rows.sparkSession)
    instants = rows.groupBy("ts").agg(F.min("received_at").alias("received_at")).checkpoint()
    dates = instants.select(F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int")).alias("_date")).distinct()
    days = dates.select(F.explode(F.array(F.date_sub("_date", 1), "_date", F.date_add("_date", 1))).alias("day")).distinct()
    ends = days.crossJoin(F.broadcast(zones.select("tz").distinct())).withColumn("day_end", day_end("day", "tz"))
    ends = ends.withColumn("threshold", F.col("day_end") + F.expr(LATENESS))
    arrivals = first_arrival_after(instants, ends.select("threshold").distinct())
    return ends.join(F.broadcast(arrivals), "threshold", "left").select("tz", "day", "day_end", "threshold", "first_arrival")


def mark_arrivals(rows: DataFrame, zones: DataFrame, previous_max_ts=None) -> DataFrame:
    """Distinct readings (first arrival) with ``counted``: whether they arrived in time.

    ``previous_max_ts`` is the largest ts of all earlier batches (None for
    none); a reading whose day end plus lateness is not after it is too late.
    """
    # Repeated deliveries are exact copies, so any copy serves; plain values of fixed width aggregate by hashing.
    first = rows.groupBy("reading_id").agg(
        *[F.first(c).alias(c) for c in ("site_id", "ts", "pm25")], F.min("received_at").alias("received_at")
    )
    local = first.join(broadcast_if_small(zones.select("site_id", "tz")), "site_id").withColumn("day", local_date("ts", "tz"))
    decided = local.join(F.broadcast(day_closings(rows.select("ts", "received_at"), zones)), ["tz", "day"], "left")
    in_batch = F.col("first_arrival").isNull() | (F.col("first_arrival") >= F.col("received_at"))
    if previous_max_ts is not None:
        in_time = in_batch & (F.col("threshold") > F.lit(previous_max_ts))
    else:
        in_time = in_batch
    return decided.withColumn("counted", in_time)


def close_days(counted: DataFrame) -> DataFrame:
    """Daily mean and AQI per (site, day) over counted valid readings."""
    valid = counted.filter(valid_pm25("pm25"))
    daily = valid.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).cast("int").alias("n_readings"), exact_mean("pm25").alias("mean_pm25")
    )
    return daily.withColumn("aqi", concentration_to_aqi("mean_pm25"))


def day_close_batch(state_dir: str, zones: DataFrame) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler of the daily close; state and output live under ``state_dir``."""
    counted_path = os.path.join(state_dir, "counted")
    progress_path = os.path.join(state_dir, "progress")
    closed_path = os.path.join(state_dir, "closed")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("reading_id", "site_id", "ts", "pm25", "received_at").persist()
        progress = earlier_batches(spark, progress_path, batch_id, "max_ts timestamp, batch_id long")
        prev_max = None if progress is None else progress.agg(F.max("max_ts")).first()[0]
        batch_max = rows.agg(F.max("ts")).first()[0]
        if batch_max is None:
            return
        new_max = batch_max if prev_max is None else max(prev_max, batch_max)
        lateness = F.expr(LATENESS)
        decided = mark_arrivals(rows, zones, prev_max)
        fresh = decided.filter("counted")
        earlier = earlier_batches(spark, counted_path, batch_id)
        # Only days that can still count or close: their end lies after the previous max ts minus the lateness.
        open_days = F.lit(True) if prev_max is None else F.col("day") >= F.lit((prev_max - dt.timedelta(days=3)).date())
        if earlier is not None:
            fresh = fresh.join(earlier.filter(open_days).select("reading_id", "day"), ["reading_id", "day"], "left_anti")
        keep = fresh.select("reading_id", "site_id", "day", "day_end", "ts", "pm25")
        write_batch(keep, counted_path, batch_id, ["day"])
        closing = F.col("day_end") + lateness <= F.lit(new_max)
        if prev_max is not None:
            closing = closing & (F.col("day_end") + lateness > F.lit(prev_max))
        all_counted = spark.read.parquet(counted_path).filter((F.col("batch_id") <= F.lit(batch_id)) & open_days)
        write_batch(close_days(all_counted.filter(closing)), closed_path, batch_id, [])
        write_batch(spark.createDataFrame([(new_max,)], "max_ts timestamp"), progress_path, batch_id, [])
        rows.unpersist()

    return handle


def start_day_close(
    spark: SparkSession,
    source_dir: str,
    zones: DataFrame,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream landed readings through the daily close; closed days go to ``state_dir/closed``."""
    return run_available(readings_stream(spark, source_dir, max_files_per_trigger), day_close_batch(state_dir, zones), checkpoint)


def read_closed_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every day closed so far: one row per (site, local day)."""
    return spark.read.parquet(os.path.join(state_dir, "closed")).select(
        "site_id", "day", "n_readings", "mean_pm25", "aqi"
    )


def dropped_readings(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Batch audit of the daily close: valid distinct readings that arrived too late, per site-day."""
    decided = mark_arrivals(readings.select("reading_id", "site_id", "ts", "pm25", "received_at"), zones)
    late = decided.filter(~F.col("counted") & valid_pm25("pm25"))
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("day_end")) / F.lit(3_600_000_000.0)
    return late.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("n_dropped"), F.max(delay_hours).alias("max_delay_hours")
    )


def closed_days_batch(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Batch equivalent of the daily close over a whole table: what the stream emits."""
    decided = mark_arrivals(readings.select("reading_id", "site_id", "ts", "pm25", "received_at"), zones)
    top = readings.agg(F.max("ts")).first()[0]
    if top is None:
        return close_days(decided.filter(F.lit(False)))
    closed = decided.filter("counted").filter(F.col("day_end") + F.expr(LATENESS) <= F.lit(top))
    return close_days(closed)


# Daily close with Spark's own watermark ---------------------------------------


def watermarked_daily_close(readings: DataFrame, zones: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Daily close with a built-in watermark: one final row per (site, local day), append mode.

    Each reading is placed on the wall clock of its site's zone, so a tumbling
    one-day window is exactly a local calendar day (25 hours long where daylight
    saving ends). Repeated deliveries are dropped while in the watermark, and a
    window is emitted once the watermark (largest wall time seen, minus
    ``lateness``) passes its end. Lateness is judged per micro-batch and on the
    wall clock of all zones together, so it is coarser than the per-reading rule
    of :func:`day_close_batch`; in exchange all state is managed by Spark.
    """
    z = broadcast_if_small(zones.select("site_id", "tz"))
    local = (
        readings.join(z, "site_id")
        .withColumn("local_ts", F.convert_timezone(F.current_timezone(), F.col("tz"), F.col("ts").cast("timestamp_ntz")).cast("timestamp"))
        .withWatermark("local_ts", lateness)
        .dropDuplicatesWithinWatermark(["reading_id"])
        .filter(valid_pm25("pm25"))
    )
    daily = local.groupBy("site_id", F.window("local_ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).cast("int").alias("n_readings"), F.avg("pm25").alias("mean_pm25")
    )
    return daily.select(
        "site_id", F.to_date(F.col("w.start")).alias("day"), "n_readings", "mean_pm25",
        concentration_to_aqi("mean_pm25").alias("aqi"),
    )


def start_watermarked_day_close(
    spark: SparkSession, source_dir: str, zones: DataFrame, table_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Run :func:`watermarked_daily_close` over landed files into a Parquet table (append mode)."""
    daily = watermarked_daily_close(readings_stream(spark, source_dir, max_files_per_trigger), zones)
    return (
        daily.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_dir)
        .trigger(availableNow=True)
        .start()
    )
