"""Jobs over the prediction log: pairing with actuals, first writes, errors, gaps, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqicast.operators import observations as obs
from aqicast.operators import predictions as ops
from aqicast.plans.readings import site_daily_aqi_table
from aqicast.sources import prediction_log as log_store
from aqicast.sources.tables import Tables
from aqicast.session import new_output_dir

# Pairs shown per site in the performance view.
PERFORMANCE_ROWS = 14


def logged_actuals(t: Tables, log: DataFrame) -> DataFrame:
    """Measured site daily AQI, computed only for the site-days the log mentions."""
    wanted = log.select("site_id", F.col("target_date").alias("day"))
    return site_daily_aqi_table(t, wanted=wanted).select("site_id", "day", "aqi")


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged prediction paired with the measured daily AQI of its site and day."""
    t = Tables(spark, data_dir)
    log = t.prediction_log
    return ops.compare_predictions(log, logged_actuals(t, log))


def prediction_log_first_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction per site and day: the first one written, with the number logged."""
    return ops.first_writes(Tables(spark, data_dir).prediction_log)


def prediction_error_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and model variant: pairs, MAE, bias, RMSE and the dates covered."""
    t = Tables(spark, data_dir)
    log = t.prediction_log
    return ops.error_by_site(ops.compare_predictions(log, logged_actuals(t, log)))


def prediction_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates between each site's first and last logged day that have no log row."""
    return ops.log_gaps(Tables(spark, data_dir).prediction_log)


def performance_report(spark: SparkSession, data_dir: str, n: int = PERFORMANCE_ROWS) -> DataFrame:
    """Per site, the latest ``n`` pairs of logged prediction and reported daily AQI."""
    t = Tables(spark, data_dir)
    actual = obs.site_observed_daily_aqi(obs.typed_observations(t.observations), t.monitor_sites)
    pairs = t.prediction_log.join(
        actual.select("site_id", F.col("date").alias("target_date"), F.col("aqi").alias("actual_aqi")),
        ["site_id", "target_date"],
    )
    latest = Window.partitionBy("site_id").orderBy(F.desc("target_date"), F.desc("log_seq"))
    kept = pairs.withColumn("_rank", F.row_number().over(latest)).filter(F.col("_rank") <= n)
    return kept.select(
        "site_id", F.col("target_date").alias("date"), "log_seq", "actual_aqi", "predicted_aqi"
    )


def export_prediction_log_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log as a headered CSV folder per site, read back as written."""
    target = out_dir or new_output_dir(spark, "prediction-log-csv")
    log_store.write_csv(Tables(spark, data_dir).prediction_log, target)
    back = log_store.read_csv(spark, target)
    return back.select("log_seq", "site_id", F.col("Date").alias("date"), F.col("Predicted_AQI").alias("predicted_aqi"))
