"""Prediction-log operators: pairing with actuals, first writes, error summaries, gaps.

The log is append-only and may hold a (site, day) twice; the first row written
(smallest ``log_seq``) is the one that counts. Group-wise choices are made with
aggregations (``min`` over a struct) rather than ranking windows, so they
aggregate partially before the shuffle and stay cheap for any group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqicast.operators.common import run_lengths


def compare_predictions(log: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner join of log rows to measured daily AQI on (site, day); repeated log rows repeat."""
    a = actuals.select("site_id", F.col("day").alias("target_date"), F.col("aqi").cast("double").alias("actual_aqi"))
    return log.join(a, ["site_id", "target_date"]).select(
        "log_seq",
        "site_id",
        F.col("target_date").alias("date"),
        "actual_aqi",
        "predicted_aqi",
        "model_variant",
    )


def first_writes(log: DataFrame) -> DataFrame:
    """One row per (site, day): the smallest ``log_seq`` row and how many rows were logged."""
    first = F.min(F.struct("log_seq", "predicted_aqi", "model_variant", "logged_at"))
    return (
        log.groupBy("site_id", "target_date")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_logged"))
        .select(
            "site_id",
            "target_date",
            "_first.log_seq",
            "_first.predicted_aqi",
            "_first.model_variant",
            "_first.logged_at",
            "n_logged",
        )
    )


def error_by_site(pairs: DataFrame) -> DataFrame:
    """MAE, bias and RMSE per (site, variant) over compared pairs, every pair counted."""
    err = F.col("predicted_aqi") - F.col("actual_aqi")
    return pairs.groupBy("site_id", "model_variant").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def log_gaps(log: DataFrame) -> DataFrame:
    """Dates between a site's first and last logged day with no log row, with their run length."""
    spans = log.groupBy("site_id").agg(F.min("target_date").alias("_lo"), F.max("target_date").alias("_hi"))
    days = spans.select("site_id", F.explode(F.sequence("_lo", "_hi")).alias("date"))
    logged = log.select("site_id", F.col("target_date").alias("date"))
    missing = days.join(logged, ["site_id", "date"], "left_anti")
    return run_lengths(missing, ["site_id"], "date")


def new_days_only(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Candidate (site_id, target_date) rows the log does not hold yet: the first write wins."""
    return candidates.join(log.select("site_id", "target_date"), ["site_id", "target_date"], "left_anti")


def valid_actuals(daily: DataFrame, aqi_col: str = "aqi", drop_zero: bool = False) -> DataFrame:
    """Days that have a measured AQI; an AQI of 0 is a valid value unless ``drop_zero``."""
    keep = F.col(aqi_col).isNotNull()
    if drop_zero:
        keep = keep & (F.col(aqi_col) != 0)
    return daily.filter(keep)


def sort_by_date(df: DataFrame, keys: list[str], date_col: str = "date") -> DataFrame:
    """Rows in series order, for output (windows order rows themselves)."""
    return df.orderBy(*keys, date_col)
