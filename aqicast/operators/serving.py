"""Serving windows and fixed-forest forecasts: what seeds a prediction and what it says.

A window for day T holds the values of the calendar days T-7 .. T-1, oldest
first, with gaps filled inside the window only. Two ways build it:

* sparse targets (forecast requests): each target explodes into its 7 days,
  which join the daily series on (key, day); 7 rows per target at most;
* dense targets (a backfill over a span): the series is laid on a complete
  calendar per key and the window is read with ``lag``; no join per target day.

Forecasts with the fixed forest run as one higher-order expression per row (see
:func:`aqicast.functions.window.recursive_forecast`), so horizon length does
not grow the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqicast.functions.aqi import aqi_category_name, truncate_aqi
from aqicast.functions.dates import as_date, date_span, forecast_dates, short_day_label, weekday_name
from aqicast.functions.window import (
    fill_window,
    fixed_forest_on_window,
    recursive_forecast,
    window_feature_columns,
)

WINDOW_DAYS = 7


def lookback_calendar(targets: DataFrame, daily: DataFrame, keys: list[str], n: int = WINDOW_DAYS) -> DataFrame:
    """(keys, as_of, k, day, aqi) for k = 1..n: day = as_of - k and its value, or null.

    ``targets`` holds (keys, as_of), repeated rows allowed; ``daily`` holds
    (keys, day, aqi) with one row per key and day.
    """
    t = targets.select(*keys, "as_of").distinct()
    days = t.select(*keys, "as_of", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k")).withColumn(
        "day", F.date_sub("as_of", F.col("k"))
    )
    values = daily.select(*keys, "day", F.col("aqi").cast("double").alias("aqi"))
    return days.join(values, [*keys, "day"], "left").select(*keys, "as_of", "k", "day", "aqi")


def windows_from_lookback(lookback: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, as_of, window, n_present): the filled, oldest-first window per target.

    Each group holds exactly the target's ``n`` lookback rows, so collecting it is bounded.
    """
    grouped = lookback.groupBy(*keys, "as_of").agg(
        F.sort_array(F.collect_list(F.struct("day", "aqi"))).alias("_slots")
    )
    raw = F.transform("_slots", lambda s: s["aqi"])
    return grouped.select(
        *keys,
        "as_of",
        fill_window(raw).alias("window"),
        F.size(F.filter(raw, lambda x: x.isNotNull())).cast("int").alias("n_present"),
    )


def recent_windows(targets: DataFrame, daily: DataFrame, keys: list[str], n: int = WINDOW_DAYS) -> DataFrame:
    """Filled serving windows for (keys, as_of) targets; see :func:`windows_from_lookback`."""
    return windows_from_lookback(lookback_calendar(targets, daily, keys, n), keys)


def full_windows(windows: DataFrame, n: int = WINDOW_DAYS) -> DataFrame:
    """Windows holding exactly ``n`` values; filled windows always do."""
    return windows.filter(F.size("window") == F.lit(n))


def serving_features(windows: DataFrame, keys: list[str], n: int = WINDOW_DAYS, ddof: int = 0) -> DataFrame:
    """The nine model features of each window; serving uses the population std."""
    return windows.select(*keys, "as_of", *window_feature_columns(F.col("window"), "aqi", n, ddof))


def dense_windows(
    daily: DataFrame,
    keys_df: DataFrame,
    keys: list[str],
    first_target: dt.date | str,
    last_target: dt.date | str,
    n: int = WINDOW_DAYS,
    actual: str | None = None,
) -> DataFrame:
    """(keys, target_date, window) for every key of ``keys_df`` and every target date of a span.

    ``keys_df`` holds one row per key (a site table, for example). The series
    is placed on a full calendar from ``first_target - n`` to
    ``last_target - 1``; the window of a target is then its ``n`` previous
    calendar rows, read with ``lag`` in one Window node partitioned by key.
    ``actual`` names a column for the target day's own value (null without one).
    """
    first, last = as_date(first_target), as_date(last_target)
    grid = keys_df.select(
        *keys, F.explode(date_span(first - dt.timedelta(days=n), last)).alias("day")
    )
    values = daily.select(*keys, "day", F.col("aqi").cast("double").alias("aqi"))
    on_grid = grid.join(values, [*keys, "day"], "left")
    w = Window.partitionBy(*keys).orderBy("day")
    raw = F.array(*[F.lag("aqi", i).over(w) for i in range(n, 0, -1)])
    own = [F.col("aqi").alias(actual)] if actual else []
    windows = on_grid.select(*keys, F.col("day").alias("target_date"), raw.alias("_raw"), *own)
    return windows.filter(F.col("target_date") >= F.lit(first)).select(
        *keys, "target_date", fill_window(F.col("_raw")).alias("window"), *([actual] if actual else [])
    )


def predict_on_windows(windows: DataFrame, ddof: int = 0) -> DataFrame:
    """Add ``predicted_aqi``: the fixed forest on each window's serving features."""
    return windows.withColumn("predicted_aqi", fixed_forest_on_window(F.col("window"), WINDOW_DAYS, ddof))


def forecast_steps(windows: DataFrame, keys: list[str], horizon_col: str = "horizon") -> DataFrame:
    """One row per step h = 1..horizon with the fixed-forest prediction of that step.

    Each unrounded prediction enters the window as the newest value.
    """
    preds = recursive_forecast(F.col("window"), F.col(horizon_col), fixed_forest_on_window, WINDOW_DAYS)
    return windows.select(*keys, F.posexplode(preds).alias("_pos", "predicted_aqi")).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("h"), "predicted_aqi"
    )


def with_forecast_labels(steps: DataFrame, as_of: str = "as_of") -> DataFrame:
    """Add target and display dates, weekday and day labels, reported AQI and category."""
    target, display = forecast_dates(as_of, "h")
    return (
        steps.withColumn("target_date", target)
        .withColumn("display_date", display)
        .withColumn("weekday", weekday_name("display_date"))
        .withColumn("day_label", short_day_label("display_date"))
        .withColumn("reported_aqi", truncate_aqi("predicted_aqi"))
        .withColumn("category", aqi_category_name("reported_aqi"))
    )
