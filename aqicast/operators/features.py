"""Supervised training tables: row lags with rolling mean and std of the previous rows.

Lags count rows of a series, not calendar days, so a gap in the dates is jumped
over. Every window is partitioned by the series key and ordered by date, and all
lag and frame expressions share one Window node, so one shuffle builds the table.
A series holds at most one row per day, which bounds each window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqicast.functions.window import feature_names


def _sample_std(values: list[Column], mean: Column) -> Column:
    ss = sum(((v - mean) * (v - mean) for v in values[1:]), (values[0] - mean) * (values[0] - mean))
    return F.sqrt(ss / F.lit(float(len(values) - 1)))


def lag_rolling_features(
    series: DataFrame,
    keys: list[str],
    date_col: str,
    value_col: str = "aqi",
    n_lags: int = 7,
) -> DataFrame:
    """Add ``{value}_lag_1..n``, ``{value}_rolling_mean_n`` and ``{value}_rolling_std_n``.

    The rolling statistics cover the ``n`` rows before the current one (which is
    left out); the std is the sample form. Both are null unless all ``n`` values
    exist, which is the case exactly when every lag is non-null.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    names = feature_names(value_col, n_lags)
    value = F.col(value_col).cast("double")
    lagged = series.select(
        *series.columns,
        *[F.lag(value, i).over(w).alias(names[i - 1]) for i in range(1, n_lags + 1)],
    )
    lags = [F.col(n) for n in names[:n_lags]]
    mean = sum(lags[1:], lags[0]) / F.lit(float(n_lags))
    return lagged.withColumn(names[n_lags], mean).withColumn(
        names[n_lags + 1], _sample_std(lags, F.col(names[n_lags]))
    )


def is_training_row(value_col: str = "aqi", n_lags: int = 7) -> Column:
    """Do the label and all features of a row of :func:`lag_rolling_features` exist?"""
    exists = F.col(value_col).isNotNull()
    for name in feature_names(value_col, n_lags):
        exists = exists & F.col(name).isNotNull()
    return exists


def training_table(
    series: DataFrame,
    keys: list[str],
    date_col: str,
    value_col: str = "aqi",
    n_lags: int = 7,
) -> DataFrame:
    """The training rows: label and all features non-null.

    The first ``n`` rows of a series go, as do a null day and the ``n`` rows after it.
    """
    feats = lag_rolling_features(series, keys, date_col, value_col, n_lags)
    return feats.filter(is_training_row(value_col, n_lags)).select(
        *keys, date_col, F.col(value_col).cast("double").alias(value_col), *feature_names(value_col, n_lags)
    )


def with_fewer_lags(table: DataFrame, keys: list[str], date_col: str, n_lags: int, value_col: str = "aqi") -> DataFrame:
    """The rows of a training table with only their newest ``n_lags`` lags, and mean and std over those."""
    names = feature_names(value_col, n_lags)
    lags = [F.col(name) for name in names[:n_lags]]
    mean = sum(lags[1:], lags[0]) / F.lit(float(n_lags))
    return table.select(
        *keys, date_col, value_col, *names[:n_lags], mean.alias(names[n_lags]), _sample_std(lags, mean).alias(names[n_lags + 1])
    )


def rolling_stats_all_rows(series: DataFrame, keys: list[str], date_col: str, value_col: str = "aqi", n: int = 7) -> DataFrame:
    """Lags 1 and ``n``, rolling mean and sample std over the previous ``n`` rows, every row kept.

    ``n_prev`` counts the earlier rows in the frame (at most ``n``); the rolling
    values are null until all ``n`` exist.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    frame = w.rowsBetween(-n, -1)
    v = F.col(value_col).cast("double")
    n_prev = F.count(v).over(frame)
    full = n_prev == F.lit(n)
    return series.select(
        *keys,
        date_col,
        v.alias(value_col),
        F.lag(v, 1).over(w).alias(f"{value_col}_lag_1"),
        F.lag(v, n).over(w).alias(f"{value_col}_lag_{n}"),
        F.when(full, F.avg(v).over(frame)).alias(f"{value_col}_rolling_mean_{n}"),
        F.when(full, F.stddev_samp(v).over(frame)).alias(f"{value_col}_rolling_std_{n}"),
        n_prev.cast("int").alias("n_prev"),
    )


def rows_per_series(df: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Row count per series key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
