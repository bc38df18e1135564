"""Jobs that build serving windows and fixed-forest forecasts, and score them.

The fixed three-tree forest (:func:`aqicast.functions.window.fixed_forest`)
makes these jobs exactly checkable; the trained-model versions live in
:mod:`aqicast.plans.models`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqicast.functions.aqi import aqi_category_name, truncate_aqi
from aqicast.functions.window import fixed_forest_on_features
from aqicast.operators import features as feat
from aqicast.operators import serving
from aqicast.operators.observations import county_daily_mean_aqi
from aqicast.plans.observations import typed_observations_of
from aqicast.plans.readings import SPAN_END, site_daily_aqi_table, zones_of
from aqicast.session import checkpoint_dir
from aqicast.sources.tables import Tables

# First target date of a backfill: the first day with a full week of span before it.
BACKFILL_START = "2024-09-08"

# Run date of the county forecast: the day after the last observations.
COUNTY_FORECAST_AS_OF = "2024-12-01"

SITE = ["site_id"]


def request_targets(t: Tables) -> DataFrame:
    """Distinct (site_id, as_of) of the forecast requests."""
    return t.forecast_requests.select("site_id", "as_of").distinct()


def _lookback_days(targets: DataFrame) -> DataFrame:
    """The (site_id, day) pairs a set of 7-day windows reads."""
    return targets.select("site_id", F.explode(F.sequence(F.date_sub("as_of", 7), F.date_sub("as_of", 1))).alias("day"))


def request_daily_aqi(t: Tables, targets: DataFrame) -> DataFrame:
    """Site daily AQI restricted, before any shuffle, to the days the targets look back on."""
    return site_daily_aqi_table(t, wanted=_lookback_days(targets))


def request_windows(t: Tables) -> DataFrame:
    """Filled serving windows of every distinct requested (site, run date)."""
    targets = request_targets(t)
    return serving.recent_windows(targets, request_daily_aqi(t, targets), SITE)


def lookback_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested (site, run date), the seven days before it with their AQI or a gap."""
    t = Tables(spark, data_dir)
    targets = request_targets(t)
    return serving.lookback_calendar(targets, request_daily_aqi(t, targets), SITE)


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled seven-value window, oldest first, that seeds each requested forecast."""
    return request_windows(Tables(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine prediction-time features of each requested window (population std)."""
    return serving.serving_features(request_windows(Tables(spark, data_dir)), SITE)


def site_training_table(t: Tables) -> DataFrame:
    daily = site_daily_aqi_table(t).select("site_id", "day", "aqi")
    return feat.training_table(daily, SITE, "day", "aqi")


def site_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site training table from reading-based daily AQI: label, row lags, rolling mean and std."""
    return site_training_table(Tables(spark, data_dir))


def rolling_stats_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row lags 1 and 7 with rolling mean and sample std for every site-day, none dropped."""
    daily = site_daily_aqi_table(Tables(spark, data_dir)).select("site_id", "day", "aqi")
    return feat.rolling_stats_all_rows(daily, SITE, "day", "aqi")


def predict_next_day_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site training row scored by the fixed forest (sample-std features)."""
    rows = site_training_table(Tables(spark, data_dir))
    return rows.select("site_id", "day", "aqi", fixed_forest_on_features().alias("prediction"))


def measured_windows(t: Tables, first: str = BACKFILL_START, last: str = SPAN_END) -> DataFrame:
    """(site_id, target_date, window, aqi) for every site-day of the span with a measured AQI."""
    daily = site_daily_aqi_table(t).select("site_id", "day", "aqi")
    return serving.dense_windows(daily, zones_of(t), SITE, first, last, actual="aqi").filter(F.col("aqi").isNotNull())


def hindcast_table(
    t: Tables,
    first: str = BACKFILL_START,
    last: str = SPAN_END,
    sites: DataFrame | None = None,
    daily: DataFrame | None = None,
) -> DataFrame:
    """(site_id, target_date, window, predicted_aqi) for every known site and target day.

    ``daily`` may pass in site daily AQI already computed by the caller.
    """
    zones = zones_of(t) if sites is None else sites
    daily = (site_daily_aqi_table(t) if daily is None else daily).select("site_id", "day", "aqi")
    windows = serving.dense_windows(daily, zones, SITE, first, last)
    return serving.predict_on_windows(windows)


def hindcast_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every site and day of the span, the one-day prediction from the seven days before it."""
    return hindcast_table(Tables(spark, data_dir))


def backtest_fixed_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, error of fixed-forest hindcasts against the measured daily AQI."""
    hindcasts = serving.predict_on_windows(measured_windows(Tables(spark, data_dir)))
    pairs = hindcasts.withColumn("_err", F.col("predicted_aqi") - F.col("aqi"))
    worst = F.min(F.struct(F.negative(F.abs("_err")), F.col("target_date"))).getField("target_date")
    return pairs.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.abs("_err")).alias("mae"),
        F.avg("_err").alias("bias"),
        worst.alias("worst_day"),
    )


def requests_of(t: Tables) -> DataFrame:
    """Distinct (site_id, as_of, horizon) forecast requests with a horizon of at least one day."""
    return t.forecast_requests.select("site_id", "as_of", "horizon").distinct().filter(F.col("horizon") >= 1)


def request_daily_through_horizon(t: Tables) -> DataFrame:
    """Site daily AQI of every day a request looks back on or forecasts, computed once.

    One readings pass serves both the seed windows and the actuals that score
    the forecasts; the result (a few rows per request) is checkpointed.
    """
    requests = requests_of(t)
    days = requests.select(
        "site_id",
        F.explode(F.sequence(F.date_sub("as_of", 7), F.date_add("as_of", F.col("horizon") - 1))).alias("day"),
    )
    checkpoint_dir(t.spark)
    return site_daily_aqi_table(t, wanted=days).checkpoint(eager=True)


def request_forecasts(t: Tables, daily: DataFrame | None = None) -> DataFrame:
    """Fixed-forest forecast steps of every distinct (site, run date, horizon) request.

    ``daily`` may hold site daily AQI covering the seed windows (else it is computed).
    """
    requests = requests_of(t)
    targets = requests.select("site_id", "as_of").distinct()
    if daily is None:
        windows = request_windows(t)
    else:
        windows = serving.recent_windows(targets, daily.select("site_id", "day", "aqi"), SITE)
    seeded = requests.join(windows.select("site_id", "as_of", "window"), ["site_id", "as_of"])
    steps = serving.forecast_steps(seeded, ["site_id", "as_of", "horizon"])
    return serving.with_forecast_labels(steps)


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive forecast per request with dates, weekday labels, reported AQI and category."""
    return request_forecasts(Tables(spark, data_dir)).select(
        "site_id",
        "as_of",
        "horizon",
        "h",
        "target_date",
        "display_date",
        "weekday",
        "day_label",
        "predicted_aqi",
        "reported_aqi",
        "category",
    )


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of request forecasts by lead time, against the measured AQI of the target date."""
    t = Tables(spark, data_dir)
    daily = request_daily_through_horizon(t)
    fc = request_forecasts(t, daily).select("site_id", "target_date", "h", "predicted_aqi", "reported_aqi")
    actual = daily.select("site_id", F.col("day").alias("target_date"), "aqi")
    pairs = fc.join(actual, ["site_id", "target_date"])
    err = F.col("predicted_aqi") - F.col("aqi")
    hit = aqi_category_name("reported_aqi") == aqi_category_name("aqi")
    return pairs.groupBy("h").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.avg(hit.cast("double")).alias("category_hit_rate"),
    )


def county_windows(t: Tables, as_of: str) -> DataFrame:
    """Filled serving window of every county series for one run date, from the daily means of the week before it."""
    typed = typed_observations_of(t)
    run_date = F.lit(as_of).cast("date")
    week = typed.filter(F.col("date").between(F.date_sub(run_date, serving.WINDOW_DAYS), F.date_sub(run_date, 1)))
    daily = county_daily_mean_aqi(week).filter(F.col("aqi").isNotNull()).select("county", F.col("date").alias("day"), "aqi")
    targets = typed.select("county").distinct().withColumn("as_of", run_date)
    return serving.recent_windows(targets, daily, ["county"])


def county_forecast_fixed(spark: SparkSession, data_dir: str, as_of: str = COUNTY_FORECAST_AS_OF, horizon: int = 7) -> DataFrame:
    """Seven-day fixed-forest forecast for every county series from its own daily mean AQI."""
    seeded = county_windows(Tables(spark, data_dir), as_of).withColumn("horizon", F.lit(horizon))
    steps = serving.forecast_steps(seeded, ["county", "as_of"])
    labelled = serving.with_forecast_labels(steps)
    return labelled.select(
        "county",
        "h",
        "target_date",
        "display_date",
        "predicted_aqi",
        truncate_aqi("predicted_aqi").alias("reported_aqi"),
    )


def forecast_skill_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step h: error of request forecasts and of a persistence forecast, and the skill score.

    The persistence forecast repeats the newest value of the seed window at every
    step. ``skill = 1 - mae / persistence_mae``: positive when the forecast beats
    persistence. Targets without a measured AQI are left out.
    """
    t = Tables(spark, data_dir)
    daily = request_daily_through_horizon(t)
    requests = requests_of(t)
    targets = requests.select("site_id", "as_of").distinct()
    windows = serving.recent_windows(targets, daily.select("site_id", "day", "aqi"), SITE)
    seeded = requests.join(windows.select("site_id", "as_of", "window"), ["site_id", "as_of"])
    seeded = seeded.withColumn("_last", F.element_at("window", -1))
    steps = serving.forecast_steps(seeded, ["site_id", "as_of", "horizon", "_last"])
    steps = steps.withColumn("target_date", F.date_add("as_of", F.col("h") - 1))
    actual = daily.select("site_id", F.col("day").alias("target_date"), "aqi")
    pairs = steps.join(actual, ["site_id", "target_date"])
    mae = F.avg(F.abs(F.col("predicted_aqi") - F.col("aqi")))
    persistence = F.avg(F.abs(F.col("_last") - F.col("aqi")))
    return (
        pairs.groupBy("h")
        .agg(F.count(F.lit(1)).alias("n_pairs"), mae.alias("mae"), persistence.alias("persistence_mae"))
        .withColumn("skill", F.when(F.col("persistence_mae") > 0, 1 - F.col("mae") / F.col("persistence_mae")))
    )
