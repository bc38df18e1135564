"""Jobs over the daily observations file: load, checks, county series, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqicast.functions.aqi import aqi_category, truncate_aqi
from aqicast.operators import cleaning
from aqicast.operators import features as feat
from aqicast.operators import observations as ops
from aqicast.operators import readings as rops
from aqicast.sources import observations_store as store
from aqicast.sources.tables import Tables
from aqicast.session import new_output_dir

# The county the single-county trainer selects.
DEFAULT_COUNTY = "Ashgrove"

# Training period of the standard model.
STANDARD_PERIOD = ("2024-01-01", "2024-07-31")


def typed_observations_of(t: Tables) -> DataFrame:
    return ops.typed_observations(t.observations)


def county_series(t: Tables) -> DataFrame:
    """The county daily mean AQI series of a data folder."""
    return ops.county_daily_mean_aqi(typed_observations_of(t))


def ingest_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed observations with a real date; rows whose date does not parse are quarantined.

    Writes the typed rows to a table partitioned by year and the quarantined rows,
    unchanged, to a second table; the source file is never rewritten. Returns the
    typed table as written.
    """
    target = out_dir or new_output_dir(spark, "observations")
    paths = store.ingest(Tables(spark, data_dir).observations, target)
    return store.read_typed(spark, paths.typed)


def clean_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Observations ready for training: real dates, registered county names, restored AQI values, repeats merged.

    Writes them to a table that a retrain can read, and unusable rows, unchanged but for the reason, to a second
    one; the source is never rewritten. Returns the clean table as written, with the number of copies of each row.
    """
    t = Tables(spark, data_dir)
    paths = store.paths_under(out_dir or new_output_dir(spark, "clean-observations"))
    judged = cleaning.judged_observations(t.observations, t.counties)
    clean = cleaning.merged_repeats(judged)
    clean.withColumn("year", F.year("date")).write.mode("errorifexists").partitionBy("year").parquet(paths.typed)
    judged.where("reason IS NOT NULL").drop("clean").write.mode("errorifexists").parquet(paths.quarantine)
    return spark.read.parquet(paths.typed).select(*clean.columns)


def observation_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct date text that would make the strict training load fail, with its row count."""
    return ops.bad_date_texts(Tables(spark, data_dir).observations)


def observation_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows stored more than once, with their number of copies."""
    return ops.observation_duplicates(Tables(spark, data_dir).observations)


def observation_aqi_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose stored AQI differs from the AQI of their daily mean concentration."""
    return ops.aqi_recheck(typed_observations_of(Tables(spark, data_dir)))


def county_daily_mean_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trainer's series: mean AQI per county text and date over all site rows."""
    return county_series(Tables(spark, data_dir)).select("county", "date", "aqi", "n_rows")


def county_observations(spark: SparkSession, data_dir: str, county: str = DEFAULT_COUNTY) -> DataFrame:
    """One county's observation rows by exact name, repeats kept."""
    typed = typed_observations_of(Tables(spark, data_dir))
    return ops.select_county(typed, county).select(
        "date", "county", "site_code", "poc", "daily_aqi", "pm25", "source"
    )


def site_observed_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and date, the mean reported AQI over all its instruments."""
    t = Tables(spark, data_dir)
    return ops.site_observed_daily_aqi(typed_observations_of(t), t.monitor_sites)


def aqi_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, label colour and display colours for every distinct reported daily AQI."""
    obs = Tables(spark, data_dir).observations
    values = obs.select("daily_aqi").filter(F.col("daily_aqi").isNotNull()).distinct()
    card = aqi_category("daily_aqi")
    return values.select(
        "daily_aqi",
        truncate_aqi("daily_aqi").alias("reported_aqi"),
        card["category"].alias("category"),
        card["colour"].alias("colour"),
        card["background"].alias("background"),
        card["text_colour"].alias("text_colour"),
    )


def county_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each county series spent in each health category."""
    return ops.category_days(county_series(Tables(spark, data_dir)))


def county_path_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading-based county AQI against the mean of reported site AQIs, per county and day."""
    t = Tables(spark, data_dir)
    zones = rops.site_zones(t.monitor_sites, t.counties)
    readings_path = rops.county_daily_aqi_from_readings(t.hourly_readings, zones).select(
        "county_name", "day", F.col("aqi").alias("readings_aqi")
    )
    obs_path = (
        county_series(t)
        .filter(F.col("aqi").isNotNull())
        .select(F.col("county").alias("county_name"), F.col("date").alias("day"), F.col("aqi").alias("observations_aqi"))
    )
    joined = readings_path.join(obs_path, ["county_name", "day"])
    return joined.select(
        "county_name",
        "day",
        "readings_aqi",
        "observations_aqi",
        (F.col("readings_aqi") - F.col("observations_aqi")).alias("diff"),
    )


def county_training_table(t: Tables, period: tuple[str, str] | None = None) -> DataFrame:
    series = county_series(t)
    if period is not None:
        series = ops.filter_period(series, *period)
    return feat.training_table(series, ["county"], "date", "aqi")


def smoke_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county's pollution episodes: runs of unhealthy days with their length, mean and peak."""
    return ops.unhealthy_episodes(county_series(Tables(spark, data_dir)))


def training_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county series: days after aggregation and rows left for training."""
    lagged = feat.lag_rolling_features(county_series(Tables(spark, data_dir)), ["county"], "date")
    return lagged.groupBy("county").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(feat.is_training_row()).alias("n_training")
    )


def county_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table per county series: label, seven row lags, rolling mean and sample std."""
    return county_training_table(Tables(spark, data_dir))


def standard_training_features(
    spark: SparkSession, data_dir: str, period: tuple[str, str] = STANDARD_PERIOD
) -> DataFrame:
    """The county training table for the standard model: series limited to the period first."""
    return county_training_table(Tables(spark, data_dir), period)


def export_observations_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed observations written as one headered CSV folder with the original headers.

    Returns the file read back as text and renamed to snake case.
    """
    target = out_dir or new_output_dir(spark, "observations-csv")
    typed = typed_observations_of(Tables(spark, data_dir))
    store.write_csv(typed, target)
    back = store.read_csv(spark, target)
    return back.select(
        F.col("date").alias("date"),
        "county",
        F.col("daily_aqi").cast("double").alias("daily_aqi"),
        "site_code",
        F.col("pm25").cast("double").alias("pm25"),
    )
