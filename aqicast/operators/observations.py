"""The daily observations file: typed load, date checks, repeats, county series.

Observations land as text dates in a few forms. The lenient load keeps rows
whose date parses and sets the others aside; the strict load fails on any bad
date. County series group by the county text exactly as stored, so a label with
a trailing space is its own series, as in the single-county trainer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqicast.functions.aqi import aqi_category_name, concentration_to_aqi, truncate_aqi
from aqicast.operators.common import broadcast_if_small, exact_mean

# Lowest whole AQI that is unhealthy for at least sensitive groups.
UNHEALTHY_AQI = 101

# The 20 observation columns after the date, in file order.
OBSERVATION_COLUMNS = [
    "county",
    "state",
    "daily_aqi",
    "site_latitude",
    "site_longitude",
    "source",
    "site_code",
    "poc",
    "pm25",
    "units",
    "daily_obs_count",
    "percent_complete",
    "aqs_parameter_code",
    "aqs_parameter_desc",
    "cbsa_code",
    "cbsa_name",
    "state_code",
    "county_code",
    "site_name",
]

# Accepted date texts: ISO (4-digit year, 2-digit month and day) and US
# month/day/year with 1- or 2-digit month and day.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Text shown in an error for at most this many distinct bad dates.
STRICT_ERROR_EXAMPLES = 20


def _stripped(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_observation_date(obs_date: Column | str = "obs_date") -> Column:
    """Calendar date of a date text, or null when it fits no accepted form.

    Surrounding white space is ignored; the day must exist ('2024-02-30' fails).
    """
    raw = F.col(obs_date) if isinstance(obs_date, str) else obs_date
    text = _stripped(raw)
    iso = F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))
    us = F.when(text.rlike(US_DATE_SHAPE), F.try_to_date(text, "M/d/yyyy"))
    return F.coalesce(iso, us)


def is_bad_date_text(obs_date: Column | str = "obs_date") -> Column:
    """True for a non-empty date text that does not parse; null and blank are missing, not bad."""
    raw = F.col(obs_date) if isinstance(obs_date, str) else obs_date
    text = _stripped(raw)
    return raw.isNotNull() & (F.length(text) > 0) & parse_observation_date(raw).isNull()


def typed_observations(raw: DataFrame) -> DataFrame:
    """Rows whose date parses, with a real ``date`` first and the other 19 columns unchanged."""
    parsed = raw.withColumn("date", parse_observation_date("obs_date"))
    return parsed.filter(F.col("date").isNotNull()).select("date", *OBSERVATION_COLUMNS)


def quarantined_observations(raw: DataFrame) -> DataFrame:
    """Rows whose date is null or does not parse, exactly as they landed."""
    return raw.filter(parse_observation_date("obs_date").isNull())


def bad_date_texts(raw: DataFrame) -> DataFrame:
    """(obs_date, n_rows) for every distinct bad date text, exactly as stored."""
    return (
        raw.select("obs_date")
        .filter(is_bad_date_text("obs_date"))
        .groupBy("obs_date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


class BadObservationDates(ValueError):
    """Raised by the strict load when date texts do not parse; ``dates`` holds every one with its row count."""

    def __init__(self, message: str, dates: DataFrame):
        super().__init__(message)
        self.dates = dates


def strict_typed_observations(raw: DataFrame) -> DataFrame:
    """Typed rows, or :class:`BadObservationDates` naming the bad texts when any exist.

    Rows with a null or blank date are missing values and are dropped, as in the
    lenient load. The message shows the most frequent bad texts; the
    error's ``dates`` is a DataFrame of all of them.
    """
    bad = bad_date_texts(raw)
    examples = bad.orderBy(F.desc("n_rows"), "obs_date").limit(STRICT_ERROR_EXAMPLES).collect()
    if examples:
        shown = ", ".join(f"{r['obs_date']!r} ({r['n_rows']} rows)" for r in examples)
        total = bad.count()
        raise BadObservationDates(f"{total} distinct date texts do not parse, including: {shown}", bad)
    return typed_observations(raw)


def observation_duplicates(raw: DataFrame) -> DataFrame:
    """Distinct rows stored more than once (all 20 columns equal, nulls equal), with copies.

    Grouping on all columns aggregates partially before the shuffle, so a row
    repeated very many times is collapsed on each map task first.
    """
    cols = ["obs_date", *OBSERVATION_COLUMNS]
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("obs_date", "site_code", "poc", "county", "daily_aqi", "pm25", "copies")
    )


def aqi_recheck(typed: DataFrame) -> DataFrame:
    """Rows whose stored AQI differs from the AQI of their daily mean concentration."""
    both = typed.filter(F.col("daily_aqi").isNotNull() & F.col("pm25").isNotNull())
    checked = both.withColumn("recomputed_aqi", concentration_to_aqi("pm25"))
    return checked.filter(F.col("recomputed_aqi") != F.col("daily_aqi")).select(
        "date",
        "site_code",
        "poc",
        "pm25",
        "daily_aqi",
        "recomputed_aqi",
        (F.col("daily_aqi") - F.col("recomputed_aqi")).alias("diff"),
    )


def county_daily_mean_aqi(typed: DataFrame) -> DataFrame:
    """The trainer's daily series: per county text and date, the mean AQI over all site rows.

    Null AQIs are skipped; a day whose rows are all null keeps a null mean.
    """
    return typed.groupBy("county", "date").agg(
        exact_mean("daily_aqi").alias("aqi"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def site_observed_daily_aqi(typed: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and date, the mean reported AQI over all its instruments and rows."""
    s = broadcast_if_small(sites.select("site_id", F.col("aqs_code").alias("site_code")))
    return (
        typed.select("site_code", "date", "daily_aqi")
        .join(s, "site_code")
        .groupBy("site_id", "date")
        .agg(F.count(F.lit(1)).alias("n_rows"), exact_mean("daily_aqi").alias("aqi"))
    )


def select_county(typed: DataFrame, county: str) -> DataFrame:
    """Rows of one county by exact, case-sensitive name: no trimming or normalisation."""
    return typed.filter(F.col("county") == F.lit(county))


def filter_period(df: DataFrame, start, end, date_col: str = "date") -> DataFrame:
    """Rows dated from ``start`` to ``end`` inclusive (a training period)."""
    return df.filter(F.col(date_col).between(F.lit(start), F.lit(end)))


def category_days(county_daily: DataFrame) -> DataFrame:
    """Days per county series and health category, from the truncated daily mean."""
    valid = county_daily.filter(F.col("aqi").isNotNull() & ~F.isnan("aqi"))
    return (
        valid.withColumn("category", aqi_category_name(truncate_aqi("aqi")))
        .groupBy("county", "category")
        .agg(F.count(F.lit(1)).alias("n_days"))
    )


def unhealthy_episodes(county_daily: DataFrame, least: int = UNHEALTHY_AQI) -> DataFrame:
    """Longest runs of consecutive dates on which a county's AQI reaches ``least``, with their mean and peak.

    A date without an AQI ends a run; of equal peaks the first date counts. Dates of one run share the
    difference between the date and its rank, which numbers the runs.
    """
    days = county_daily.filter((F.col("aqi") >= least) & ~F.isnan("aqi"))
    rank = F.row_number().over(Window.partitionBy("county").orderBy("date"))
    return (
        days.withColumn("_run", F.date_sub("date", rank))
        .groupBy("county", "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("n_days"),
            exact_mean("aqi").alias("mean_aqi"),
            F.max("aqi").alias("peak_aqi"),
            F.min(F.struct(F.negative("aqi"), F.col("date"))).getField("date").alias("peak_date"),
        )
        .drop("_run")
    )


def observation_keys(typed: DataFrame) -> DataFrame:
    """Distinct (site_code, date) already stored; the guard against appending twice."""
    return typed.select("site_code", "date").filter(F.col("site_code").isNotNull()).distinct()
