"""Cleaning of the landed observations for training: registered names, restored AQI values, repeats merged.

County and state texts match the registry after Unicode normalisation (NFC), trimming and case folding. Those
run in Python once per distinct pair of texts, not per row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqicast.functions.aqi import concentration_to_aqi
from aqicast.operators.common import broadcast_if_small
from aqicast.operators.observations import OBSERVATION_COLUMNS, parse_observation_date


def plain_form_udf():
    """Pandas UDF: a text in NFC, without surrounding white space and case; shipped to the workers by value."""
    import unicodedata

    @F.pandas_udf("string")
    def plain_form(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else unicodedata.normalize("NFC", text).strip().casefold())

    return plain_form


def registered_names(rows: DataFrame, counties: DataFrame) -> DataFrame:
    """(county, state, county_name, state_name) for every pair of texts that fits exactly one registered county."""
    plain = plain_form_udf()
    texts = rows.select("county", "state").distinct()
    registry = (
        counties.groupBy(plain("county_name").alias("_county"), plain("state_name").alias("_state"))
        .agg(F.count(F.lit(1)).alias("_matches"), F.first("county_name").alias("county_name"), F.first("state_name").alias("state_name"))
        .where("_matches = 1")
    )
    keyed = texts.withColumns({"_county": plain("county"), "_state": plain("state")})
    return keyed.join(broadcast_if_small(registry), ["_county", "_state"]).select("county", "state", "county_name", "state_name")


def _known(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def judged_observations(raw: DataFrame, counties: DataFrame) -> DataFrame:
    """Landed rows with their clean values in ``clean`` and, where a row is unusable, the first ``reason`` for it."""
    names = broadcast_if_small(registered_names(raw, counties))
    aqi = F.coalesce(_known(F.col("daily_aqi")), concentration_to_aqi("pm25").cast("double"))
    changed = {"county": F.col("county_name"), "state": F.col("state_name"), "daily_aqi": aqi}
    clean = F.struct(
        parse_observation_date("obs_date").alias("date"),
        *(changed.get(name, F.col(name)).alias(name) for name in OBSERVATION_COLUMNS),
    )
    judged = raw.join(names, ["county", "state"], "left").select(*raw.columns, clean.alias("clean"))
    reason = F.when(F.col("clean.date").isNull(), "date").when(F.col("clean.county").isNull(), "county")
    return judged.withColumn("reason", reason.when(F.col("clean.daily_aqi").isNull(), "daily_aqi"))


def merged_repeats(judged: DataFrame) -> DataFrame:
    """Usable rows, those equal in all columns as one with their number in ``n_copies``."""
    return judged.where("reason IS NULL").select("clean.*").groupBy("date", *OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
