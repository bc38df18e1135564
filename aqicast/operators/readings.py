"""Hourly readings to local days: de-duplication, daily means, quality counts, gaps.

Readings arrive hourly per site with repeated deliveries (exact copies sharing a
``reading_id``). A site's day is the local calendar day in its county's zone, so
every reading is first tied to its site's zone. Daily means are taken over
distinct readings whose PM2.5 is neither null nor NaN.

Shuffle plan of the daily mean: a map-side join to the site zones (broadcast
when the site table is small, else a skew-aware sort-merge join), filtering of
invalid values, a de-duplication by ``reading_id`` after a shuffle over all
partitions (all copies of a reading stream through one task, which keeps one of
them), then the site-day aggregation, with partial aggregation before its shuffle.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqicast.functions.aqi import concentration_to_aqi
from aqicast.functions.dates import date_span, day_end, day_end_epoch, day_start_epoch, local_date
from aqicast.operators.common import BROADCAST_MAX_ROWS, ROWS_PER_TASK, broadcast_if_small, exact_mean, over_all_partitions, run_lengths
from aqicast.session import checkpoint_dir

# Readings later than this past the end of their local day count as late.
LATE_AFTER = "INTERVAL 2 HOURS"

# Concentrations above this are off the AQI scale.
SCALE_TOP = 500.4


def valid_pm25(c: Column | str = "pm25") -> Column:
    """True for a usable concentration: not null and not NaN (negatives and 999.9 stay)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def site_zones(sites: DataFrame, counties: DataFrame) -> DataFrame:
    """Each site with its county and the county's time zone; sites of unknown counties drop out."""
    counties = broadcast_if_small(
        counties.select("county_id", "county_name", "state_name", "tz")
    )
    return sites.select(
        "site_id", "county_id", "aqs_code", "latitude", "longitude"
    ).join(counties, "county_id")


def localize(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings of known sites with their zone and local ``day``; other readings drop out."""
    z = broadcast_if_small(zones.select("site_id", "county_id", "county_name", "tz"))
    return readings.join(z, "site_id").withColumn("day", local_date("ts", "tz"))


def distinct_readings(readings: DataFrame, *shared: str) -> DataFrame:
    """One row per ``reading_id``: repeated deliveries are exact copies, so any copy serves.

    Copies agree in ``shared`` columns too; rows already dealt by these are grouped where they are.

    Written as a grouping with ``first`` (what ``dropDuplicates`` plans to) so
    the result also combines with ``exceptAll``, which fails on a subset
    ``dropDuplicates`` in Spark 4.1.
    """
    keys = [*shared, "reading_id"]
    others = [c for c in readings.columns if c not in keys]
    deduped = readings.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others])
    return deduped.select(*readings.columns)


def _spread_distinct(readings: DataFrame, rows: int, *shared: str) -> DataFrame:
    """:func:`distinct_readings` of a large table of at most ``rows`` rows, in tasks of bounded memory.

    Nearly all ids differ, so grouping before the shuffle would only hold a whole input split
    in memory. The rows are shuffled first, over partitions whose number grows with the table: adaptive
    execution goes by their compressed size and would leave millions of ids to a task. They are dealt by
    ``shared`` columns, in which copies agree, if any are given, else by ``reading_id``.
    """
    return distinct_readings(over_all_partitions(readings, *(shared or ["reading_id"]), rows=rows), *shared)


def _wanted_days(readings: DataFrame, wanted: DataFrame) -> DataFrame:
    """The distinct wanted (site_id, day) pairs, computed once and kept in the checkpoint folder.

    The wanted set may stand at the end of a long plan (a forecast, a log), so it
    is not recomputed by each of its uses.
    """
    checkpoint_dir(readings.sparkSession)
    return wanted.select("site_id", "day").distinct().checkpoint(eager=True)


def _in_time_range(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Readings within a day of the wanted days' span; the range reaches the Parquet scan.

    A local day lies within a day of its UTC date in every zone, so no reading of
    a wanted day is lost.
    """
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return readings.filter(F.lit(False))
    lo = F.lit(first - dt.timedelta(days=2)).cast("timestamp")
    hi = F.lit(last + dt.timedelta(days=3)).cast("timestamp")
    return readings.filter((F.col("ts") >= lo) & (F.col("ts") < hi))


def _valid_local_readings(readings: DataFrame, zones: DataFrame, days: DataFrame | None) -> DataFrame:
    r = readings.select("reading_id", "site_id", "ts", "pm25").filter(valid_pm25("pm25"))
    if days is None:
        # de-duplicate first: the zone join and local-day conversion then run on
        # distinct readings, after the shuffle, with full parallelism
        return localize(_spread_distinct(r, readings.count()), zones)
    r = _in_time_range(r, days)
    if days.limit(BROADCAST_MAX_ROWS + 1).count() > BROADCAST_MAX_ROWS:
        # a large wanted set is applied after aggregation (see site_daily_mean_pm25):
        # filtering raw readings against it would cost a shuffle of the readings
        return localize(_spread_distinct(r, r.count()), zones)
    # a small wanted set filters the readings map-side, before any shuffle
    r = r.join(F.broadcast(days.select("site_id").distinct()), "site_id", "left_semi")
    r = localize(r, zones).join(F.broadcast(days), ["site_id", "day"], "left_semi")
    return distinct_readings(r)


def site_daily_mean_pm25(readings: DataFrame, zones: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(site_id, day, n_readings, mean_pm25) for every site-day with a valid reading.

    ``wanted`` (site_id, day) limits the work to those site-days: readings are
    cut to the wanted time range at the scan and, when the wanted set is small
    enough to broadcast, to the wanted sites and days before any shuffle.
    """
    days = None if wanted is None else _wanted_days(readings, wanted)
    r = _valid_local_readings(readings, zones, days)
    daily = r.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        exact_mean("pm25").alias("mean_pm25"),
    )
    if days is not None:
        # exact restriction to the wanted pairs (already applied map-side when small)
        daily = daily.join(broadcast_if_small(days), ["site_id", "day"], "left_semi")
    return daily


def daily_means_with_late(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """(site_id, day, n_late, collected_pm25, mean_pm25): the daily mean as first collected and as it stands now.

    A reading is late if it arrived more than two hours after its local day ended; the collected mean leaves
    late ones out and is null if all were late.

    Readings are dealt by site and day, so that one shuffle serves both the removal of copies and the means. Those of a
    site with more readings than a task should hold are dealt one by one: not even its busiest day stays in one task.
    """
    r = readings.select("reading_id", "site_id", "ts", "pm25", "received_at").filter(valid_pm25("pm25"))
    late = F.col("received_at") > day_end("day", "tz") + F.expr(LATE_AFTER)
    local = localize(r, zones).select("reading_id", "site_id", "day", "pm25", late.alias("_late"))
    large_site = F.when(F.col("count") > ROWS_PER_TASK, F.col("site_id"))
    rows, large = readings.groupBy("site_id").count().agg(F.sum("count"), F.collect_list(large_site)).first()
    dealt_by = ["site_id", "day"]
    if large:
        local = local.withColumn("_single", F.when(F.col("site_id").isin(large), F.col("reading_id")))
        dealt_by.append("_single")
    return (
        _spread_distinct(local, rows or 0, *dealt_by)
        .groupBy("site_id", "day")
        .agg(
            F.count_if("_late").alias("n_late"),
            exact_mean(F.when(~F.col("_late"), F.col("pm25"))).alias("collected_pm25"),
            exact_mean("pm25").alias("mean_pm25"),
        )
    )


def with_aqi(daily: DataFrame, source: str = "mean_pm25", out: str = "aqi") -> DataFrame:
    """Add the AQI of a (mean) concentration column, converted once."""
    return daily.withColumn(out, concentration_to_aqi(source))


def site_daily_aqi(readings: DataFrame, zones: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Site daily means with their AQI: the collector's measured value for a day."""
    return with_aqi(site_daily_mean_pm25(readings, zones, wanted))


def reading_aqi(readings: DataFrame) -> DataFrame:
    """Every distinct reading with the AQI of its own concentration."""
    r = distinct_readings(readings.select("reading_id", "site_id", "ts", "pm25"))
    return r.withColumn("aqi", concentration_to_aqi("pm25"))


def county_daily_aqi_from_readings(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """County daily mean over all valid readings of its sites, converted to AQI once.

    Busier sites weigh more. A county that holds a large share of the readings
    is still aggregated in parallel: partial sums are built per map task.
    """
    r = _valid_local_readings(readings, zones, None)
    daily = r.groupBy("county_id", "county_name", "day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        exact_mean("pm25").alias("mean_pm25"),
    )
    return with_aqi(daily)


def reading_quality(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Validation counts per site and local day over delivered and distinct readings."""
    per_reading = readings.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("site_id").alias("site_id"),
        F.first("pm25").alias("pm25"),
        F.first("ts").alias("ts"),
        F.first("received_at").alias("received_at"),
    )
    r = localize(per_reading, zones)
    pm = F.col("pm25")
    late = F.col("received_at") > day_end("day", "tz") + F.expr(LATE_AFTER)
    return r.groupBy("site_id", "day").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(pm.isNull()).alias("n_null"),
        F.count_if(F.isnan(pm)).alias("n_nan"),
        F.count_if(pm < 0).alias("n_negative"),
        F.count_if((pm > SCALE_TOP) & ~F.isnan(pm)).alias("n_over_scale"),
        F.count_if(late).alias("n_late"),
        F.count_distinct(F.when(valid_pm25(pm), F.col("ts"))).alias("n_hours"),
    )


def label_match_udf():
    """Pandas UDF: whether two labels agree after NFC normalisation, trimming and case folding.

    Built inside a function so that it is shipped to the Python workers by value
    and needs no installed copy of this package there.
    """
    import unicodedata

    def normalise(text: str) -> str:
        return unicodedata.normalize("NFC", text).strip().casefold()

    @F.pandas_udf("boolean")
    def same_label(label: pd.Series, name: pd.Series) -> pd.Series:
        return pd.Series(
            [a is not None and b is not None and normalise(a) == normalise(b) for a, b in zip(label, name)],
            dtype=bool,
        )

    return same_label


def county_label_mismatches(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Delivered county labels that differ byte for byte from the site's registered county.

    Rows are counted per (site, label) before the join to the registry, so the
    join sees one row per label variant of a site; the Unicode comparison then
    runs on the distinct (label, name) pairs only.
    """
    z = broadcast_if_small(zones.select("site_id", "county_name"))
    per_site = readings.groupBy("site_id", F.col("county").alias("label")).agg(F.count(F.lit(1)).alias("_n"))
    pairs = (
        per_site.join(z, "site_id")
        .filter(F.col("label") != F.col("county_name"))
        .groupBy("label", "county_name")
        .agg(F.sum("_n").alias("n_rows"))
    )
    return pairs.select(
        "label",
        "county_name",
        label_match_udf()("label", "county_name").alias("normalized_match"),
        "n_rows",
    )


def site_day_grid(zones: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every (site, date) of a span, with the site's zone; one row per site and day."""
    return zones.select("site_id", "tz", F.explode(date_span(start, end)).alias("day"))


def day_request_bounds(zones: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Epoch-second bounds of each site's local days: the range of a history request."""
    grid = site_day_grid(zones, start, end)
    return grid.select(
        "site_id",
        "day",
        day_start_epoch("day", "tz").alias("start_epoch"),
        day_end_epoch("day", "tz").alias("end_epoch"),
    )


def missing_site_days(
    daily: DataFrame, zones: DataFrame, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Site-days of the span with no daily value, with the length of their gap run."""
    grid = site_day_grid(zones, start, end).select("site_id", "day")
    missing = grid.join(daily.select("site_id", "day"), ["site_id", "day"], "left_anti")
    return run_lengths(missing, ["site_id"], "day")


def reporting_sites_per_county_day(daily: DataFrame, zones: DataFrame) -> DataFrame:
    """Number of sites with a valid reading per county and local day.

    ``daily`` holds one row per (site, day), so counting its rows counts distinct
    sites exactly; this is cheaper than a sketch and needs no extra state.
    """
    z = broadcast_if_small(zones.select("site_id", "county_id"))
    return (
        daily.select("site_id", "day")
        .join(z, "site_id")
        .groupBy("county_id", "day")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_sites"))
    )


def county_aqi_quantiles(daily_aqi: DataFrame, zones: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of site daily AQI per county.

    ``percentile_approx`` keeps a bounded summary per county and merges partial
    summaries across tasks, so a county with most of the rows costs no more
    memory than a small one; its rank error is at most ``n / accuracy``.
    """
    z = broadcast_if_small(zones.select("site_id", "county_id"))
    q = F.percentile_approx("aqi", [0.5, 0.9], accuracy)
    return (
        daily_aqi.select("site_id", "aqi")
        .join(z, "site_id")
        .groupBy("county_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("county_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
