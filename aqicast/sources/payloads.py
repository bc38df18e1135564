"""Stored responses of the pollution-history service, parsed against a declared schema.

A response body is a JSON document with one ``list`` entry per hour of the
requested local day. Bodies are parsed once with ``from_json`` in permissive
mode; text that is not a JSON object lands in a corrupt-record field instead of
failing the job, which tells an unreadable body apart from a valid ``{}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMPONENTS = T.StructType(
    [T.StructField(name, T.DoubleType()) for name in ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")]
)

# Declared schema of a response body; ``_unreadable`` receives text that does not parse.
BODY_SCHEMA = T.StructType(
    [
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField(
            "list",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("main", T.StructType([T.StructField("aqi", T.DoubleType())])),
                        T.StructField("components", _COMPONENTS),
                        T.StructField("dt", T.LongType()),
                    ]
                )
            ),
        ),
        T.StructField("_unreadable", T.StringType()),
    ]
)

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unreadable"}

# Why a payload gives no hourly entries.
FAILED = "failed"
UNPARSEABLE = "unparseable"
EMPTY = "empty"
USABLE = "usable"


def parsed_body(body: Column | str = "body") -> Column:
    """The body as a struct of :data:`BODY_SCHEMA`; null for a null body."""
    col = F.col(body) if isinstance(body, str) else body
    return F.from_json(col, BODY_SCHEMA, PARSE_OPTIONS)


def _valid_json(body: Column) -> Column:
    """Is the whole text one JSON value? As the first of two array elements, nothing may follow it."""
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    return F.coalesce(F.try_variant_get(pair, "$[1]", "int") == 0, F.lit(False))


def with_parsed(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``readable`` and ``reason`` to each payload row.

    ``readable``: the body is valid JSON from its first to its last character. ``reason``: failed (status
    other than 200 or no body), unparseable, empty (no or empty ``list``) or usable.
    """
    doc = parsed_body("body")
    df = payloads.withColumn("doc", doc)
    readable = _valid_json(F.col("body"))
    has_entries = F.coalesce(F.size("doc.list") > 0, F.lit(False))
    reason = (
        F.when((F.col("status_code") != 200) | F.col("body").isNull(), F.lit(FAILED))
        .when(~readable, F.lit(UNPARSEABLE))
        .when(~has_entries, F.lit(EMPTY))
        .otherwise(F.lit(USABLE))
    )
    return df.withColumn("readable", readable).withColumn("reason", reason)


def pm25_values(doc: Column) -> Column:
    """The non-null ``components.pm2_5`` values of a parsed body's entries, in order."""
    values = F.transform(F.coalesce(doc["list"], F.array()), lambda e: e["components"]["pm2_5"])
    return F.filter(values, lambda v: v.isNotNull())


def hourly_entries(payloads: DataFrame) -> DataFrame:
    """One row per hourly entry of a usable payload; any other payload gives one null row."""
    parsed = with_parsed(payloads)
    entries = F.when(F.col("reason") == USABLE, F.col("doc.list"))
    exploded = parsed.select(
        "payload_id",
        "site_id",
        "request_date",
        "fetched_at",
        F.posexplode_outer(entries).alias("pos", "entry"),
    )
    return exploded.select(
        "payload_id",
        "site_id",
        "request_date",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.timestamp_seconds(F.col("entry.dt")).alias("entry_ts"),
        F.col("entry.components.pm2_5").cast("double").alias("pm25"),
    )


def reason_counts(payloads: DataFrame) -> DataFrame:
    """Number of payloads by reason (failed, unparseable, empty, usable)."""
    return with_parsed(payloads).groupBy("reason").agg(F.count(F.lit(1)).alias("n_payloads"))


def payload_means(payloads: DataFrame) -> DataFrame:
    """Per payload: ``n_values`` (non-null PM2.5 entries of a readable body) and their plain mean.

    The sum is exact (decimal arithmetic, rounded to double once), so a mean
    that lands on an AQI rounding tie is not pushed across it by float error.
    """
    parsed = with_parsed(payloads)
    values = F.when(F.col("readable"), pm25_values(F.col("doc"))).otherwise(F.array().cast("array<double>"))
    n = F.size(values)
    exact = "decimal(30,10)"
    total = F.aggregate(
        values, F.lit(0).cast(exact), lambda acc, v: F.try_add(acc, v.try_cast(exact)).try_cast(exact)
    ).cast("double")
    total = F.coalesce(total, F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v))  # values too large for decimal
    return parsed.select(
        "payload_id",
        "site_id",
        "request_date",
        "fetched_at",
        n.cast("int").alias("n_values"),
        F.when(n > 0, total / n).alias("mean_pm25"),
    )
