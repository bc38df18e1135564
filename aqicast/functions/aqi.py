"""The PM2.5 air-quality index scale and its health categories, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US EPA 24-hour PM2.5 breakpoints, lowest band first: (c_lo, c_hi, i_lo, i_hi),
# concentrations in ug/m3 and index values as whole numbers.
PM25_BREAKPOINTS = (
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 500.4, 301, 500),
)

# Index reported for any concentration above the last band.
OFF_SCALE_AQI = 501

# Health categories by reported (truncated) AQI: (highest AQI in the category,
# category, colour name, card background, card text colour). The last category
# has no upper bound.
AQI_CATEGORIES = (
    (50, "Good", "Green", "#2b9348", "white"),
    (100, "Moderate", "Yellow", "#f7d44c", "yellow"),
    (150, "Unhealthy for Sensitive Groups", "Orange", "#f89938", "black"),
    (200, "Unhealthy", "Red", "#f26666", "white"),
    (300, "Very Unhealthy", "Purple", "#a37ac4", "white"),
    (None, "Hazardous", "Maroon", "#931f1f", "white"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interpolate_index(c: Column, i_hi: int, i_lo: int, c_hi: float, c_lo: float) -> Column:
    """Linear map of a concentration onto one index band, rounded half to even.

    The order of operations is slope first, then offset, in double arithmetic;
    it decides which values land exactly on a .5 tie.
    """
    slope = F.lit(float(i_hi - i_lo)) / F.lit(c_hi - c_lo)
    return F.bround(slope * (c - F.lit(c_lo)) + F.lit(float(i_lo)), 0)


def concentration_to_aqi(pm25: Column | str) -> Column:
    """Whole-number AQI of a PM2.5 concentration.

    The first band whose upper bound is at least the value applies, so a value
    between two bands (12.05) takes the upper band and negatives extrapolate the
    first band. Above the scale the result is 501; null and NaN give null.
    """
    c = _col(pm25).cast("double")
    expr = F.when(c.isNull() | F.isnan(c), F.lit(None))
    for c_lo, c_hi, i_lo, i_hi in PM25_BREAKPOINTS:
        expr = expr.when(c <= F.lit(c_hi), interpolate_index(c, i_hi, i_lo, c_hi, c_lo))
    return expr.otherwise(F.lit(float(OFF_SCALE_AQI))).try_cast("int")


def truncate_aqi(aqi: Column | str) -> Column:
    """Reported AQI: cut toward zero (50.9 is reported as 50); NaN gives null."""
    c = _col(aqi)
    return F.when(F.isnan(c.cast("double")), F.lit(None)).otherwise(c.try_cast("int"))


def aqi_category(aqi: Column | str) -> Column:
    """Struct of (category, colour, background, text_colour) for an AQI value.

    The value is truncated first, so 50.9 is Good and 300.9 Very Unhealthy;
    negatives are Good. Null gives null.
    """
    reported = truncate_aqi(aqi)

    def card(category, colour, background, text_colour):
        return F.struct(
            F.lit(category).alias("category"),
            F.lit(colour).alias("colour"),
            F.lit(background).alias("background"),
            F.lit(text_colour).alias("text_colour"),
        )

    expr = F.when(reported.isNull(), F.lit(None))
    for upper, *style in AQI_CATEGORIES:
        if upper is None:
            return expr.otherwise(card(*style))
        expr = expr.when(reported <= F.lit(upper), card(*style))
    return expr


def aqi_category_name(aqi: Column | str) -> Column:
    """Category name alone; see :func:`aqi_category`."""
    return aqi_category(aqi).getField("category")
