"""PM2.5 to air quality index, as a native Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of

# PM2.5 breakpoints: (concentration low, concentration high, index low, index high).
# The last band is extrapolated above its top: there is no cap at 500.
PM25_BANDS = [
    (0.0, 9.0, 0.0, 50.0),
    (9.1, 35.4, 51.0, 100.0),
    (35.5, 55.4, 101.0, 150.0),
    (55.5, 125.4, 151.0, 200.0),
    (125.5, 225.4, 201.0, 300.0),
    (225.5, 325.4, 301.0, 500.0),
]

# Daily-worst categories by index: (lowest index of the category, name).
AQI_CATEGORIES = [
    (0, "good"),
    (51, "moderate"),
    (101, "usg"),
    (151, "unhealthy"),
    (201, "very_unhealthy"),
    (301, "hazardous"),
]


def _band_value(c: Column, band) -> Column:
    c_lo, c_hi, i_lo, i_hi = band
    slope = (F.lit(i_hi) - F.lit(i_lo)) / (F.lit(c_hi) - F.lit(c_lo))
    return slope * (c - F.lit(c_lo)) + F.lit(i_lo)


def aqi_from_pm25(c) -> Column:
    """Index of a concentration: first band whose top is at least the value, else the last.

    Null and infinity give null, a value at or below 0 gives 0, and the linear value is
    rounded half to even.  Apply NaN-to-null first: NaN sorts above numbers.
    """
    c = col_of(c).cast("double")
    chain = None
    for band in PM25_BANDS[:-1]:
        cond = c <= F.lit(band[1])
        chain = F.when(cond, _band_value(c, band)) if chain is None else chain.when(cond, _band_value(c, band))
    linear = chain.otherwise(_band_value(c, PM25_BANDS[-1]))
    return (F.when(c.isNull(), F.lit(None).cast("long"))
            .when(c <= 0, F.lit(0).cast("long"))
            .otherwise(F.rint(linear).try_cast("long")))


def aqi_category(aqi) -> Column:
    """Category name of an index value; negatives count as good, null stays null."""
    a = col_of(aqi)
    chain = F.when(a.isNull(), F.lit(None).cast("string"))
    for low, name in reversed(AQI_CATEGORIES[1:]):
        chain = chain.when(a >= F.lit(low), F.lit(name))
    return chain.otherwise(F.lit(AQI_CATEGORIES[0][1]))
