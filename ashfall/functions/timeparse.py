"""Time expressions: reading instants, latency and freshness, satellite ordinal times, keys."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .numeric import col_of

# Freshness thresholds in whole minutes: status 0 up to FRESH, 1 up to STALE, else 2.
FRESH_MINUTES = 160
STALE_MINUTES = 250

ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def parse_instant(c) -> Column:
    """ISO-8601 text ('...Z' or '... +00:00') as a UTC instant; unparseable gives null."""
    return F.try_to_timestamp(col_of(c))


def is_iso_instant(c) -> Column:
    """True when the text is an ISO-8601 date-time that parses."""
    c = col_of(c)
    return c.rlike(ISO_INSTANT_PATTERN) & F.try_to_timestamp(c).isNotNull()


def shift_hours(ts, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), col_of(ts))


def latency_minutes(ts, as_of) -> Column:
    """Whole minutes from ``ts`` to ``as_of``, truncated toward zero; may be negative."""
    return F.timestamp_diff("MINUTE", col_of(ts), col_of(as_of)).cast("long")


def freshness_status(latency) -> Column:
    """0 up to 160 minutes, 1 up to 250, else 2; null latency gives null."""
    m = col_of(latency)
    return (F.when(m.isNull(), F.lit(None).cast("int"))
            .when(m <= FRESH_MINUTES, F.lit(0))
            .when(m <= STALE_MINUTES, F.lit(1))
            .otherwise(F.lit(2))).cast("int")


def ordinal_midnight(year, day_of_year) -> Column:
    """Midnight UTC of day ``day_of_year`` (1-based) of ``year``."""
    start = F.make_date(col_of(year).cast("int"), F.lit(1), F.lit(1))
    return F.to_timestamp(F.date_add(start, (col_of(day_of_year) - 1).cast("int")))


def detection_time(year_day, hhmm) -> Column:
    """Ordinal 'YYYYDDD' (number or text) plus a numeric HHMM added to midnight.

    Hours are floor(T / 100) and minutes floor(T mod 100), so 2400 rolls into
    the next day.  Null or unparseable parts give null.
    """
    yd = col_of(year_day).try_cast("double").try_cast("long")
    t = col_of(hhmm).try_cast("double")
    midnight = ordinal_midnight(F.floor(yd / 1000), yd % 1000)
    minutes = F.floor(t / 100) * 60 + F.floor(F.pmod(t, F.lit(100.0)))
    return F.when(yd.isNotNull() & t.isNotNull(),
                  F.timestamp_add("MINUTE", minutes.cast("long"), midnight))


def plume_time(text) -> Column:
    """'YYYYDDD HHMM' text: HH hours and MM minutes added to the day's midnight; null if the year has no such day."""
    s = F.trim(col_of(text))
    parts = F.split(s, " ")
    day = parts.getItem(0)
    hm = parts.getItem(1)
    ok = s.rlike(r"^\d{7} \d{4}$")
    year = F.substring(day, 1, 4).try_cast("int")
    doy = F.substring(day, 5, 3).try_cast("int")
    hh = F.substring(hm, 1, 2).try_cast("long")
    mm = F.substring(hm, 3, 2).try_cast("long")
    midnight = ordinal_midnight(year, doy)
    return F.when(ok & (F.year(midnight) == year), F.timestamp_add("MINUTE", hh * 60 + mm, midnight))


def iso_z(ts) -> Column:
    """Instant as 'YYYY-MM-DDTHH:MM:SSZ' (fractional seconds dropped)."""
    return F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def dated_key(prefix: str, stem: str, ext: str, ts) -> Column:
    """'prefix/YYYY/MM/DD/stem_YYYYMMDD_HHMMSSZ.ext' from a run instant."""
    ts = col_of(ts)
    return F.concat(F.lit(prefix + "/"), F.date_format(ts, "yyyy/MM/dd"), F.lit(f"/{stem}_"),
                    F.date_format(ts, "yyyyMMdd_HHmmss"), F.lit(f"Z.{ext}"))


def in_hour_window(ts, start_hour: int, end_hour: int) -> Column:
    """Hour of ``ts`` in [start, end); wraps midnight when start > end."""
    h = F.hour(col_of(ts))
    if start_hour <= end_hour:
        return (h >= start_hour) & (h < end_hour)
    return (h >= start_hour) | (h < end_hour)


def wall_clock(ts, zone) -> Column:
    """A UTC instant as wall-clock time in the row's zone; a null or unknown zone gives null."""
    local = F.convert_timezone(F.lit("UTC"), col_of(zone), col_of(ts).cast("timestamp_ntz"))
    return F.when(col_of(zone).isin(*_known_zones()), local).cast("timestamp_ntz")


@lru_cache(maxsize=1)
def _known_zones() -> tuple[str, ...]:
    """The zone names that Spark accepts."""
    jvm = SparkSession.active()._jvm
    return tuple(sorted(jvm.java.lang.String.join(",", jvm.java.time.ZoneId.getAvailableZoneIds()).split(",")))
