"""Column expressions shared by the operators; all run inside the JVM."""

from .aqi import aqi_category, aqi_from_pm25
from .numeric import clamp_non_negative, nan_to_null, round_half_away, round_half_even, text_to_double
from .text import title_case
from .timeparse import (
    dated_key,
    detection_time,
    freshness_status,
    in_hour_window,
    is_iso_instant,
    iso_z,
    latency_minutes,
    parse_instant,
    plume_time,
    shift_hours,
    wall_clock,
)

__all__ = [
    "aqi_category", "aqi_from_pm25", "clamp_non_negative", "nan_to_null", "round_half_away",
    "round_half_even", "text_to_double", "title_case", "detection_time", "freshness_status",
    "in_hour_window", "is_iso_instant", "iso_z", "latency_minutes", "parse_instant", "plume_time",
    "shift_hours", "wall_clock", "dated_key",
]
