"""Sensor readings: normalise feed features into rows, then add AQI, latency and freshness.

One declarative ``FeedSpec`` per feed says which feature properties become
which columns, whether concentrations are clamped at zero, how many hours
the reading time moves forward and which columns get a per-snapshot default.
All of it compiles to one projection over the scan: no shuffle except the
removal of exact repeats, and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    aqi_from_pm25,
    clamp_non_negative,
    freshness_status,
    latency_minutes,
    nan_to_null,
    parse_instant,
    shift_hours,
    text_to_double,
)

# Feature property -> output column, beyond the fields every monitor feed shares
# (monitorID, coordinates, lastValidUTCTime, timezone, PM2.5_1hr, PM2.5_nowcast, siteName).
AIRNOW_FIELDS = [
    ("deploymentType", "deployment_type"),
    ("deviceType", "device_type"),
    ("instrumentDescription", "instrument"),
    ("AQSID", "aqsid"),
    ("fullAQSID", "full_aqsid"),
]
MOBILE_FIELDS = [
    ("deploymentType", "deployment_type"),
    ("AQSID", "aqsid"),
    ("fullAQSID", "full_aqsid"),
]


@dataclass(frozen=True)
class FeedSpec:
    """How one monitor feed's features become current-table rows."""

    feeds: tuple[str, ...]
    extra_fields: tuple[tuple[str, str], ...] = ()
    shift_hours: int = 1
    clamp: bool = True
    # property -> default used when no feature of the snapshot carries the key at all
    snapshot_defaults: dict[str, str] = field(default_factory=dict)
    # feeds the snapshot defaults apply to (all of ``feeds`` when empty)
    default_feeds: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        head = ["snapshot_id", "feature_pos", "unit_id", "latitude", "longitude", "utc_ts", "timezone",
                "raw_pm25", "nowcast", "site_name"]
        return head + [c for _, c in self.extra_fields] + ["aqi", "latency_mins", "status"]


AIRNOW = FeedSpec(feeds=("airnow",), extra_fields=tuple(AIRNOW_FIELDS))
CLARITY = FeedSpec(feeds=("clarity",))
MOBILE = FeedSpec(feeds=("airsis", "wrcc"), extra_fields=tuple(MOBILE_FIELDS),
                  snapshot_defaults={"deploymentType": "Temporary"})

FEED_SPECS = {"airnow": AIRNOW, "clarity": CLARITY, "airsis": MOBILE, "wrcc": MOBILE}

# Every monitor feed in one pass; columns a feed lacks come out null.
ALL_MONITORS = FeedSpec(feeds=("airnow", "clarity", "airsis", "wrcc"), extra_fields=tuple(AIRNOW_FIELDS),
                        snapshot_defaults={"deploymentType": "Temporary"}, default_feeds=("airsis", "wrcc"))


# Feature properties the jobs read, as the scalar columns ``flatten_features`` gives them.
PROPERTY_COLUMNS = {
    "monitorID": "p_monitor_id",
    "lastValidUTCTime": "p_last_valid_utc_time",
    "timezone": "p_timezone",
    "PM2.5_1hr": "p_pm25_1hr",
    "PM2.5_nowcast": "p_pm25_nowcast",
    "siteName": "p_site_name",
    "deploymentType": "p_deployment_type",
    "deviceType": "p_device_type",
    "instrumentDescription": "p_instrument_description",
    "AQSID": "p_aqsid",
    "fullAQSID": "p_full_aqsid",
}
# Keys whose mere presence in a feature matters (per-snapshot defaults).
PRESENCE_KEYS = ["deploymentType"]


def flatten_features(features: DataFrame) -> DataFrame:
    """Feature rows with the properties the jobs read pulled out of the map as text columns.

    Scalar columns keep later grouping and de-duplication on hash aggregates;
    a map column would force sort-based aggregation.
    """
    props = F.col("properties")
    return features.select(
        "snapshot_id", "feed", "fetched_at", "feature_pos", "coordinates",
        *[props.getItem(k).alias(c) for k, c in PROPERTY_COLUMNS.items()],
        *[F.map_contains_key(props, F.lit(k)).alias(f"_has_key_{k}") for k in PRESENCE_KEYS])


def distinct_features(features: DataFrame) -> DataFrame:
    """Flattened feature rows with exact repeats dropped (equal (snapshot_id, feature_pos) means a copy)."""
    return flatten_features(features).distinct()


def prop(name: str) -> Column:
    """A feature property of a flattened feature row."""
    return F.col(PROPERTY_COLUMNS[name])


def concentration(name: str, clamp: bool) -> Column:
    value = nan_to_null(text_to_double(prop(name)))
    return clamp_non_negative(value) if clamp else value


def enrich(df: DataFrame, as_of: Column | str = "fetched_at") -> DataFrame:
    """Add aqi (from nowcast), latency_mins and status relative to ``as_of``."""
    as_of_col = F.col(as_of) if isinstance(as_of, str) else as_of
    return (df.withColumn("aqi", aqi_from_pm25("nowcast"))
            .withColumn("latency_mins", latency_minutes("utc_ts", as_of_col))
            .withColumn("status", freshness_status("latency_mins")))


def snapshot_key_presence(features: DataFrame, keys: list[str]) -> DataFrame:
    """Per snapshot, whether any feature carries each key (a present null counts)."""
    aggs = [F.bool_or(F.col(f"_has_key_{k}")).alias(f"_has_{k}") for k in keys]
    return features.groupBy("snapshot_id").agg(*aggs)


def normalize_monitors(features: DataFrame, spec: FeedSpec, keep: list[str] | None = None,
                       repeats: bool = False) -> DataFrame:
    """Current-table rows of one feed spec over every snapshot in ``features``.

    Exact repeats count once; rows without a parseable reading time are
    dropped.  ``keep`` lists input columns carried through (e.g. ``feed``).
    ``repeats`` leaves exact repeats in, for jobs that sort them out themselves.
    """
    features = features.where(F.col("feed").isin(*spec.feeds))
    rows = flatten_features(features) if repeats else distinct_features(features)
    defaults = spec.snapshot_defaults
    if defaults:
        scope = rows.where(F.col("feed").isin(*spec.default_feeds)) if spec.default_feeds else rows
        presence = snapshot_key_presence(scope, list(defaults))
        rows = rows.join(F.broadcast(presence), "snapshot_id", "left")  # one row per snapshot
    return _project(rows, spec, keep or [], with_defaults=bool(defaults))


def normalize_rows(features: DataFrame, spec: FeedSpec, keep: list[str] | None = None) -> DataFrame:
    """Row-local normalisation: no de-duplication and no per-snapshot defaults.

    For streams, where a snapshot may be split across batches; columns that
    need a per-snapshot default come out as reported.
    """
    rows = flatten_features(features.where(F.col("feed").isin(*spec.feeds)))
    return _project(rows, spec, keep or [], with_defaults=False)


def _project(rows: DataFrame, spec: FeedSpec, keep: list[str], with_defaults: bool) -> DataFrame:
    defaults = spec.snapshot_defaults if with_defaults else {}
    extras = []
    for key, out in spec.extra_fields:
        value = prop(key)
        if key in defaults:
            defaulted = F.when(F.col(f"_has_{key}"), value).otherwise(F.lit(defaults[key]))
            if spec.default_feeds:
                defaulted = F.when(F.col("feed").isin(*spec.default_feeds), defaulted).otherwise(value)
            value = defaulted
        extras.append(value.alias(out))
    ts = parse_instant(prop("lastValidUTCTime"))
    if spec.shift_hours:
        ts = shift_hours(ts, spec.shift_hours)
    out = rows.select(
        *[F.col(c) for c in keep],
        "snapshot_id", "feature_pos", "fetched_at",
        prop("monitorID").alias("unit_id"),
        F.get(F.col("coordinates"), 1).alias("latitude"),
        F.get(F.col("coordinates"), 0).alias("longitude"),
        ts.alias("utc_ts"),
        prop("timezone").alias("timezone"),
        concentration("PM2.5_1hr", spec.clamp).alias("raw_pm25"),
        concentration("PM2.5_nowcast", spec.clamp).alias("nowcast"),
        prop("siteName").alias("site_name"),
        *extras,
    ).where(F.col("utc_ts").isNotNull())
    return enrich(out).select(*keep, *spec.columns, "fetched_at")


def enriched_monitor_readings(features: DataFrame) -> DataFrame:
    """Enriched rows of every monitor feed, tagged by ``feed``, in one column layout.

    Columns a feed lacks are null.  One scan and one de-duplication serve all
    feeds; used by the cross-feed reports.
    """
    return normalize_monitors(features, ALL_MONITORS, keep=["feed"])


def purple_air_rows(purple: DataFrame, repeats: bool = False) -> DataFrame:
    """Current PurpleAir rows: no clamping, no hour shift; NaN becomes null.  ``repeats`` leaves repeated lines in."""
    rows = purple if repeats else purple.dropDuplicates(["snapshot_id", "line_no"])
    out = rows.select(
        "snapshot_id", "line_no", "fetched_at",
        F.col("sensor_index").cast("string").alias("unit_id"),
        nan_to_null("latitude").alias("latitude"),
        nan_to_null("longitude").alias("longitude"),
        parse_instant("utc_ts").alias("utc_ts"),
        nan_to_null("epa_pm25").alias("corrected_pm25"),
        nan_to_null("epa_nowcast").alias("nowcast"),
        "timezone",
        nan_to_null("raw_pm25").alias("raw_pm25"),
    ).where(F.col("utc_ts").isNotNull())
    return enrich(out)


PURPLE_COLUMNS = ["snapshot_id", "line_no", "unit_id", "latitude", "longitude", "utc_ts", "corrected_pm25",
                  "nowcast", "timezone", "raw_pm25", "aqi", "latency_mins", "status"]
