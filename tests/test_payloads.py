"""Fire and smoke payloads end to end on small made-up feeds written as a feed_payloads table."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ashfall.plans import detections, payloads, plumes
from ashfall.sources.payloads import parse_state, with_features
from ashfall.sources.tables import SCHEMAS, table_path


def square(x0, y0, size=1.0):
    return [[[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size], [x0, y0]]]


def smoke_feature(ring, density, satellite="GOES-EAST", start="2026219 1200", end="2026219 1400"):
    return {"type": "Feature", "properties": {"Satellite": satellite, "Density": density, "Start": start, "End": end},
            "geometry": {"type": "Polygon", "coordinates": ring}}


def fire_feature(lat, lon, time, frp=None, year_day="2026193", **extra):
    props = {"Lat": lat, "Lon": lon, "YearDay": year_day, "Time": time, **extra}
    if frp is not None:
        props["FRP"] = frp
    return {"type": "Feature", "properties": props, "geometry": {"type": "Point", "coordinates": [lon, lat]}}


def collection(features):
    return json.dumps({"type": "FeatureCollection", "features": features})


T0 = dt.datetime(2026, 8, 7, 14, 30)


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """A feed_payloads table of made-up smoke and fire payloads covering the odd cases."""
    rotated = [[[1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0], [1.0, 0.0]]]
    smoke = [
        # payload 1: two identical rings (second dropped), one rotated copy (kept), classes incl. Heavy and a code
        (1, "k1", T0, collection([smoke_feature(square(0, 0), "Light"), smoke_feature(square(0, 0), "Dense"),
                                  smoke_feature(rotated, " med ", satellite="GOES-WEST"),
                                  smoke_feature(square(5, 5, 2.0), "Heavy", satellite=None, start="2026219 2400"),
                                  smoke_feature(square(9, 9), 27, end="2026219 1300")])),
        # payload 2: empty feature list 10.5 hours after the stored plumes ended -> retain
        (2, "k1", T0 + dt.timedelta(hours=10), collection([])),
        # payload 3: no features key at all, 30.5 hours after the stored plumes ended -> expire
        (3, "k1", T0 + dt.timedelta(hours=30), json.dumps({"type": "FeatureCollection"})),
        # payload 4: empty again -> nothing
        (4, "k1", T0 + dt.timedelta(hours=31), collection([])),
        # payload 5: not valid JSON -> skipped entirely
        (5, "k1", T0 + dt.timedelta(hours=32), '{"type":"FeatureCollection","features":[{"type":'),
        # payload 6: another source key with one plume of density code 5
        (6, "k2", T0, collection([smoke_feature(square(2, 2), 5)])),
    ]
    fire = [
        # FRP absent from every feature -> 0; Source present once (null elsewhere stays null)
        (10, "f1", T0, collection([fire_feature(40.00001, -100.00004, 1200, Source="VIIRS"),
                                   fire_feature(40.00002, -100.00003, "1230"),
                                   fire_feature(41.0, -101.0, 2400)]) + '{"type":"Feat'),
        # FRP sentinel and rounding; a null time wins its position; cut-off document afterwards
        (11, "f1", T0 + dt.timedelta(hours=1), collection([
            fire_feature(39.0, -99.0, 1200, frp=-999.0, Source="MODIS", Satellite="Aqua"),
            fire_feature(39.0, -99.0, None, frp=1.015, Source="MODIS", Satellite="Aqua"),
            fire_feature(39.0, -99.0, 1300, frp=-1.0, Source="MODIS", Satellite="Aqua")])),
        (12, "f1", T0 + dt.timedelta(hours=2), '{"type":"FeatureCollection","features":[{"type":"Feature"'),
    ]
    rows = [(pid, "smoke", key, at - dt.timedelta(minutes=5), at, body.encode()) for pid, key, at, body in smoke]
    rows += [(pid, "fire", key, at - dt.timedelta(minutes=5), at, body.encode()) for pid, key, at, body in fire]
    folder = str(tmp_path_factory.mktemp("payloads"))
    spark.createDataFrame(rows, SCHEMAS["feed_payloads"]).coalesce(1).write.parquet(
        table_path(folder, "feed_payloads"))
    return folder


def by_id(df, key="payload_id"):
    return {r[key]: r for r in df.collect()}


def test_parse_audit_states(spark, feed_dir):
    audit = by_id(payloads.payload_parse_audit(spark, feed_dir))
    assert audit[1].parse_state == "complete" and audit[1].feature_count == 5
    assert audit[3].parse_state == "complete" and audit[3].has_features is False and audit[3].feature_count is None
    assert audit[5].parse_state == "broken" and audit[5].feature_count is None
    assert audit[10].parse_state == "recovered" and audit[10].feature_count == 3
    assert audit[12].parse_state == "broken"


def test_plume_rows_drop_repeated_geometry_only(spark, feed_dir):
    rows = plumes.plume_rows(spark, feed_dir).where("payload_id = 1").orderBy("feature_pos").collect()
    assert [r.feature_pos for r in rows] == [0, 2, 3, 4]
    assert rows[2].start_utc == dt.datetime(2026, 8, 8, 0, 0)
    assert rows[3].density == "27" and rows[0].vertex_count == 5


def test_density_and_satellite_counts(spark, feed_dir):
    dens = {(r.payload_id, r.density_class): r.plume_count for r in plumes.plume_density_counts(spark, feed_dir).collect()}
    assert {k: v for k, v in dens.items() if k[0] == 1} == {(1, "Light"): 1, (1, "Medium"): 1, (1, "Dense"): 1,
                                                            (1, "Heavy"): 1}
    assert {k: v for k, v in dens.items() if k[0] == 2} == {(2, "Light"): 0, (2, "Medium"): 0, (2, "Dense"): 0}
    assert 5 not in {k[0] for k in dens}
    sats = {(r.payload_id, r.satellite): r.plume_count for r in plumes.plume_satellite_counts(spark, feed_dir).collect()}
    assert sats == {(1, "GOES-EAST"): 2, (1, "GOES-WEST"): 1, (6, "GOES-EAST"): 1}


def test_snapshot_policy_branches(spark, feed_dir):
    policy = by_id(plumes.plume_snapshot_policy(spark, feed_dir))
    assert set(policy) == {1, 2, 3, 4, 6}
    assert (policy[1].action, policy[1].features, policy[1].staleness_hours) == ("replace", 4, 0.0)
    assert policy[1].last_scan == dt.datetime(2026, 8, 7, 14, 0)
    assert (policy[2].action, policy[2].is_fallback, policy[2].features) == ("retain", True, 4)
    assert policy[2].staleness_hours == pytest.approx(10.5)
    assert (policy[3].action, policy[3].features, policy[3].last_scan) == ("expire", 0, None)
    assert policy[3].staleness_hours == pytest.approx(30.5)
    assert (policy[4].action, policy[4].staleness_hours, policy[4].last_scan) == ("nothing", None, None)
    fresh = by_id(plumes.stored_plume_freshness(spark, feed_dir))
    assert (fresh[1].stored_count, fresh[2].stored_count, fresh[4].stored_count) == (0, 4, 0)


def test_status_and_metric_records(spark, feed_dir):
    status = by_id(plumes.plume_status_records(spark, feed_dir))
    assert status[2].is_fallback and status[2].display_date == "2026-08-07"
    assert status[2].start_utc_min is None and status[1].start_utc_min == "2026-08-07T12:00:00Z"
    assert status[1].archived_geojson_key == "hms/archive/2026/08/07/smoke_20260807_143000Z.geojson"
    assert status[1].counts_by_density == {"Light": 1, "Medium": 1, "Dense": 1, "Heavy": 1}
    metrics = by_id(plumes.plume_metric_records(spark, feed_dir))
    assert metrics[3].plume_table_truncated == 1 and metrics[4].plume_age_hours == 0.0
    assert metrics[1].stream == "hms-smoke-plumes" and metrics[1].environment == "dev"


def test_smoke_plumes_final_store(spark, feed_dir):
    stored = plumes.smoke_plumes(spark, feed_dir).collect()
    assert {(r.source_key, r.payload_id) for r in stored} == {("k2", 6)}


def test_detections_defaults_rounding_and_latest(spark, feed_dir):
    rows = by_id(detections.detection_rows(spark, feed_dir).where("payload_id = 10"), "feature_pos")
    assert [rows[i].frp for i in range(3)] == [0.0, 0.0, 0.0]
    assert rows[0].source == "VIIRS" and rows[1].source is None and rows[0].satellite == "Unknown"
    assert (rows[0].latitude, rows[0].longitude) == (40.0, -100.0)
    assert rows[2].utc_ts == dt.datetime(2026, 7, 13, 0, 0)
    latest = detections.fire_detects(spark, feed_dir).collect()
    p10 = [r for r in latest if r.payload_id == 10]
    assert len(p10) == 2
    p11 = [r for r in latest if r.payload_id == 11]
    assert len(p11) == 1 and p11[0].utc_ts is None and p11[0].frp == 1.01
    assert not [r for r in latest if r.payload_id == 12]


def test_current_detections_skip_broken_payload(spark, feed_dir):
    current = detections.current_detections(detections.fire_payloads(spark, feed_dir)).collect()
    assert {r.payload_id for r in current} == {11}


def test_parse_state_tells_one_value_from_a_document_with_more_text(spark):
    texts = {'{"features": []}': "complete", '\n {"features": []}\n': "complete", "[1, 2]": "complete", "7": "complete",
             '{"a": 1}]}]}': "recovered", '{"a": 1} {"b": 2}': "recovered", '{"a": 1}, {"b": 2}': "recovered",
             '{"a": 1}}': "recovered", '{"a": [1': "broken", "": "broken", "<html>": "broken"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_state(F.col("text")).alias("state"))
    assert dict(rows.collect()) == texts


def test_first_document_after_a_new_line_is_read(spark):
    rows = spark.createDataFrame([(bytearray(b'\n{"features": [{"properties": {"FRP": 1}}]}'),)], "content binary")
    assert with_features(rows).first().doc_ok
