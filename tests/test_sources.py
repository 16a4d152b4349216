"""Raw feed readers: CSV, GeoJSON and payload files round-trip into the table shapes the jobs read."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ashfall.operators.readings import AIRNOW, normalize_monitors, purple_air_rows
from ashfall.sources import files
from ashfall.sources.files import read_feature_files
from ashfall.sources.tables import read_table


def test_purple_csv_round_trip(spark, sf001, scratch_dir):
    rows = read_table(spark, sf001, "purple_rows")
    snapshots = [r[0] for r in rows.select("snapshot_id").distinct().orderBy("snapshot_id").limit(3).collect()]
    for i, sid in enumerate(snapshots):
        one = (rows.where(F.col("snapshot_id") == sid).dropDuplicates(["line_no"]).orderBy("line_no")
               .select(*[c.split(" ")[0] for c in files.PURPLE_CSV_SCHEMA.split(", ")]).toPandas())
        one.to_csv(os.path.join(scratch_dir, f"purple_{i}.csv"), index=False)
    read = files.read_sensor_csv(spark, scratch_dir)
    assert read.select("snapshot_id").distinct().count() == len(snapshots)
    got = sorted((r.unit_id, r.utc_ts, r.nowcast, r.aqi) for r in purple_air_rows(read).collect())
    expected_rows = rows.where(F.col("snapshot_id").isin(snapshots)).dropDuplicates(["snapshot_id", "line_no"])
    expected = sorted((r.unit_id, r.utc_ts, r.nowcast, r.aqi)
                      for r in purple_air_rows(expected_rows).collect())
    assert len(got) == len(expected)
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert max(r.line_no for r in read.collect()) >= 2


def test_feature_files_round_trip(spark, sf001, scratch_dir):
    rows = read_table(spark, sf001, "monitor_features").where("feed = 'airnow'")
    sid = rows.agg(F.min("snapshot_id")).first()[0]
    one = rows.where(F.col("snapshot_id") == sid).dropDuplicates(["feature_pos"]).orderBy("feature_pos").collect()
    # a feed file rebuilt from the table rows (its values come from the test tables)
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": r.properties,
         "geometry": None if r.coordinates is None else {"type": "Point", "coordinates": r.coordinates}}
        for r in one]}
    with open(os.path.join(scratch_dir, "airnow.geojson"), "w") as fh:
        json.dump(doc, fh)
    read = files.read_feature_files(spark, scratch_dir, "airnow")
    assert read.count() == len(one)
    got = sorted(tuple(r) for r in normalize_monitors(read, AIRNOW).select("feature_pos", "unit_id", "aqi").collect())
    expected = sorted(tuple(r) for r in normalize_monitors(rows.where(F.col("snapshot_id") == sid), AIRNOW)
                      .select("feature_pos", "unit_id", "aqi").collect())
    assert got == expected


def test_payload_files_and_lists(spark, scratch_dir):
    payload_dir = os.path.join(scratch_dir, "payloads")
    os.makedirs(payload_dir)
    body = b'{"type":"FeatureCollection","features":[]}'
    with open(os.path.join(payload_dir, "latest_smoke.geojson"), "wb") as fh:
        fh.write(body)
    read = files.read_payload_files(spark, payload_dir, "smoke").first()
    assert bytes(read.content) == body and read.feed == "smoke"
    ids = os.path.join(scratch_dir, "ids.json")
    with open(ids, "w") as fh:
        fh.write('[101, "102", 103]')
    assert sorted(r.unit_id for r in files.read_id_list(spark, ids).collect()) == ["101", "102", "103"]
    records = os.path.join(scratch_dir, "records.json")
    with open(records, "w") as fh:
        json.dump([{"unit_id": 7, "unit_type": "pa", "note": "", "localTS": "2025-07-01 10:00"}], fh)
    got = files.read_json_records(spark, records, "unit_id string, unit_type string, note string, localTS string")
    assert [(r.unit_id, r.unit_type) for r in got.collect()] == [("7", "pa")]


def test_files_of_one_time_are_two_snapshots_and_a_broken_one_is_an_error(spark, scratch_dir):
    document = json.dumps({"features": [{"properties": {"monitorID": "1"}, "geometry": None}]})
    for name in "ab":
        with open(f"{scratch_dir}/{name}.geojson", "w") as f:
            f.write(document)
        os.utime(f"{scratch_dir}/{name}.geojson", (1_751_600_000, 1_751_600_000))
    assert read_feature_files(spark, scratch_dir, "airnow").select("snapshot_id").distinct().count() == 2
    with open(f"{scratch_dir}/c.geojson", "w") as f:
        f.write(document[:20])
    with pytest.raises(Exception, match="not a complete GeoJSON document"):
        read_feature_files(spark, scratch_dir, "airnow").collect()
