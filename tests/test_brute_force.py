"""Jobs without a SQL statement, checked against plain-Python versions on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import zoneinfo

import pyarrow.parquet as pq
import pytest

from ashfall.plans import detections, incidents, outlooks, payloads, plumes
from ashfall.sources.tables import table_path

from .conftest import assert_same_rows


def load(tables_dir, name):
    return pq.read_table(table_path(tables_dir, name)).to_pylist()


def utc_naive(ts):
    return None if ts is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def rint_round(x, places):
    return None if x is None else round(x * 10 ** places) / 10 ** places


def title(text):
    if text is None:
        return None
    return "".join(r[:1].upper() + r[1:].lower() if r[:1].isalpha() else r
                   for r in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", text))


def test_fire_points_brute_force(spark, sf001):
    rows = load(sf001, "fire_points")
    distinct = {tuple(sorted(r.items())) for r in rows}
    expected = []
    for items in distinct:
        r = dict(items)
        for c in incidents.TITLE_CASED:
            r[c] = title(r[c])
        for c in incidents.DOUBLE_COLUMNS:
            if r[c] is not None and math.isnan(r[c]):
                r[c] = None
        for c in ("start_time", "last_updated", "perimeter_last_updated"):
            r[c] = utc_naive(r[c])
        expected.append(r)
    actual = incidents.fire_points(spark, sf001).toPandas()
    import pandas as pd
    assert_same_rows(actual, pd.DataFrame(expected)[list(actual.columns)])


def _outlook_rows(tables_dir, as_of):
    rows = load(tables_dir, "forecasts")
    newest = {}
    for r in rows:
        if r["publication_time"] is None:
            continue
        cur = newest.get(r["collection_id"])
        if cur is None or r["objectid"] > cur["objectid"]:
            newest[r["collection_id"]] = r
    local = as_of.replace(tzinfo=dt.timezone.utc).astimezone(zoneinfo.ZoneInfo("America/Denver")).date()
    out = []
    for c, r in newest.items():
        day = dt.datetime.strptime(r["forecast_date"], "%Y%m%d").date()
        if day < local - dt.timedelta(days=1):
            continue
        bounds = [r["west"], r["north"], r["east"], r["south"]]
        area = None
        if None not in bounds:
            w, n, e, s = (float(f"{v:.6f}") for v in bounds)
            area = abs(e - w) * abs(n - s)
        out.append({"outlook_path": c, "forecast_date_str": day.strftime("%m/%d/%Y"), "author": r["author_name"],
                    "region_title": r["display_name"], "create_date_utc": utc_naive(r["creation_time"]),
                    "area": area})
    return out


def test_outlooks_brute_force(spark, sf001):
    import pandas as pd
    expected = pd.DataFrame(_outlook_rows(sf001, outlooks.DEFAULT_AS_OF))
    actual = outlooks.outlooks(spark, sf001).drop("geom").toPandas()
    assert_same_rows(actual, expected[list(actual.columns)])
    areas = [a for a in actual["area"]]
    present = [a for a in areas if a is not None and not (isinstance(a, float) and math.isnan(a))]
    assert present == sorted(present, reverse=True)


def test_feature_collection_parses_back(spark, sf001):
    row = outlooks.outlook_feature_collection(spark, sf001).first()
    doc = json.loads(row.feature_collection)
    expected = _outlook_rows(sf001, outlooks.DEFAULT_AS_OF)
    assert row.feature_count == len(expected) == len(doc["features"])
    paths = sorted(f["properties"]["outlook_path"] for f in doc["features"])
    assert paths == sorted(r["outlook_path"] for r in expected)
    for f in doc["features"]:
        if f.get("geometry"):
            ring = f["geometry"]["coordinates"][0]
            assert ring[0] == ring[-1] and len(ring) == 5


def _first_document(text):
    try:
        obj, end = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return None, "broken"
    rest = text.lstrip()[end:].strip()
    return obj, ("complete" if not rest else "recovered")


def test_parse_audit_brute_force(spark, sf001):
    expected = {}
    for r in load(sf001, "feed_payloads"):
        obj, state = _first_document(r["content"].decode("utf-8"))
        has = state != "broken" and isinstance(obj, dict) and isinstance(obj.get("features"), list)
        expected[r["payload_id"]] = (state, has, len(obj["features"]) if has else None)
    actual = {r.payload_id: (r.parse_state, r.has_features, r.feature_count)
              for r in payloads.payload_parse_audit(spark, sf001).collect()}
    assert actual == expected


def _detection_time(year_day, hhmm):
    if year_day is None or hhmm is None:
        return None
    yd = int(float(year_day))
    t = float(hhmm)
    base = dt.datetime(yd // 1000, 1, 1) + dt.timedelta(days=yd % 1000 - 1)
    return base + dt.timedelta(minutes=math.floor(t / 100) * 60 + math.floor(t % 100))


def _detection_rows(tables_dir):
    out = []
    for r in load(tables_dir, "feed_payloads"):
        if r["feed"] != "fire":
            continue
        obj, state = _first_document(r["content"].decode("utf-8"))
        if state == "broken":
            continue
        feats = obj.get("features") or []
        present = {k: any(k in (f.get("properties") or {}) for f in feats) for k in ("FRP", "Source", "Satellite")}
        for pos, f in enumerate(feats):
            p = f.get("properties") or {}
            frp = p.get("FRP") if present["FRP"] else 0.0
            frp = None if frp is None else float(frp)
            if frp is not None and frp < -1:
                frp = 1.0
            lat = None if p.get("Lat") is None else rint_round(float(p["Lat"]), 4)
            lon = None if p.get("Lon") is None else rint_round(float(p["Lon"]), 4)
            out.append({"payload_id": r["payload_id"], "feature_pos": pos, "latitude": lat, "longitude": lon,
                        "utc_ts": _detection_time(p.get("YearDay"), p.get("Time")),
                        "frp": rint_round(frp, 2),
                        "source": p.get("Source") if present["Source"] else "Unknown",
                        "satellite": p.get("Satellite") if present["Satellite"] else "Unknown"})
    return out


def test_detections_brute_force(spark, sf001):
    import pandas as pd
    rows = _detection_rows(sf001)
    actual = detections.detection_rows(spark, sf001).toPandas()
    assert_same_rows(actual, pd.DataFrame(rows)[list(actual.columns)])
    best = {}
    for r in rows:
        k = (r["payload_id"], r["latitude"], r["longitude"])
        rank = (r["utc_ts"] is None, r["utc_ts"] or dt.datetime.min, r["feature_pos"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    latest = pd.DataFrame([r for _, r in best.values()]).drop(columns=["feature_pos"])
    got = detections.fire_detects(spark, sf001).toPandas()
    assert_same_rows(got, latest[list(got.columns)])
    daily = {}
    distinct = {}
    for r in rows:
        if None in (r["latitude"], r["longitude"], r["utc_ts"]):
            continue
        k = (r["latitude"], r["longitude"], r["utc_ts"], r["satellite"])
        frps = distinct.setdefault(k, [])
        if r["frp"] is not None:
            frps.append(r["frp"])
    for (lat, lon, ts, sat), frps in distinct.items():
        d = daily.setdefault((ts.date(), sat), [0, None])
        d[0] += 1
        if frps:
            d[1] = max(frps) if d[1] is None else max(d[1], max(frps))
    expected = pd.DataFrame([{"detect_date": k[0], "satellite": k[1], "detections": v[0], "max_frp": v[1]}
                             for k, v in daily.items()])
    got = detections.detections_daily(spark, sf001).toPandas()
    assert_same_rows(got, expected[list(got.columns)])


def _plume_time(text):
    if text is None or not re.fullmatch(r"\d{7} \d{4}", text.strip()):
        return None
    day, hm = text.strip().split(" ")
    base = dt.datetime(int(day[:4]), 1, 1) + dt.timedelta(days=int(day[4:]) - 1)
    return base + dt.timedelta(hours=int(hm[:2]), minutes=int(hm[2:]))


def _shoelace(rings):
    total = 0.0
    for i, ring in enumerate(rings):
        a = sum(ring[j][0] * ring[(j + 1) % len(ring)][1] - ring[(j + 1) % len(ring)][0] * ring[j][1]
                for j in range(len(ring))) / 2
        total += abs(a) if i == 0 else -abs(a)
    return total


def test_plume_rows_and_area_brute_force(spark, sf001):
    import pandas as pd
    rows = []
    for r in load(sf001, "feed_payloads"):
        if r["feed"] != "smoke":
            continue
        text = r["content"].decode("utf-8")
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        seen = set()
        for pos, f in enumerate(obj.get("features") or []):
            g = f["geometry"]
            key = (g["type"], json.dumps(g["coordinates"]))
            if key in seen:
                continue
            seen.add(key)
            p = f.get("properties") or {}
            density = p.get("Density")
            polys = [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]
            rows.append({"payload_id": r["payload_id"], "feature_pos": pos, "satellite": p.get("Satellite"),
                         "density": None if density is None else str(density),
                         "start_utc": _plume_time(p.get("Start")), "end_utc": _plume_time(p.get("End")),
                         "vertex_count": sum(len(ring) for poly in polys for ring in poly),
                         "_area": sum(_shoelace(poly) for poly in polys), "_key": key})
    got = plumes.plume_rows(spark, sf001).drop("geom").toPandas()
    expected = pd.DataFrame(rows)
    assert_same_rows(got, expected[list(got.columns)])

    def klass(d):
        if d is None:
            return "None"
        t = d.strip().lower()
        try:
            n = float(d.strip())
        except ValueError:
            n = None
        if t.startswith("light") or n == 5:
            return "Light"
        if t.startswith("med") or n in (10, 16):
            return "Medium"
        if t.startswith("dense") or n == 27:
            return "Dense"
        return d

    distinct = {}
    for r in rows:
        if r["start_utc"] is None:
            continue
        distinct[(r["_key"], r["start_utc"], r["end_utc"], r["density"])] = r
    daily = {}
    for (_, start, _, density), r in distinct.items():
        d = daily.setdefault((start.date(), klass(density)), [0, 0.0])
        d[0] += 1
        d[1] += r["_area"]
    expected_daily = pd.DataFrame([{"start_date": k[0], "density_class": k[1], "plumes": v[0], "total_area": v[1]}
                                   for k, v in daily.items()])
    got_daily = plumes.plume_area_daily(spark, sf001).toPandas()
    assert_same_rows(got_daily, expected_daily[list(got_daily.columns)], rel=1e-6)


@pytest.mark.parametrize("name", ["payload_fingerprints"])
def test_fingerprints_match_hashlib(spark, sf001, name):
    import hashlib
    expected = {r["payload_id"]: (hashlib.sha256(r["content"]).hexdigest(), len(r["content"]))
                for r in load(sf001, "feed_payloads")}
    got = {r.payload_id: (r.sha256_hash, r.byte_length) for r in payloads.payload_fingerprints(spark, sf001).collect()}
    assert got == expected
