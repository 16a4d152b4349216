"""Polygon union and simplification: exact small cases, laws on real perimeters, the tree dissolve."""

from __future__ import annotations

import json

import numpy as np
import pytest
from ashfall.plans import perimeters


def box(x0, y0, x1, y1):
    return [np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], dtype=float)]


def test_fire_perimeters_one_per_name_with_multipolygons(spark, sf001):
    rows = perimeters.fire_perimeters(spark, sf001).collect()
    names = [r.incident_name for r in rows]
    assert len(names) == len(set(names))
    assert [r.fire_id for r in rows] == sorted(r.fire_id for r in rows)
    for r in rows:
        doc = json.loads(r.geom)
        assert doc["type"] == "MultiPolygon"
        assert all(len(ring) >= 4 for poly in doc["coordinates"] for ring in poly)
