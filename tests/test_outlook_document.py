"""The published outlook document leaves unknown properties out and keeps features without a geometry."""

from __future__ import annotations

import json

from ashfall.plans import outlooks


def test_no_null_properties_in_the_outlook_document(spark, odd):
    row = outlooks.outlook_feature_collection(spark, odd).first()
    features = json.loads(row.feature_collection)["features"]
    expected = {r.outlook_path: r for r in outlooks.outlooks(spark, odd).collect()}
    assert len(features) == row.feature_count == len(expected)
    assert any(r.author is None or r.region_title is None or r.geom is None for r in expected.values())
    for f in features:
        own = expected[f["properties"]["outlook_path"]]
        assert None not in f["properties"].values() and f["geometry"] == (own.geom and json.loads(own.geom))
        assert f["properties"].get("author") == own.author and f["properties"].get("region_title") == own.region_title
