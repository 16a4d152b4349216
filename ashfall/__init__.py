"""Wildfire, smoke and air-quality analytics on Spark.

The package turns raw feed snapshots (monitor GeoJSON features, PurpleAir CSV
lines, satellite fire and smoke payloads, incident tables and forecast
revisions) into analysis-ready tables with DataFrame operators:

* ``functions``  column expressions (AQI, time parsing, rounding, geometry).
* ``sources``    readers with declared schemas (tables, payloads, CSV, JSON lists).
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      end-to-end jobs: one function per published table or report.
* ``sinks``      writers that replace a table without an empty interval.
* ``streaming``  the same jobs driven incrementally by Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
