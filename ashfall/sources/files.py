"""Readers for the raw feed files, producing the same rows as the input tables.

* ``read_sensor_csv``     PurpleAir CSV snapshots (header, declared types) -> ``purple_rows`` rows
* ``read_feature_files``  monitor GeoJSON FeatureCollections -> ``monitor_features`` rows
* ``read_payload_files``  raw satellite exports as bytes -> ``feed_payloads`` rows
* ``read_id_list``        a JSON array of bare ids -> one ``unit_id`` per row
* ``read_json_records``   a JSON array of records -> rows with a declared schema

Every file is one snapshot; its snapshot id is its modification time in
microseconds, so ids follow arrival like the table's ids do.  Parsing
happens in the JVM (``from_csv``-free CSV reader, ``from_json``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .payloads import CORRUPT, first_document

PURPLE_CSV_SCHEMA = ("sensor_index bigint, latitude double, longitude double, utc_ts string, epa_pm25 double, "
                     "epa_nowcast double, timezone string, raw_pm25 double")

MONITOR_FEATURE = ("struct<properties: map<string,string>, "
                   "geometry: struct<type: string, coordinates: array<double>>>")
FILE_DOCUMENT = f"struct<features: array<{MONITOR_FEATURE}>, {CORRUPT}: string>"


def _snapshot_id(modified, path):
    """A number that follows the file times and tells files of the same time apart: milliseconds, then 22 bits of the path."""
    return F.shiftleft(F.unix_millis(modified), 22) + F.pmod(F.xxhash64(path), F.lit(1 << 22))


def _snapshot_columns() -> list:
    meta = F.col("_metadata")
    return [_snapshot_id(meta["file_modification_time"], meta["file_path"]).alias("snapshot_id"),
            meta["file_modification_time"].alias("fetched_at"),
            meta["file_path"].alias("source_file")]


def read_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """PurpleAir CSV snapshot files as ``purple_rows`` rows, with 1-based ``line_no`` per file.

    The header is checked against the declared column names, so a file whose
    columns moved is read by name, not position.  Line numbers follow the
    order rows are read within a file (partitions of one file are read in
    file order).
    """
    rows = (spark.read.schema(PURPLE_CSV_SCHEMA)
            .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .csv(path)
            .select("*", *_snapshot_columns(), F.monotonically_increasing_id().alias("_read_order")))
    in_file = Window.partitionBy("source_file").orderBy("_read_order")
    return rows.select("snapshot_id", "fetched_at", F.row_number().over(in_file).cast("int").alias("line_no"),
                       *[c.split(" ")[0] for c in PURPLE_CSV_SCHEMA.split(", ")])


def read_feature_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Monitor GeoJSON FeatureCollection files of one feed as ``monitor_features`` rows; a broken file is an error."""
    files = spark.read.format("binaryFile").load(path)
    doc = first_document(F.col("content").cast("string"), f"features array<{MONITOR_FEATURE}>")
    broken = F.raise_error(F.concat(F.lit("not a complete GeoJSON document: "), "path"))
    doc = F.when(doc.isNull() | doc[CORRUPT].isNotNull(), broken.cast(FILE_DOCUMENT)).otherwise(doc)
    exploded = files.select(_snapshot_id("modificationTime", "path").alias("snapshot_id"),
                            F.col("modificationTime").alias("fetched_at"),
                            F.posexplode(doc["features"]).alias("feature_pos", "f"))
    return exploded.select("snapshot_id", F.lit(feed).alias("feed"), "fetched_at",
                           F.col("feature_pos").cast("int").alias("feature_pos"),
                           F.col("f.geometry.type").alias("geometry_type"),
                           F.col("f.geometry.coordinates").alias("coordinates"),
                           F.col("f.properties").alias("properties"))


def read_payload_files(spark: SparkSession, path: str, feed: str, fetched_at=None) -> DataFrame:
    """Raw export objects as ``feed_payloads`` rows (bytes untouched; the path is the source key)."""
    files = spark.read.format("binaryFile").load(path)
    run_time = F.current_timestamp() if fetched_at is None else F.lit(fetched_at).cast("timestamp")
    return files.select(F.xxhash64("path", "modificationTime").alias("payload_id"), F.lit(feed).alias("feed"),
                        F.col("path").alias("source_key"), F.col("modificationTime").alias("modification_time"),
                        run_time.alias("fetched_at"), "content")


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """A JSON array of bare ids (numbers or text) as one ``unit_id`` text row per element."""
    docs = spark.read.text(path, wholetext=True)
    return docs.select(F.explode(F.from_json("value", "array<string>")).alias("unit_id"))


def read_json_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A JSON array of records (one document per file) with a declared schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)
