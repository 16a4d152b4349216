"""Fire incident points, the detection grid copy and the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import nan_to_null, title_case
from ..functions.geometry import WGS84_SRID
from ..sinks.tables import replace_table
from ..sources.tables import read_table

TITLE_CASED = ["incident_name", "complex_name", "fire_cause", "fire_type", "fire_behavior"]
DOUBLE_COLUMNS = ["latitude", "longitude", "cumulative_acres", "cumulative_ha"]


def fire_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident points with five descriptive columns title-cased; exact repeats once."""
    points = read_table(spark, tables_dir, "fire_points").dropDuplicates()
    cols = []
    for c in points.columns:
        if c in TITLE_CASED:
            cols.append(title_case(c).alias(c))
        elif c in DOUBLE_COLUMNS:
            cols.append(nan_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return points.select(*cols)


def run_fire_points(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    return replace_table(fire_points(spark, tables_dir), f"{out_dir.rstrip('/')}/fire_points")


def detect_grid_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precomputed detection grid cells, unchanged, labelled EPSG:4326."""
    return read_table(spark, tables_dir, "detect_grid").select(
        "lsd", "last_72hr", "geom", F.lit(WGS84_SRID).alias("srid"))


def run_detect_grid(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    return replace_table(detect_grid_copy(spark, tables_dir), f"{out_dir.rstrip('/')}/detect_grid")


def _exclusion_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = read_table(spark, tables_dir, "exclusion_entries")
    return entries.select(
        "list_name", F.col("unit_id").cast("string").alias("unit_id"),
        F.when(F.col("list_name") != "purple_air", F.col("unit_type")).alias("unit_type"))


def exclusion_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (list, unit, type) entries with how many loaded rows carry each."""
    return (_exclusion_rows(spark, tables_dir)
            .groupBy("list_name", "unit_id", "unit_type")
            .agg(F.count(F.lit(1)).alias("entry_count")))


def run_exclusion_lists(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the PurpleAir id table and the record-list table; repeats are kept."""
    rows = _exclusion_rows(spark, tables_dir)
    out = out_dir.rstrip("/")
    return {
        "purple_air": replace_table(rows.where(F.col("list_name") == "purple_air").select("unit_id"),
                                    f"{out}/purple_air_exclusion"),
        "records": replace_table(rows.where(F.col("list_name") == "records").select("unit_id", "unit_type"),
                                 f"{out}/record_exclusion"),
    }


def override_lookup(outliers: DataFrame, names: DataFrame) -> DataFrame:
    """Per unit: highest non-null, non-zero outlier status and its display-name override."""
    status = (outliers.where(F.col("unit_status").isNotNull() & (F.col("unit_status") != 0))
              .groupBy("unit_id").agg(F.max("unit_status").alias("override_status")))
    seen = outliers.select("unit_id").unionByName(names.select("unit_id")).distinct()
    return (seen.join(status, "unit_id", "left")
            .join(names.select("unit_id", "location_name"), "unit_id", "left")
            .select("unit_id", F.col("override_status").cast("int").alias("override_status"), "location_name"))


def unit_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and display-name overrides per unit, as the history merges apply them."""
    return override_lookup(read_table(spark, tables_dir, "sensor_outliers"),
                           read_table(spark, tables_dir, "name_overrides"))
