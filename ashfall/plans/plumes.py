"""Smoke plume payloads: rows, per-run summaries, the snapshot policy, status and metrics.

The shape of the work: parse each payload once, explode its features, drop
geometries repeated within a payload with one grouped aggregate, then reduce
every payload to a one-row summary.  Everything per run (policy, status,
metrics) is computed on those summaries, which are staged and tiny next to the
geometries: the policy window never carries polygons, and nothing is parsed twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dated_key, in_hour_window, iso_z, plume_time
from ..functions import geometry as G
from ..operators.plume_policy import DEFAULT_THRESHOLD_HOURS, apply_policy
from ..session import staged
from ..sinks.documents import publish_documents
from ..sinks.tables import hadoop_fs, replace_table, write_text_atomically
from ..sources.payloads import explode_features, parse_state, payload_text, sha256_hex, with_features
from ..sources.tables import read_table

STREAM_NAME = "hms-smoke-plumes"
CURRENT_STATUS_KEY = "status/hms_status.json"
LOGGED_FAILURES = 100
FIXED_CLASSES = ["Light", "Medium", "Dense"]

log = logging.getLogger(__name__)


def smoke_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_payloads").where(F.col("feed") == "smoke")


def readable_payloads(payloads: DataFrame) -> DataFrame:
    """Smoke payloads whose content is valid JSON, with their parsed features (null when absent)."""
    return with_features(payloads.where(parse_state(payload_text()) == "complete")).where("doc_ok")


def plume_features(readable: DataFrame, keep: tuple[str, ...] = (), outer: bool = False) -> DataFrame:
    """Every feature of every readable payload, normalised, before de-duplication.

    ``keep`` names more payload columns to carry; with ``outer``, a payload without features has one row of nulls.
    """
    rows = explode_features(readable, outer)
    props = rows["feature"]["properties"]
    geom = rows["feature"]["geometry"]
    coords = G.multipolygon_coords(geom["type"], geom["coordinates"])
    return rows.select(
        "payload_id", "source_key", "fetched_at", *keep, "feature_pos",
        props.getItem("Satellite").alias("satellite"),
        props.getItem("Density").alias("density"),
        plume_time(props.getItem("Start")).alias("start_utc"),
        plume_time(props.getItem("End")).alias("end_utc"),
        geom["type"].alias("geom_type"),
        coords.alias("coords"),
        F.concat(F.lit('{"type":"'), geom["type"], F.lit('","coordinates":'), geom["coordinates"],
                 F.lit("}")).alias("geom"))


def first_per_geometry(features: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Within each payload keep the first feature of every vertex-by-vertex identical geometry, with the columns ``carry``.

    Geometries other than polygons have no vertex list; they are compared by their text.  Rows meet by a digest of the
    geometry, so that vertices need not be compared or sorted.
    """
    value = F.struct(*(carry or [c for c in features.columns if c != "payload_id"]))
    vertices = F.regexp_replace(F.to_json("coords"), r"-0\.0(?=[,\]])", "0.0")
    other = F.when(F.col("coords").isNull(), F.col("geom"))
    shape = F.sha2(F.to_json(F.struct("geom_type", vertices.alias("vertices"), other.alias("other"))), 256)
    return (features.groupBy("payload_id", shape.alias("_shape"))
            .agg(F.min_by(value, F.coalesce("feature_pos", F.lit(0))).alias("f")).select("payload_id", "f.*"))


def plumes_of(payloads: DataFrame) -> DataFrame:
    return first_per_geometry(plume_features(readable_payloads(payloads)))


def plume_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plume rows of every readable smoke payload, repeated geometries dropped."""
    return plumes_of(smoke_payloads(spark, tables_dir)).select(
        "payload_id", "feature_pos", "satellite", "density", "start_utc", "end_utc",
        G.vertex_count("coords").alias("vertex_count"), "geom")


def density_class(density) -> Column:
    """Light, Medium, Dense by trimmed case-insensitive prefix or numeric code; else the raw text."""
    d = F.col(density) if isinstance(density, str) else density
    t = F.lower(F.trim(d))
    n = F.trim(d).try_cast("double")
    return (F.when(d.isNull(), F.lit("None"))
            .when(t.startswith("light") | (n == 5.0), F.lit("Light"))
            .when(t.startswith("med") | n.isin(10.0, 16.0), F.lit("Medium"))
            .when(t.startswith("dense") | (n == 27.0), F.lit("Dense"))
            .otherwise(d))


def _totals(cells: Column, name: str) -> Column:
    """Per value of ``name`` that is not null, the sum of the cells' counts."""
    names = F.filter(F.array_distinct(F.transform(cells, lambda c: c[name])), lambda v: v.isNotNull())
    return F.map_from_entries(F.transform(names, lambda v: F.struct(v, F.aggregate(
        F.filter(cells, lambda c: c[name] == v), F.lit(0).cast("long"), lambda n, c: n + c["n"]))))


def run_details(payloads: DataFrame) -> DataFrame:
    """One row per readable smoke payload, from one reading of it: its plume count and time extent, its counts by
    density class (Light, Medium and Dense always present) and by satellite, and the digest of its bytes."""
    about = ("modification_time", "sha256_hash")
    readable = readable_payloads(payloads.withColumn("sha256_hash", sha256_hex()))
    features = plume_features(readable, about, outer=True)
    given = ["source_key", "fetched_at", *about]
    plumes = first_per_geometry(features.withColumn("density_class", density_class("density")),
                                [*given, "feature_pos", "density_class", "satellite", "start_utc", "end_utc"])
    extremes = {"start_utc_min": F.min, "start_utc_max": F.max, "end_utc_min": F.min, "end_utc_max": F.max}
    cells = plumes.groupBy("payload_id", "density_class", "satellite").agg(
        *[F.first(c).alias(c) for c in given], F.count("feature_pos").alias("n"),
        *[pick(name[:-4]).alias(name) for name, pick in extremes.items()])
    runs = cells.groupBy("payload_id").agg(
        *[F.first(c).alias(c) for c in given], F.sum("n").alias("plumes"),
        *[pick(name).alias(name) for name, pick in extremes.items()],
        F.collect_list(F.when(F.col("n") > 0, F.struct("density_class", "satellite", "n"))).alias("_cells"))
    counts = _totals(F.col("_cells"), "density_class")
    fixed = F.create_map(*[x for c in FIXED_CLASSES for x in (F.lit(c), F.coalesce(counts[c], F.lit(0).cast("long")))])
    return runs.select(
        "payload_id", *given, "plumes", *extremes,
        F.map_concat(fixed, F.map_filter(counts, lambda k, _: ~k.isin(*FIXED_CLASSES))).alias("counts_by_density"),
        _totals(F.col("_cells"), "satellite").alias("counts_by_satellite"))


def run_summaries(payloads: DataFrame) -> DataFrame:
    """One row per readable smoke payload: plume count, class counts and time extent."""
    return run_details(payloads).select(
        "payload_id", "source_key", "fetched_at", "modification_time", "plumes",
        *[F.col("counts_by_density")[c].alias(f"n_{c.lower()}") for c in FIXED_CLASSES],
        "start_utc_min", "start_utc_max", "end_utc_min", "end_utc_max", F.col("end_utc_max").alias("max_end_utc"))


def plume_time_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable smoke payload: plume count and the extremes of start and end times."""
    return run_details(smoke_payloads(spark, tables_dir)).select(
        "payload_id", "plumes", "start_utc_min", "start_utc_max", "end_utc_min", "end_utc_max")


def plume_density_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plumes per payload and density class; Light, Medium and Dense always present."""
    return run_details(smoke_payloads(spark, tables_dir)).select(
        "payload_id", F.explode("counts_by_density").alias("density_class", "plume_count"))


def plume_satellite_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plumes per payload and non-null satellite text."""
    return run_details(smoke_payloads(spark, tables_dir)).select(
        "payload_id", F.explode("counts_by_satellite").alias("satellite", "plume_count"))


def policy_runs(payloads: DataFrame, threshold_hours: float = DEFAULT_THRESHOLD_HOURS) -> DataFrame:
    """Every run's summary with what the policy does at it."""
    return apply_policy(staged(run_summaries(payloads), "smoke-runs"), threshold_hours)


def plume_snapshot_policy(spark: SparkSession, tables_dir: str,
                          threshold_hours: float = DEFAULT_THRESHOLD_HOURS) -> DataFrame:
    """Replace, retain, expire or nothing for every smoke run, with fallback flag, count and age."""
    return policy_runs(smoke_payloads(spark, tables_dir), threshold_hours).select(
        "payload_id", "source_key", "action", "is_fallback", "features", "staleness_hours", "last_scan")


def stored_plume_freshness(spark: SparkSession, tables_dir: str,
                           threshold_hours: float = DEFAULT_THRESHOLD_HOURS) -> DataFrame:
    """The stored plume table's row count and latest end time just before each run."""
    return policy_runs(smoke_payloads(spark, tables_dir), threshold_hours).select(
        "payload_id", "stored_count", "stored_max_end_utc")


def archive_key(fetched_at="fetched_at") -> Column:
    return dated_key("hms/archive", "smoke", "geojson", F.col(fetched_at))


def status_archive_key(fetched_at="fetched_at") -> Column:
    return dated_key("status/archive", "hms_status", "json", F.col(fetched_at))


def payload_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive key, date parts and fingerprint of every smoke payload, readable or not."""
    return smoke_payloads(spark, tables_dir).select(
        "payload_id", archive_key().alias("archive_key"),
        F.year("fetched_at").alias("year"), F.month("fetched_at").alias("month"),
        F.dayofmonth("fetched_at").alias("day"),
        sha256_hex().alias("sha256_hash"), F.length("content").cast("long").alias("byte_length"))


def _status_runs(spark: SparkSession, tables_dir: str, threshold_hours: float) -> DataFrame:
    """The status record of every smoke run, and its fetched_at."""
    details = run_details(smoke_payloads(spark, tables_dir)).withColumn("max_end_utc", F.col("end_utc_max"))
    runs = apply_policy(staged(details, "smoke-runs"), threshold_hours)
    replaced = F.col("action") == "replace"
    return runs.select("fetched_at", "payload_id",
                       iso_z("fetched_at").alias("last_checked"),
                       iso_z("last_scan").alias("last_scan"),
                       F.date_format("last_scan", "yyyy-MM-dd").alias("display_date"),
                       "is_fallback", "features", "staleness_hours", "sha256_hash",
                       iso_z("modification_time").alias("source_last_modified"),
                       archive_key().alias("archived_geojson_key"),
                       "counts_by_density", "counts_by_satellite",
                       *[F.when(replaced, iso_z(c)).alias(c)
                         for c in ("start_utc_min", "start_utc_max", "end_utc_min", "end_utc_max")])


def plume_status_records(spark: SparkSession, tables_dir: str,
                         threshold_hours: float = DEFAULT_THRESHOLD_HOURS) -> DataFrame:
    """The 15-field status record of every smoke run, as published for map clients."""
    return _status_runs(spark, tables_dir, threshold_hours).drop("fetched_at")


def plume_metric_records(spark: SparkSession, tables_dir: str, environment: str = "dev",
                         threshold_hours: float = DEFAULT_THRESHOLD_HOURS) -> DataFrame:
    """One metric record per smoke run: counts, age and whether the store was emptied."""
    runs = policy_runs(smoke_payloads(spark, tables_dir), threshold_hours)
    return runs.select(
        "payload_id", F.unix_millis("fetched_at").alias("timestamp_ms"),
        F.lit(environment).alias("environment"), F.lit(STREAM_NAME).alias("stream"),
        F.col("features").alias("plume_feature_count"),
        F.col("n_light").alias("plume_light_count"), F.col("n_medium").alias("plume_medium_count"),
        F.col("n_dense").alias("plume_dense_count"),
        F.coalesce("staleness_hours", F.lit(0.0)).alias("plume_age_hours"),
        (F.col("action") == "expire").cast("int").alias("plume_table_truncated"))


def overnight_lull_flags(spark: SparkSession, tables_dir: str, start_hour: int = 2,
                         end_hour: int = 16) -> DataFrame:
    """Whether each smoke run falls in the overnight lull window [start_hour, end_hour)."""
    return smoke_payloads(spark, tables_dir).select(
        "payload_id", "fetched_at", in_hour_window("fetched_at", start_hour, end_hour).alias("in_window"))


def stored_plumes(payloads: DataFrame, threshold_hours: float = DEFAULT_THRESHOLD_HOURS) -> DataFrame:
    """Plumes stored after the last run of each source key (empty if a later run expired them)."""
    runs = policy_runs(payloads, threshold_hours)
    order = F.struct("fetched_at", "payload_id")
    final = (runs.groupBy("source_key")
             .agg(F.max_by(F.col("payload_id"), F.when(F.col("action") == "replace", order)).alias("payload_id"),
                  F.max(F.when(F.col("action") == "replace", order)).alias("_replaced_at"),
                  F.max(F.when(F.col("action") == "expire", order)).alias("_expired_at"))
             .where(F.col("payload_id").isNotNull()
                    & (F.col("_expired_at").isNull() | (F.col("_expired_at") < F.col("_replaced_at"))))
             .select("source_key", "payload_id"))
    plumes = plumes_of(payloads.join(final, ["source_key", "payload_id"], "left_semi"))
    return plumes.select("source_key", "payload_id", "feature_pos", "satellite", "density", "start_utc",
                         "end_utc", "geom")


def smoke_plumes(spark: SparkSession, tables_dir: str,
                 threshold_hours: float = DEFAULT_THRESHOLD_HOURS) -> DataFrame:
    """Replay every source key's smoke runs and return the plumes stored at the end."""
    return stored_plumes(smoke_payloads(spark, tables_dir), threshold_hours)


def plume_area_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and density class: distinct plumes across payloads and their planar area."""
    plumes = plumes_of(smoke_payloads(spark, tables_dir)).where(F.col("start_utc").isNotNull())
    distinct = (plumes.select("geom_type", "coords", "start_utc", "end_utc", "density").distinct()
                .select(F.to_date("start_utc").alias("start_date"), density_class("density").alias("density_class"),
                        G.multipolygon_area("coords").alias("area")))
    return (distinct.groupBy("start_date", "density_class")
            .agg(F.count(F.lit(1)).alias("plumes"), F.sum("area").alias("total_area")))


def _append_new(df: DataFrame, path: str, key: str, partition_by: list[str], fmt: str) -> None:
    """Append the rows whose ``key`` is not stored under ``path`` yet, so a rerun adds nothing twice."""
    spark = df.sparkSession
    _, jpath, fs, _ = hadoop_fs(spark, path)
    if fs.exists(jpath):
        stored = spark.read.format(fmt).load(path).select(key)
        df = df.join(stored, key, "left_anti")
    df.write.mode("append").partitionBy(*partition_by).format(fmt).save(path)


def _status_documents(spark: SparkSession, tables_dir: str, threshold_hours: float) -> DataFrame:
    """Every run's status_key and document; staged, since the newest run is looked for among them."""
    records = _status_runs(spark, tables_dir, threshold_hours)
    fields = F.struct(*[c for c in records.columns if c not in ("payload_id", "fetched_at")])
    return staged(records.select("payload_id", "fetched_at", status_archive_key().alias("status_key"),
                                 F.to_json(fields, {"ignoreNullFields": "false"}).alias("document")), "status-documents")


def status_archive(spark: SparkSession, tables_dir: str,
                   threshold_hours: float = DEFAULT_THRESHOLD_HOURS) -> DataFrame:
    """Every smoke run's status record as a JSON document with its dated key; ``is_current`` marks the newest run."""
    documents = _status_documents(spark, tables_dir, threshold_hours)
    newest = documents.agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("_newest"))
    return (documents.join(newest, F.col("payload_id") == F.col("_newest"), "left")
            .select("payload_id", "status_key", "document", F.col("_newest").isNotNull().alias("is_current")))


def publish_status(spark: SparkSession, tables_dir: str, out_dir: str,
                   threshold_hours: float = DEFAULT_THRESHOLD_HOURS) -> DataFrame:
    """Write each new or changed status document as an object at its own key, and the newest also as the current one.

    Spark's tasks write the documents; of runs with equal keys the last one's stays.  A document that cannot be written
    is logged and the run goes on; returned is a row for each such document (key, error).
    """
    out = out_dir.rstrip("/")
    archive = _status_documents(spark, tables_dir, threshold_hours)
    documents = (archive.groupBy(F.col("status_key").alias("key"))
                 .agg(F.max_by("document", F.struct("fetched_at", "payload_id")).alias("document")))
    failed = publish_documents(documents, out, f"{out}/published_status").where("error is not null").select("key", "error")
    for row in failed.limit(LOGGED_FAILURES).collect():
        log.error("status document %s was not written: %s", row.key, row.error)
    current = archive.agg(F.max_by("document", F.struct("fetched_at", "payload_id"))).first()[0]
    if current:
        try:
            write_text_atomically(spark, f"{out}/{CURRENT_STATUS_KEY}", current)
        except Exception:
            log.exception("status document %s was not written", CURRENT_STATUS_KEY)
    return failed


def archive_payloads(payloads: DataFrame, path: str) -> str | None:
    """Add the untouched bytes of every payload that is not archived yet; None if the archive cannot be written."""
    archive = payloads.select("payload_id", "source_key", archive_key().alias("archive_key"),
                              sha256_hex().alias("sha256_hash"), "content", F.year("fetched_at").alias("year"),
                              F.month("fetched_at").alias("month"), F.dayofmonth("fetched_at").alias("day"))
    try:
        _append_new(archive, path, "payload_id", ["year", "month", "day"], "parquet")
    except Exception:
        log.exception("payloads were not archived")
        return None
    return path


def run_smoke_plumes(spark: SparkSession, tables_dir: str, out_dir: str, environment: str = "dev",
                     threshold_hours: float = DEFAULT_THRESHOLD_HOURS) -> dict[str, str | None]:
    """Archive raw payloads, replace the stored plumes, publish status documents and metrics.

    Payloads are archived once each, however often this runs.  A failed archive is logged, leaves None as its
    place, and stops nothing else.
    """
    out = out_dir.rstrip("/")
    payloads = smoke_payloads(spark, tables_dir)
    written = {
        "archive": archive_payloads(payloads, f"{out}/archive"),
        "plumes": replace_table(stored_plumes(payloads, threshold_hours), f"{out}/plumes"),
        "metrics": replace_table(plume_metric_records(spark, tables_dir, environment, threshold_hours),
                                 f"{out}/metrics"),
    }
    publish_status(spark, tables_dir, out, threshold_hours)
    written["status"] = f"{out}/{CURRENT_STATUS_KEY}"
    return written
