"""The five reading-history merges, their changelog and counts, and history reports.

Each history table is fed by the current-table rows of every snapshot of
its feed: coordinates rounded to 5 places (half away from zero), local
wall-clock time added, outlier status overrides and display names applied.
``operators.history.merge`` replays all pending snapshots in one set-based
pass; ``run_history_sync`` commits each table's result, rewriting only the days
that new snapshots touch, so that a stopped sync resumes where it stopped and
never logs a change twice.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import aqi_category, nan_to_null, round_half_away, wall_clock
from ..functions import geometry as G
from ..operators.history import MergeResult, label_events, merge, results_from
from ..operators.readings import ALL_MONITORS, normalize_monitors, purple_air_rows
from ..session import tasks_for
from ..sinks.tables import hadoop_fs, read_text_file, replace_table, write_text_atomically
from ..sources.tables import SCHEMAS, read_table
from .incidents import override_lookup

BASE_COLUMNS = ["unit_id", "utc_ts", "latitude", "longitude", "local_ts", "timezone", "raw_pm25", "nowcast",
                "aqi", "status"]
AIRNOW_EXTRA = ["site_name", "deployment_type", "device_type", "instrument", "aqsid", "full_aqsid",
                "latency_mins"]
ALL_COLUMNS = ["history_table", "unit_id", "utc_ts", "latitude", "longitude", "local_ts", "timezone", "raw_pm25",
               "nowcast", "corrected_pm25", "aqi", "latency_mins", "status", "site_name", "location_name",
               "deployment_type", "device_type", "instrument", "aqsid", "full_aqsid", "provider", "created_at"]


@dataclass(frozen=True)
class HistoryTable:
    name: str
    columns: tuple[str, ...]
    override_status: bool


HISTORY_TABLES = [
    HistoryTable("purple_air", tuple(BASE_COLUMNS + ["corrected_pm25", "latency_mins", "location_name"]), True),
    HistoryTable("permanent_monitors", tuple(BASE_COLUMNS + AIRNOW_EXTRA), False),
    HistoryTable("airnow_sensors", tuple(BASE_COLUMNS + AIRNOW_EXTRA + ["provider"]), True),
    HistoryTable("clarity_sensors", tuple(BASE_COLUMNS + ["site_name", "latency_mins"]), True),
    HistoryTable("mobile_monitors", tuple(BASE_COLUMNS + ["site_name", "deployment_type", "aqsid", "full_aqsid",
                                                          "provider"]), False),
]
TABLES_BY_NAME = {t.name: t for t in HISTORY_TABLES}
DATA_COLUMNS = [c for c in ALL_COLUMNS if c not in ("history_table", "created_at")]

# Raw input feeding each history table: (input table, feeds or None for every row).
SOURCE_INPUT = {
    "purple_air": ("purple_rows", None),
    "permanent_monitors": ("monitor_features", ("airnow",)),
    "airnow_sensors": ("monitor_features", ("airnow",)),
    "clarity_sensors": ("monitor_features", ("clarity",)),
    "mobile_monitors": ("monitor_features", ("airsis", "wrcc")),
}


class SyncStopped(RuntimeError):
    """Raised by the stop hook of ``run_history_sync`` to simulate an interrupted run."""


def _tables_with(column: str) -> list[str]:
    return [t.name for t in HISTORY_TABLES if column in t.columns]


def _monitor_rows(features: DataFrame, tables: list[str]) -> DataFrame:
    """Monitor readings labelled with the history table they go to; one scan serves every table."""
    feeds = sorted({feed for t in tables for feed in SOURCE_INPUT[t][1]})
    rows = normalize_monitors(features.where(F.col("feed").isin(*feeds)), ALL_MONITORS, keep=["feed"], repeats=True)
    sensor = F.col("device_type") == "Sensor"
    permanent = F.col("deployment_type") != "Temporary"
    table = (F.when(F.col("feed").isin("airsis", "wrcc"), "mobile_monitors")
             .when(F.col("feed") == "clarity", "clarity_sensors")
             .when(permanent & sensor, "airnow_sensors")
             .when(permanent & ~sensor, "permanent_monitors"))
    provider = F.when(F.col("feed") == "airnow", F.lit("AirNow")).otherwise(F.upper("feed"))
    return (rows.withColumn("history_table", table).withColumn("provider", provider)
            .where(F.col("history_table").isin(*tables)))


def build_history_source(tables: list[str], features: DataFrame | None, purple: DataFrame | None,
                         lookup: DataFrame) -> DataFrame:
    """history_table, snapshot_id and DATA_COLUMNS of every source snapshot of ``tables``.

    ``features`` are monitor feature rows, ``purple`` PurpleAir CSV rows (each
    only needed by the tables it feeds) and ``lookup`` the per-unit overrides
    (``incidents.override_lookup``).  Columns that a table lacks are null.
    Repeated rows stay in; the merge counts them once.
    """
    monitor_tables = [t for t in tables if t != "purple_air"]
    parts = []
    if monitor_tables:
        parts.append(_monitor_rows(features, monitor_tables))
    if "purple_air" in tables:
        parts.append(purple_air_rows(purple, repeats=True).withColumn("history_table", F.lit("purple_air")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    table = F.col("history_table")
    overridden = table.isin(*[t.name for t in HISTORY_TABLES if t.override_status])
    rows = (rows.join(F.broadcast(lookup), "unit_id", "left")
            .withColumn("status", F.when(overridden, F.coalesce("override_status", "status"))
                        .otherwise(F.col("status")).cast("int"))
            .withColumn("latitude", round_half_away(nan_to_null("latitude"), 5))
            .withColumn("longitude", round_half_away(nan_to_null("longitude"), 5))
            .withColumn("local_ts", wall_clock("utc_ts", "timezone")))
    types = _column_types()
    return rows.select("history_table", "snapshot_id", *[
        (F.when(table.isin(*_tables_with(c)), F.col(c)) if c in rows.columns else F.lit(None).cast(types[c])).alias(c)
        for c in DATA_COLUMNS])


def unit_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return override_lookup(read_table(spark, tables_dir, "sensor_outliers"),
                           read_table(spark, tables_dir, "name_overrides"))


def history_sources(spark: SparkSession, tables_dir: str, tables: list[str]) -> DataFrame:
    """Source rows of several history tables read from the input tables in ``tables_dir``."""
    return build_history_source(tables, read_table(spark, tables_dir, "monitor_features"),
                                read_table(spark, tables_dir, "purple_rows"), unit_lookup(spark, tables_dir))


def history_source(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """snapshot_id plus the columns of ``table`` for every snapshot of its source."""
    return history_sources(spark, tables_dir, [table]).select("snapshot_id", *TABLES_BY_NAME[table].columns)


def stored_history(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    spec = TABLES_BY_NAME[table]
    return (read_table(spark, tables_dir, "reading_history").where(F.col("history_table") == table)
            .select(*spec.columns, "created_at"))


def merge_table(spark: SparkSession, tables_dir: str, table: str,
                through_snapshot: int | None = None) -> MergeResult:
    """Merge the source snapshots of ``table``, up to ``through_snapshot`` if given, into its stored history."""
    source = history_source(spark, tables_dir, table)
    if through_snapshot is not None:
        source = source.where(F.col("snapshot_id") <= F.lit(through_snapshot))
    return merge(stored_history(spark, tables_dir, table), source, list(TABLES_BY_NAME[table].columns),
                 F.current_timestamp())


def merge_all_tables(spark: SparkSession, tables_dir: str) -> MergeResult:
    """The five merges in one pass; every result row names its history_table."""
    names = list(TABLES_BY_NAME)
    stored = read_table(spark, tables_dir, "reading_history").where(F.col("history_table").isin(*names))
    rows = sum(read_table(spark, tables_dir, t).count() for t in ("reading_history", "monitor_features", "purple_rows"))
    return merge(stored, history_sources(spark, tables_dir, names), DATA_COLUMNS, F.current_timestamp(),
                 group=["history_table"], parts=tasks_for(spark, rows))


def merged_history(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Final stored rows of one history table after merging every source snapshot."""
    spec = TABLES_BY_NAME[table]
    return merge_table(spark, tables_dir, table).history.select(*spec.columns, "created_at")


def history_purple_air(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PurpleAir history after merging every PurpleAir snapshot (overrides and display names applied)."""
    return merged_history(spark, tables_dir, "purple_air")


def history_permanent_monitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permanent AirNow monitor history after merging every AirNow snapshot."""
    return merged_history(spark, tables_dir, "permanent_monitors")


def history_airnow_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permanent low-cost AirNow sensor history, with outlier status overrides."""
    return merged_history(spark, tables_dir, "airnow_sensors")


def history_clarity_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clarity sensor history, with outlier status overrides."""
    return merged_history(spark, tables_dir, "clarity_sensors")


def history_mobile_monitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AIRSIS and WRCC history, one snapshot order, labelled by provider."""
    return merged_history(spark, tables_dir, "mobile_monitors")


def _column_types() -> dict[str, str]:
    return dict(x.split(" ", 1) for x in SCHEMAS["reading_history"].split(", "))


def _widen(df: DataFrame, table: str) -> DataFrame:
    present = set(df.columns)
    types = _column_types()
    return df.select(*[(F.lit(table) if c == "history_table" else
                        F.col(c) if c in present else F.lit(None).cast(types[c])).alias(c)
                       for c in ALL_COLUMNS])


def other_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of history tables that no merge feeds; they stay as they are."""
    return (read_table(spark, tables_dir, "reading_history")
            .where(~F.col("history_table").isin(*TABLES_BY_NAME)).select(*ALL_COLUMNS))


def history_sync_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored history after the five merges, one row per stored key of every table."""
    merged = merge_all_tables(spark, tables_dir).history.select(*ALL_COLUMNS)
    return other_history(spark, tables_dir).unionByName(merged)


def with_points(history: DataFrame) -> DataFrame:
    """Add each row's position as GeoJSON (``geom``) and its ``srid``; both null where the position is unknown."""
    return (history.withColumn("geom", G.point_geojson("longitude", "latitude"))
            .withColumn("srid", F.when(F.col("geom").isNotNull(), F.lit(G.WGS84_SRID))))


def history_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point geometry of every history row after all merges."""
    return with_points(history_sync_all(spark, tables_dir)).select(
        "history_table", "unit_id", "utc_ts", "geom", "srid")


def run_history_points(spark: SparkSession, tables_dir: str, store: str, out_dir: str) -> str:
    """Write the history kept in ``store``, each row with its point geometry, as a table for maps."""
    return replace_table(with_points(stored_sync_history(spark, tables_dir, store)),
                         f"{out_dir.rstrip('/')}/history_points")


def history_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new tracked values of every stored reading a snapshot replaced."""
    return merge_all_tables(spark, tables_dir).changelog


def history_sync_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history table and snapshot: keys inserted, updated, unchanged; rows set aside; rejection."""
    return merge_all_tables(spark, tables_dir).counts


def changelog_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which units' stored readings the merges revise most."""
    log = history_changelog(spark, tables_dir)
    delta = F.abs(F.col("new_raw_pm25") - F.col("old_raw_pm25"))
    return (log.groupBy("history_table", "unit_id")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_distinct("utc_ts").alias("keys_changed"),
                 F.max(delta).alias("max_abs_raw_delta"),
                 F.count(F.when(~F.col("old_status").eqNullSafe(F.col("new_status")), 1)).alias("status_changes")))


def history_as_of_snapshot(spark: SparkSession, tables_dir: str, history_table: str = "purple_air",
                           snapshot_id: int | None = None) -> DataFrame:
    """A history table as it stood right after snapshot ``snapshot_id`` was merged.

    Without an explicit snapshot the middle one of the table's source is used.
    """
    if snapshot_id is None:
        ids = history_source(spark, tables_dir, history_table).select("snapshot_id").distinct()
        snapshot_id = ids.agg(F.percentile_approx("snapshot_id", 0.5)).first()[0]
    result = merge_table(spark, tables_dir, history_table, through_snapshot=snapshot_id)
    return result.history.select(F.lit(history_table).alias("history_table"), "unit_id", "utc_ts", "raw_pm25",
                                 "nowcast", "status", "last_snapshot_id")


def daily_unit_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PM2.5 summary per unit from the stored history."""
    h = read_table(spark, tables_dir, "reading_history")
    return (h.groupBy("history_table", "unit_id", F.to_date("utc_ts").alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(nan_to_null("raw_pm25")).alias("mean_raw_pm25"),
                 F.max(nan_to_null("nowcast")).alias("max_nowcast"),
                 F.max("aqi").alias("max_aqi")))


def aqi_category_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per AQI category of their daily worst index, per history table and day."""
    h = read_table(spark, tables_dir, "reading_history")
    worst = (h.groupBy("history_table", "unit_id", F.to_date("utc_ts").alias("reading_date"))
             .agg(F.max("aqi").alias("worst")).where(F.col("worst").isNotNull()))
    return (worst.groupBy("history_table", "reading_date", aqi_category("worst").alias("category"))
            .agg(F.count(F.lit(1)).alias("units")))


# ---------------------------------------------------------------------------------------------
# Restartable sync with staged, committed results

def _progress_path(store: str, table: str) -> str:
    return f"{store}/progress/{table}.json"


def read_progress(spark: SparkSession, store: str, table: str) -> dict | None:
    text = read_text_file(spark, _progress_path(store, table))
    return json.loads(text) if text else None


def _day() -> Column:
    """Days since 1970 of the reading hour in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds("utc_ts") / F.lit(86400)).cast("int")


def _write_days(rows: DataFrame, folder: str) -> dict[str, str]:
    """Write ``rows`` into one folder per day; returns the folder of every day that has rows."""
    spark = rows.sparkSession
    (rows.withColumn("day", _day()).hint("rebalance", "day")
     .write.mode("errorifexists").partitionBy("day").parquet(folder))
    _, jpath, fs, _ = hadoop_fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return {n.removeprefix("day="): f"{folder}/{n}" for n in names if n.startswith("day=")}


def committed_history(spark: SparkSession, tables_dir: str, table: str, progress: dict | None,
                      days: list[int] | None = None) -> DataFrame:
    """Rows of ``table`` as of ``progress``, of the given days or all.

    Days that no sync has touched are still read from the stored table.
    """
    written = progress["history"] if progress else {}
    stored = stored_history(spark, tables_dir, table)
    if days is None:
        rows = stored.where(~_day().isin([int(d) for d in written]))
    else:
        unwritten = [d for d in days if str(d) not in written]
        start, end = (min(unwritten), max(unwritten) + 1) if unwritten else (0, 0)
        rows = stored.where((F.col("utc_ts") >= F.timestamp_seconds(F.lit(start * 86400)))
                            & (F.col("utc_ts") < F.timestamp_seconds(F.lit(end * 86400)))
                            & _day().isin(unwritten))
    folders = [f for d, f in written.items() if days is None or int(d) in set(days)]
    return rows.unionByName(spark.read.schema(stored.schema).parquet(*folders)) if folders else rows


def commit_table_step(spark: SparkSession, store: str, table: str, tables_dir: str, source: DataFrame,
                      stamp: Column, progress: dict | None, through: int, marks: dict,
                      stop_after: str | None = None) -> dict:
    """Merge the ``source`` snapshots after ``progress`` up to ``through`` and commit the result.

    Only the days that these snapshots touch are read and written, each into
    a fresh folder; then one progress record, swapped in atomically, names
    the current folder of every day, the last merged snapshot and ``marks``
    (what the caller needs to find new input).  Nothing is visible before
    the swap and nothing is overwritten, so an interrupted attempt is simply
    never named.  Without ``progress`` the merge starts from the stored table.
    """
    columns = list(TABLES_BY_NAME[table].columns)
    attempt = f"{store}/{table}/through={through}-{uuid.uuid4().hex}"
    if progress:
        source = source.where(F.col("snapshot_id") > F.lit(progress["through_snapshot"]))
    source.where(F.col("snapshot_id") <= F.lit(through)).write.mode("errorifexists").parquet(f"{attempt}/source")
    pending = spark.read.schema(source.schema).parquet(f"{attempt}/source")
    days = [r[0] for r in pending.select(_day()).distinct().collect()]
    record = {"history": {}, "changelog": {}, "counts": []} | (progress or {})
    if days:
        labelled, summary = label_events(committed_history(spark, tables_dir, table, progress, days), pending,
                                         columns, stamp, [])
        labelled = labelled.persist()
        result = results_from(labelled, summary, columns, [])
        history = _write_days(result.history.drop("last_snapshot_id"), f"{attempt}/history")
        if stop_after == f"{table}:staged":
            raise SyncStopped(stop_after)
        earlier = [f for d, f in record["changelog"].items() if int(d) in set(days)]
        log = result.changelog
        if earlier:
            log = log.unionByName(spark.read.schema(log.schema).parquet(*earlier))
        changelog = _write_days(log, f"{attempt}/changelog")
        counts = result.counts
        if record["counts"]:
            counts = counts.unionByName(spark.read.schema(counts.schema).parquet(*record["counts"]))
        counts.coalesce(1).write.mode("errorifexists").parquet(f"{attempt}/counts")
        labelled.unpersist()
        if stop_after == f"{table}:logged":
            raise SyncStopped(stop_after)
        record |= {"history": record["history"] | history, "changelog": record["changelog"] | changelog,
                   "counts": [f"{attempt}/counts"]}
    record |= {"through_snapshot": int(through)} | marks
    write_text_atomically(spark, _progress_path(store, table), json.dumps(record))
    return record


def _sync_table(spark: SparkSession, tables_dir: str, store: str, table: str, stamp: Column,
                stop_after: str | None) -> dict:
    """Merge what is new in the raw input of ``table``.

    A scan of two columns finds the newest snapshot and whether rows were
    added to snapshots already merged.  Such late rows can change the outcome
    of their whole snapshot and all later ones, so the merge then starts again
    from the stored table; that needs the input to reach back to the first
    merged snapshot, and ``ValueError`` is raised where it no longer does.
    """
    progress = read_progress(spark, store, table)
    name, feeds = SOURCE_INPUT[table]
    rows = read_table(spark, tables_dir, name)
    if feeds:
        rows = rows.where(F.col("feed").isin(*feeds))
    sid = F.col("snapshot_id")
    per_snapshot = rows.where(sid.isNotNull()).groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n"))
    if progress:
        seen = spark.read.parquet(progress["input"]).withColumnRenamed("n", "seen")
        merged = sid <= F.lit(progress["through_snapshot"])
        late = F.count(F.when(merged & (F.coalesce("n", F.lit(0)) > F.coalesce("seen", F.lit(0))), 1))
        gone = F.count(F.when(merged & F.col("n").isNull(), 1))
        newest, n_late, n_gone = (per_snapshot.join(seen, "snapshot_id", "full_outer")
                                  .agg(F.max(F.when(F.col("n").isNotNull(), sid)), late, gone).first())
        if n_late and n_gone:
            raise ValueError(f"{table}: {n_late} merged snapshots have new rows, but {n_gone} older ones are no "
                             "longer in the input, so the history cannot be merged again")
        if n_late:
            progress = None
        elif newest is None or newest <= progress["through_snapshot"]:
            return progress
    else:
        newest = per_snapshot.agg(F.max(sid)).first()[0]
        if newest is None:
            return {}
    seen_path = f"{store}/{table}/input-{uuid.uuid4().hex}"
    per_snapshot.where(sid <= F.lit(newest)).coalesce(1).write.mode("errorifexists").parquet(seen_path)
    return commit_table_step(spark, store, table, tables_dir, history_source(spark, tables_dir, table), stamp,
                             progress, newest, {"input": seen_path}, stop_after)


def run_history_sync(spark: SparkSession, tables_dir: str, store: str, stop_after: str | None = None,
                     run_time: dt.datetime | None = None) -> dict[str, dict]:
    """Merge all pending snapshots of the five tables into the store, one committed step per table.

    Stopping anywhere and starting again gives the result of one
    uninterrupted run; a finished sync run again merges and logs nothing.
    ``stop_after`` names a step ("<table>:staged" or "<table>:logged")
    after which a ``SyncStopped`` is raised.
    """
    store = store.rstrip("/")
    stamp = F.lit(run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    return {spec.name: _sync_table(spark, tables_dir, store, spec.name, stamp, stop_after)
            for spec in HISTORY_TABLES}


def stored_changelog(spark: SparkSession, store: str) -> DataFrame | None:
    """The committed changelog of every table in the store (None before any change)."""
    out = None
    for spec in HISTORY_TABLES:
        folders = (read_progress(spark, store.rstrip("/"), spec.name) or {}).get("changelog", {})
        if folders:
            part = spark.read.parquet(*folders.values()).select(F.lit(spec.name).alias("history_table"), "*")
            out = part if out is None else out.unionByName(part)
    return out


def stored_sync_history(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """The store's committed history of all five tables plus untouched rows of other tables."""
    out = other_history(spark, tables_dir)
    for spec in HISTORY_TABLES:
        part = committed_history(spark, tables_dir, spec.name, read_progress(spark, store, spec.name))
        out = out.unionByName(_widen(part, spec.name))
    return out


def history_sync_rerun(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stop the sync part-way, start it again, and return the committed history.

    The first attempt stops after the changelog of the second table is
    written but before that table commits; the restart redoes that step in
    fresh folders (the stopped attempt is never named) and finishes the rest.
    """
    from ..session import new_work_dir

    store = store or new_work_dir(spark, "history-sync")
    second = HISTORY_TABLES[1].name
    try:
        run_history_sync(spark, tables_dir, store, stop_after=f"{second}:logged")
    except SyncStopped:
        pass
    run_history_sync(spark, tables_dir, store)
    return stored_sync_history(spark, tables_dir, store)
