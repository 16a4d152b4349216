"""History merge: the four outcomes, rejection and set-aside rows, and a snapshot-by-snapshot replay check."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ashfall.operators.history import merge
from ashfall.plans import history as H
from ashfall.session import tasks_for
from ashfall.sources.tables import read_table

COLUMNS = ["unit_id", "utc_ts", "raw_pm25", "nowcast", "status", "site_name"]
STORED_DDL = "unit_id string, utc_ts timestamp, raw_pm25 double, nowcast double, status int, site_name string, " \
             "created_at timestamp"
SOURCE_DDL = "snapshot_id bigint, unit_id string, utc_ts timestamp, raw_pm25 double, nowcast double, status int, " \
             "site_name string"
H1 = dt.datetime(2025, 7, 1, 1)
H2 = dt.datetime(2025, 7, 1, 2)
OLD = dt.datetime(2025, 6, 1)
NOW = dt.datetime(2025, 8, 1)


@pytest.fixture(scope="module")
def outcome(spark):
    stored = spark.createDataFrame([
        ("a", H1, None, 5.0, 0, "A", OLD),    # null -> value: update
        ("b", H1, 3.0, 3.0, 0, "B", OLD),     # only site_name changes: untouched
        ("c", H1, 1.0, 1.0, 0, "C", OLD),     # absent from every snapshot: kept
        ("e", H1, 2.0, 2.0, 0, "E", OLD),     # changes, then changes back: two changelog rows
    ], STORED_DDL)
    source = spark.createDataFrame([
        (1, "a", H1, 4.0, 5.0, 0, "A2"),
        (1, "b", H1, 3.0, 3.0, 0, "renamed"),
        (1, "d", H2, 7.0, 7.0, 1, "D"),        # new key: insert
        (1, "d", H2, 7.0, 7.0, 1, "D"),        # exact repeat counts once
        (1, None, H2, 1.0, 1.0, 0, "no unit"),  # set aside
        (1, "e", H1, 2.0, 2.0, 1, "E"),
        (2, "x", H1, 1.0, 1.0, 0, "X"),        # snapshot 2 repeats key x with different rows: rejected
        (2, "x", H1, 2.0, 1.0, 0, "X"),
        (2, "a", H1, 9.0, 9.0, 0, "never"),
        (3, "e", H1, 2.0, 2.0, 0, "E back"),
    ], SOURCE_DDL)
    return merge(stored, source, COLUMNS, F.lit(NOW).cast("timestamp"))


def test_final_history(outcome):
    rows = {r.unit_id: r for r in outcome.history.collect()}
    assert set(rows) == {"a", "b", "c", "d", "e"}
    assert (rows["a"].raw_pm25, rows["a"].site_name, rows["a"].created_at) == (4.0, "A2", NOW)
    assert (rows["b"].site_name, rows["b"].created_at) == ("B", OLD)
    assert (rows["c"].created_at, rows["c"].last_snapshot_id) == (OLD, None)
    assert (rows["d"].status, rows["d"].last_snapshot_id) == (1, 1)
    assert (rows["e"].status, rows["e"].site_name, rows["e"].last_snapshot_id) == (0, "E back", 3)


def test_changelog_rows(outcome):
    log = sorted((r.snapshot_id, r.unit_id, r.old_raw_pm25, r.new_raw_pm25, r.old_status, r.new_status)
                 for r in outcome.changelog.collect())
    assert log == [(1, "a", None, 4.0, 0, 0), (1, "e", 2.0, 2.0, 0, 1), (3, "e", 2.0, 2.0, 1, 0)]


def test_counts(outcome):
    counts = {r.snapshot_id: (r.inserted, r.updated, r.unchanged, r.set_aside, r.rejected)
              for r in outcome.counts.collect()}
    assert counts == {1: (1, 2, 1, 1, False), 2: (0, 0, 0, 0, True), 3: (0, 1, 0, 0, False)}


def test_screening_and_merge_share_one_shuffle_by_key(outcome):
    history = outcome.history
    history.collect()
    final_plan = history._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    by_key = [line for line in final_plan.splitlines() if "REPARTITION" in line]
    assert sum("ReusedExchange" not in line for line in by_key) == 1


def _same(a, b) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a))
    b_missing = b is None or (isinstance(b, float) and math.isnan(b))
    return (a_missing and b_missing) or (not a_missing and not b_missing and a == b)


def replay(source_rows, stored_rows, columns):
    """Snapshot-by-snapshot replay of the merge rules in plain Python."""
    state = {(r["unit_id"], r["utc_ts"]): dict(r, last=None) for r in stored_rows}
    log, counts = [], {}
    by_snapshot: dict[int, list] = {}
    for r in source_rows:
        by_snapshot.setdefault(r["snapshot_id"], []).append(r)
    for snap in sorted(by_snapshot):
        distinct = {tuple((c, r[c]) for c in columns) for r in by_snapshot[snap]}
        rows = [dict(d) for d in distinct]
        keyed = [r for r in rows if r["unit_id"] is not None and r["utc_ts"] is not None]
        keys = [(r["unit_id"], r["utc_ts"]) for r in keyed]
        set_aside = len(rows) - len(keyed)
        if len(set(keys)) != len(keys):
            counts[snap] = (0, 0, 0, set_aside, True)
            continue
        ins = upd = same = 0
        for r, k in zip(keyed, keys):
            old = state.get(k)
            if old is None:
                ins += 1
                state[k] = dict(r, last=snap)
            elif not all(_same(old[c], r[c]) for c in ("raw_pm25", "nowcast", "status")):
                upd += 1
                log.append((snap, k[0], k[1], old["raw_pm25"], r["raw_pm25"], old["status"], r["status"]))
                state[k] = dict(r, last=snap)
            else:
                same += 1
        counts[snap] = (ins, upd, same, set_aside, False)
    return state, log, counts


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("table", list(H.TABLES_BY_NAME))
def test_merge_equals_snapshot_replay(spark, sf001, table):
    spec = H.TABLES_BY_NAME[table]
    cols = list(spec.columns)
    source = H.history_source(spark, sf001, table)
    stored = H.stored_history(spark, sf001, table)
    state, log, counts = replay(_rows(source), _rows(stored), cols)
    result = merge(stored, source, cols, F.current_timestamp())
    got = {(r.unit_id, r.utc_ts): r.asDict() for r in result.history.collect()}
    assert set(got) == set(state)
    for k, expected in state.items():
        assert all(_same(got[k][c], expected[c]) for c in cols), (k, got[k], expected)
        assert got[k]["last_snapshot_id"] == expected["last"]
    got_log = sorted((r.snapshot_id, r.unit_id, r.utc_ts, r.old_raw_pm25, r.new_raw_pm25, r.old_status, r.new_status)
                     for r in result.changelog.collect())
    assert len(got_log) == len(log)
    for g, e in zip(got_log, sorted(log, key=lambda x: (x[0], x[1], x[2]))):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
    got_counts = {r.snapshot_id: (r.inserted, r.updated, r.unchanged, r.set_aside, r.rejected)
                  for r in result.counts.collect()}
    assert got_counts == counts


def test_restarted_sync_equals_one_run_and_rerun_logs_nothing(spark, sf0001, scratch_dir):
    store = f"{scratch_dir}/store"
    with pytest.raises(H.SyncStopped):
        H.run_history_sync(spark, sf0001, store, stop_after="airnow_sensors:staged")
    with pytest.raises(H.SyncStopped):
        H.run_history_sync(spark, sf0001, store, stop_after="airnow_sensors:logged")
    H.run_history_sync(spark, sf0001, store)
    log_once = H.stored_changelog(spark, store).count()
    H.run_history_sync(spark, sf0001, store)
    assert H.stored_changelog(spark, store).count() == log_once
    cols = [c for c in H.ALL_COLUMNS if c != "created_at"]
    restarted = sorted(tuple(r) for r in H.stored_sync_history(spark, sf0001, store).select(cols).collect())
    direct = sorted(tuple(r) for r in H.history_sync_all(spark, sf0001).select(cols).collect())
    assert restarted == direct
    assert log_once == H.history_changelog(spark, sf0001).count()


@pytest.fixture()
def growing_input(spark, sf0001, scratch_dir):
    """A copy of the input tables whose PurpleAir rows the test adds in portions; yields (folder, add)."""
    folder = f"{scratch_dir}/tables"
    for name in ("monitor_features", "reading_history", "sensor_outliers", "name_overrides"):
        read_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    rows = read_table(spark, sf0001, "purple_rows")

    def add(condition):
        rows.where(condition).write.mode("append").parquet(f"{folder}/purple_rows.parquet")

    yield folder, add


def _stored_purple(spark, folder, store):
    cols = [c for c in H.ALL_COLUMNS if c != "created_at"]
    rows = H.stored_sync_history(spark, folder, store).where("history_table = 'purple_air'").select(cols)
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_late_rows_of_merged_snapshots_are_merged(spark, sf0001, scratch_dir, growing_input):
    folder, add = growing_input
    store = f"{scratch_dir}/store"
    newest = read_table(spark, sf0001, "purple_rows").agg(F.max("snapshot_id")).first()[0]
    add((F.col("snapshot_id") < newest) & (F.col("line_no") % 2 == 0))
    H.run_history_sync(spark, folder, store)
    add((F.col("snapshot_id") == newest) | (F.col("line_no") % 2 == 1))
    H.run_history_sync(spark, folder, store)
    H.run_history_sync(spark, folder, f"{scratch_dir}/once")
    assert _stored_purple(spark, folder, store) == _stored_purple(spark, folder, f"{scratch_dir}/once")


def test_a_sync_rewrites_only_the_days_it_touches(spark, sf0001, scratch_dir, growing_input):
    folder, add = growing_input
    store = f"{scratch_dir}/store"
    newest = read_table(spark, sf0001, "purple_rows").agg(F.max("snapshot_id")).first()[0]
    add(F.col("snapshot_id") < newest)
    before = H.run_history_sync(spark, folder, store)["purple_air"]["history"]
    add(F.col("snapshot_id") == newest)
    after = H.run_history_sync(spark, folder, store)["purple_air"]["history"]
    source = H.history_source(spark, folder, "purple_air").where(F.col("snapshot_id") == newest)
    touched = {str(r[0]) for r in source.select(F.unix_date(F.to_date("utc_ts"))).distinct().collect()}
    assert {day for day in after if after[day] != before.get(day)} == touched
    assert set(before) - touched


def test_larger_tables_are_merged_in_more_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [tasks_for(spark, n) for n in (0, 1000, 250_000_000)] == [cores, cores, 1000]
    stored = spark.createDataFrame([], "unit_id string, utc_ts timestamp, raw_pm25 double, nowcast double, status int, created_at timestamp")
    source = spark.range(1).selectExpr("id snapshot_id", "'u' unit_id", "timestamp'2025-07-01' utc_ts", "1D raw_pm25", "1D nowcast", "0 status")
    result = merge(stored, source, [c for c in stored.columns if c != "created_at"], F.current_timestamp(), parts=7)
    assert result.history.rdd.getNumPartitions() == 7
