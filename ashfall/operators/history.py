"""History merge: replay feed snapshots into a keyed reading history, set-based.

A stored key ``(unit_id, utc_ts)`` changes only when a snapshot brings
tracked values (raw_pm25, nowcast, status) that differ, null-safely, from
the ones it holds; then every non-key column is replaced.  Replaying
snapshots one by one is unnecessary: after any snapshot touches a key, the
key's tracked values equal that snapshot's.  So each snapshot's row only
has to be compared with the key's previous event (the stored row or the
previous snapshot's row), which is a ``lag`` over the key's events in
snapshot order.  A key is one unit at one hour and has at most one event per
snapshot, so no key grows large.

A snapshot that carries two different rows for one key is rejected whole,
and rows without a unit or a time are set aside; both are decided with
grouped aggregates before the replay.

Several history tables can be merged in one pass: ``group`` names the
columns that tell them apart, and every key and snapshot is taken within them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["unit_id", "utc_ts"]
TRACKED = ["raw_pm25", "nowcast", "status"]


@dataclass(frozen=True)
class MergeResult:
    """Everything one merge produces, as lazy DataFrames over one labelled event set."""

    history: DataFrame      # final stored rows, spec columns + created_at (+ last_snapshot_id)
    changelog: DataFrame    # snapshot_id, unit_id, utc_ts, old_/new_ tracked values
    counts: DataFrame       # snapshot_id, inserted, updated, unchanged, set_aside, rejected


def tracked_differs(prev: Column) -> Column:
    """Null-safe: any tracked column differs from the previous event's."""
    differs = None
    for c in TRACKED:
        d = ~F.col(c).eqNullSafe(prev[c])
        differs = d if differs is None else differs | d
    return differs


def screen_snapshots(events: DataFrame, source: DataFrame, columns: list[str], group: list[str]) -> tuple[DataFrame, DataFrame]:
    """Drop repeated events and rejected snapshots; also returns a per-snapshot screening summary.

    Exact repeats count once.  A (key, snapshot) group holds one distinct row
    exactly when its smallest and largest whole-row values are equal, so one
    aggregate both de-duplicates and detects repeated keys.  Returns
    (events left, summary with snapshot_id, set_aside, rejected).
    """
    snapshot = [*group, "snapshot_id"]
    keys = [*group, *KEY]
    row = F.struct(*[c for c in events.columns if c not in [*keys, "snapshot_id"]])
    per_key = events.groupBy(*keys, "snapshot_id").agg(F.min(row).alias("_row"), F.max(row).alias("_last"))
    repeated = F.col("snapshot_id").isNotNull() & ~F.col("_row").eqNullSafe(F.col("_last"))
    # stored rows have no snapshot; they are told apart by a count, as a filter on the column would read the events twice
    per_snapshot = (per_key.groupBy(*snapshot)
                    .agg(F.bool_or(repeated).alias("rejected"), F.count("snapshot_id").alias("_n")).where("_n > 0").drop("_n"))
    set_aside = (source.where(F.col("unit_id").isNull() | F.col("utc_ts").isNull()).select(*snapshot, *columns).dropDuplicates()
                 .groupBy(*snapshot).agg(F.count(F.lit(1)).alias("set_aside")))
    summary = (per_snapshot.join(set_aside, snapshot, "full_outer")
               .select(*snapshot, F.coalesce("set_aside", F.lit(0)).cast("long").alias("set_aside"),
                       F.coalesce("rejected", F.lit(False)).alias("rejected")))
    out = per_snapshot.where("rejected").select(*[F.col(c).alias(f"_out_{c}") for c in snapshot], "rejected")
    same = [F.col(c).eqNullSafe(F.col(f"_out_{c}")) for c in snapshot]
    # Spark would move an anti join below the shuffle, which could then not be shared with the screening
    accepted = per_key.join(F.broadcast(out), same, "left").where(F.col("rejected").isNull())
    return accepted.select(*keys, "snapshot_id", "_row.*"), summary


def label_events(stored: DataFrame, source: DataFrame, columns: list[str], merged_at: Column,
                 group: list[str], parts: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Every key's events (stored row, then accepted snapshot rows) labelled with their outcome.

    Returns (labelled events, per-snapshot screening summary).  The labelled
    events carry ``action`` (stored, insert, update, unchanged) and ``_prev``
    (the previous event's tracked values); everything else is derived from them.
    The events are shuffled once, by key, into ``parts`` partitions.
    """
    keys = [*group, *KEY]
    payload = [c for c in columns if c not in KEY]
    keyed = source.where(F.col("unit_id").isNotNull() & F.col("utc_ts").isNotNull())
    events = (stored.select(*keys, *payload, "created_at",
                            F.lit(None).cast("long").alias("snapshot_id"))
              .unionByName(keyed.select(*keys, *payload, merged_at.alias("created_at"), "snapshot_id")))
    events = events.repartition(*([parts] if parts else []), *keys)
    events, summary = screen_snapshots(events, source, columns, group)
    sid = F.col("snapshot_id")
    # the stored row sorts first (null snapshot), then snapshots in arrival order
    in_order = Window.partitionBy(*keys).orderBy(sid.asc_nulls_first())
    labelled = (events.withColumn("_prev", F.lag(F.struct(*TRACKED)).over(in_order))
                .withColumn("action",
                            F.when(sid.isNull(), F.lit("stored"))
                            .when(F.col("_prev").isNull(), F.lit("insert"))
                            .when(tracked_differs(F.col("_prev")), F.lit("update"))
                            .otherwise(F.lit("unchanged"))))
    return labelled, summary


def results_from(labelled: DataFrame, summary: DataFrame, columns: list[str], group: list[str]) -> MergeResult:
    """Final history, changelog and counts of labelled events (see ``label_events``)."""
    snapshot = [*group, "snapshot_id"]
    payload = [c for c in columns if c not in KEY]
    effective = F.col("action").isin("stored", "insert", "update")
    order = F.when(effective, F.coalesce(F.col("snapshot_id"), F.lit(-1)))
    value = F.struct(*payload, "created_at", F.col("snapshot_id").alias("last_snapshot_id"))
    history = (labelled.groupBy(*group, *KEY).agg(F.max_by(value, order).alias("v"))
               .select(*group, *KEY, "v.*").select(*group, *columns, "created_at", "last_snapshot_id"))
    changelog = (labelled.where(F.col("action") == "update")
                 .select(*snapshot, *KEY,
                         F.col("_prev.raw_pm25").alias("old_raw_pm25"), F.col("raw_pm25").alias("new_raw_pm25"),
                         F.col("_prev.nowcast").alias("old_nowcast"), F.col("nowcast").alias("new_nowcast"),
                         F.col("_prev.status").alias("old_status"), F.col("status").alias("new_status")))
    outcome = (labelled.where(F.col("snapshot_id").isNotNull())
               .groupBy(*snapshot)
               .agg(*[F.count(F.when(F.col("action") == a, 1)).alias(n)
                      for a, n in (("insert", "inserted"), ("update", "updated"), ("unchanged", "unchanged"))]))
    zero = F.lit(0).cast("long")
    counts = (summary.join(outcome, snapshot, "left")
              .select(*snapshot,
                      *[F.when(F.col("rejected"), zero).otherwise(F.coalesce(n, zero)).alias(n)
                        for n in ("inserted", "updated", "unchanged")],
                      F.col("set_aside").cast("long").alias("set_aside"), "rejected"))
    return MergeResult(history=history, changelog=changelog, counts=counts)


def merge(stored: DataFrame, source: DataFrame, columns: list[str], merged_at: Column,
          group: list[str] | None = None, parts: int | None = None) -> MergeResult:
    """Replay every snapshot in ``source`` (snapshot_id order) into ``stored``.

    ``stored`` holds ``columns`` plus ``created_at``; ``source`` holds
    ``snapshot_id`` plus ``columns``; both hold the ``group`` columns.
    ``merged_at`` stamps inserted and replaced rows; ``parts`` is the number of tasks.
    """
    group = group or []
    labelled, summary = label_events(stored, source, columns, merged_at, group, parts)
    return results_from(labelled, summary, columns, group)
