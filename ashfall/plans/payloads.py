"""Raw payload accounting: parse state, feature counts and fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import iso_z
from ..sinks.tables import replace_table
from ..sources.payloads import parse_state, payload_text, sha256_hex, with_features
from ..sources.tables import read_table


def payload_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload as complete, recovered (document plus stray text) or broken, with its feature count."""
    payloads = read_table(spark, tables_dir, "feed_payloads").select("payload_id", "feed", "content")
    parsed = with_features(payloads).withColumn("parse_state", parse_state(payload_text()))
    has = F.col("has_features") & (F.col("parse_state") != "broken")
    return parsed.select("payload_id", "feed", "parse_state", has.alias("has_features"),
                         F.when(has, F.size("features")).cast("long").alias("feature_count"))


def run_payload_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write broken payloads, with their reason, to a quarantine table."""
    audit = payload_parse_audit(spark, tables_dir).where(F.col("parse_state") == "broken")
    return replace_table(audit.select("payload_id", "feed", F.lit("not a complete JSON document").alias("reason")),
                         f"{out_dir.rstrip('/')}/payload_quarantine")


def payload_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256, byte length and source modification time of every payload."""
    return read_table(spark, tables_dir, "feed_payloads").select(
        "payload_id", sha256_hex().alias("sha256_hash"), F.length("content").cast("long").alias("byte_length"),
        iso_z("modification_time").alias("source_last_modified"))


def archive_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smoke fetch beside its archived copies: intact, damaged, missing, or an orphan copy without a fetch.

    Fetches and copies meet by object version.  Contents are compared by SHA-256, so only digests are shuffled.
    """
    fetched = (read_table(spark, tables_dir, "feed_payloads").where(F.col("feed") == "smoke")
               .select("payload_id", sha256_hex().alias("fetched_hash"))
               .join(read_table(spark, tables_dir, "payload_versions"), "payload_id", "left"))
    copies = read_table(spark, tables_dir, "archived_payloads").select(
        "object_id", "version_id", "archive_key", sha256_hex().alias("copied_hash"))
    state = (F.when(F.col("object_id").isNull(), "missing").when(F.col("payload_id").isNull(), "orphan")
             .when(F.col("fetched_hash") == F.col("copied_hash"), "intact").otherwise("damaged"))
    return (fetched.join(copies, "version_id", "full_outer")
            .select("payload_id", "object_id", "version_id", "archive_key", state.alias("state")))
