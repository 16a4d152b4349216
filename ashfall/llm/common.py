"""Staged tables and distributed running totals, shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import staged

ROWS_PER_BUCKET = 4096


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of each row's own that stays the same; ids may be null or repeated."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts", "zstd")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def bucket_count(rows: int) -> int:
    return max(1, math.ceil(rows / ROWS_PER_BUCKET))


def running_total(df: DataFrame, group: str, row: str, value, name: str, buckets: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by a hash bucket of ``row`` (a unique column) and by
    ``row`` inside it, so a group of any size is summed in pieces: one window
    per bucket, and one over the few bucket sums of each group.
    """
    parts = df.withColumn("_bucket", F.pmod(F.xxhash64(row), F.lit(buckets))).withColumn("_value", value)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy(group, "_bucket").agg(F.sum("_value").alias("_sum"))
               .select(F.col(group).alias("_group"), F.col("_bucket").alias("_b"),
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    inside = (Window.partitionBy(group, "_bucket").orderBy(row)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_bucket", "_value", "_group", "_b", "_offset", "_inside"))
