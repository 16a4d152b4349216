"""Distributed ranking without funnelling rows through one task.

A window with no partition key moves every row into a single task.  Here
the rows are range-sorted across partitions instead; each row's position is
its partition's offset plus its place inside the partition, read from
``monotonically_increasing_id`` (partition index in the high bits, row
index in the low 33 bits).  Only one count per partition is aggregated and
broadcast, so the broadcast is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_LOW_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position under ``order`` (which must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = (df.orderBy(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    with_part = ordered.select("*", F.shiftright("_mid", _LOW_BITS).alias("_part"),
                               F.col("_mid").bitwiseAND((1 << _LOW_BITS) - 1).alias("_idx"))
    offsets = (with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.sum("_n").over(Window.orderBy("_part")
                                                       .rowsBetween(Window.unboundedPreceding, -1)))
               .select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    return (with_part.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("int"))
            .drop("_mid", "_part", "_idx", "_offset"))
