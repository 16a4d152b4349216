"""Session helpers: a tuned builder and the shared work folder."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ashfall",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job assumes (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


ROWS_PER_TASK = 250_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Partitions for a shuffle of ``rows`` rows: a task's share stays the same, however large the tables."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Staged results and stream checkpoints live below it, never in a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for staged results")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root, unique to this call."""
    return f"{work_root(spark)}/ashfall/{purpose}/{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` below the shared work root and read it back; texts take the least room with ``zstd``.

    Later steps then start from the written table: a lost executor costs no
    recomputation of what came before, and a value drawn once stays the same.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/ashfall/rdd-checkpoints")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``spark-submit --py-files`` would).

    Needed only by the operators that run Python UDFs.  The archive is written
    once per SparkContext below the shared work folder, through Hadoop's file
    API, so any store that Spark can write serves.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_ashfall_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = spark._jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'py-files')}/ashfall.zip")
    out = archive.getFileSystem(spark._jsc.hadoopConfiguration()).create(archive, True)
    out.write(bytearray(packed.getvalue()))
    out.close()
    sc.addPyFile(archive.toString())
    sc._ashfall_shipped = True
