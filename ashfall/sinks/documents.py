"""Documents written by Spark's tasks, each as an object at exactly its own key."""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs as stores
from pyspark.sql import DataFrame

from ..session import ship_package, staged
from .tables import current_version, read_current, replace_table

PUBLISHED = "key string, sha256 string"


def _store(folder: str) -> tuple[stores.FileSystem, str]:
    """The file system of a folder, given as a plain path or as Hadoop writes it (``file:/a``, ``s3a://b/c``)."""
    scheme, colon, rest = folder.partition(":")
    if not colon or "/" in scheme:
        return stores.LocalFileSystem(), folder
    if scheme == "file":
        return stores.LocalFileSystem(), "/" + rest.lstrip("/")
    return stores.FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + ":" + rest)


def _write_all(folder: str):
    """A function for ``mapInArrow``: write every document and tell what went wrong, if anything."""
    def write(batches):
        store, root = _store(folder)
        for batch in batches:
            errors = []
            for key, document in zip(batch.column("key").to_pylist(), batch.column("document").to_pylist()):
                path = f"{root}/{key}"
                new = f"{path}.{uuid.uuid4().hex}.tmp"
                try:
                    store.create_dir(posixpath.dirname(path), recursive=True)
                    with store.open_output_stream(new) as out:
                        out.write(document.encode("utf-8"))
                    store.move(new, path)  # readers find the old document or the new one, never a part
                    errors.append(None)
                except (OSError, pa.ArrowException) as error:
                    errors.append(f"{type(error).__name__}: {error}")
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("sha256"), pa.array(errors, pa.string())],
                                             names=["key", "sha256", "error"])

    return write


def publish_documents(documents: DataFrame, folder: str, ledger: str) -> DataFrame:
    """Write the documents (key, document; one row a key) that are new or changed; one row for each: key, sha256, error.

    The table ``ledger`` remembers the digest of what lies under each key, so a rerun writes nothing twice.  A document
    that cannot be written has an error, stops no other, and is tried again by the next run.  A task that is repeated
    writes the same documents again.
    """
    spark = documents.sparkSession
    ship_package(spark)
    known = (read_current(spark, ledger, PUBLISHED) if current_version(spark, ledger)
             else spark.createDataFrame([], PUBLISHED))
    digests = documents.selectExpr("key", "document", "sha2(document, 256) as sha256")
    report = staged(digests.join(known, ["key", "sha256"], "left_anti")
                    .mapInArrow(_write_all(folder.rstrip("/")), f"{PUBLISHED}, error string"), "published-documents")
    kept = known.join(report.select("key"), "key", "left_anti")
    replace_table(kept.unionByName(report.where("error is null").drop("error")), ledger)
    return report
