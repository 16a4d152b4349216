"""Raw GeoJSON payloads: parse, classify and fingerprint them inside the JVM.

A payload row carries the fetched object's bytes.  ``from_json`` reads the
first JSON document of the text and ignores anything after it, which is how
a document followed by a stray fragment is recovered; a document that is cut
off comes back as a corrupt record and is never mistaken for an empty feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# Features of a monitor, fire or smoke collection: properties as text, geometry coordinates raw.
FEATURE_STRUCT = ("struct<properties: map<string,string>, "
                  "geometry: struct<type: string, coordinates: string>>")


def payload_text(content="content") -> Column:
    return F.col(content).cast("string") if isinstance(content, str) else content.cast("string")


def first_document(text: Column, schema: str) -> Column:
    """Parse the first JSON document of ``text``; a broken one sets the corrupt-record field."""
    return F.from_json(text, f"{schema}, {CORRUPT} string",
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def _begins(text: Column, mark: str) -> Column:
    return text.rlike(rf"^\s*\{mark}")


def parse_state(text: Column) -> Column:
    """'complete' (one JSON value), 'recovered' (a document plus other text) or 'broken'.

    The parser stops after the first value, so text that follows goes unseen.  Wrapped once as the only
    element of an array and once as the only member of an object, the text can only fit both if it is one
    value: what closes one wrapping too early breaks the other.
    """
    probe = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    member = F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), f"d string, {CORRUPT} string", probe)
    first = F.from_json(text, f"probe string, {CORRUPT} string", probe)
    whole = (F.size(element) == 1) & member[CORRUPT].isNull() & (F.trim(text) != "")
    starts_well = ((_begins(text, "{") & first.isNotNull() & first[CORRUPT].isNull())
                   | (_begins(text, "[") & F.from_json(text, "array<string>").isNotNull()))
    return (F.when(F.coalesce(whole, F.lit(False)), F.lit("complete"))
            .when(F.coalesce(starts_well, F.lit(False)), F.lit("recovered"))
            .otherwise(F.lit("broken")))


def with_features(payloads: DataFrame, feature_struct: str = FEATURE_STRUCT) -> DataFrame:
    """Add ``doc_ok`` (first document complete), ``has_features`` and ``features`` to payload rows."""
    doc = first_document(payload_text(), f"features array<{feature_struct}>")
    text = payload_text()
    ok = text.isNotNull() & _begins(text, "{") & doc.isNotNull() & doc[CORRUPT].isNull()
    return (payloads
            .withColumn("_doc", doc)
            .withColumn("doc_ok", ok)
            .withColumn("features", F.when(ok, F.col("_doc.features")))
            .withColumn("has_features", ok & F.col("features").isNotNull())
            .drop("_doc"))


def explode_features(parsed: DataFrame, outer: bool = False) -> DataFrame:
    """One row per feature with its 0-based ``feature_pos``; readable payloads only.

    With ``outer``, a payload without features keeps one row, whose feature is null.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return (parsed.where("doc_ok")
            .select("*", explode(F.col("features")).alias("feature_pos", "feature"))
            .drop("features"))


def sha256_hex(content="content") -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.sha2(c, 256)
