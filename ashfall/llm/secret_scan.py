"""Secret scan with corpus-wide ownership frequency.

Patterns alone cannot tell a live credential from the example key that half of
all tutorials quote.  So every candidate value is hashed, and the whole corpus
is asked in how many repositories, and with how many owners, the hash occurs.
A value that only one owner has, in a few repositories at most, looks live; a
widely copied one is an example, even if all its copies have the same owner.

Candidates are the matches of the base patterns (assignments, access keys, long
hexadecimal runs) and, more loosely, any long token that mixes letters and
digits.  Base matches are always reported.  A loose token is added as kind
``owned`` only where the corpus shows it to look live.

Only built-in Spark functions run here.  Positions count code points; ends are
exclusive.  Null text counts as empty.  Rows with the same ``doc_id`` are
reported row by row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, numbered, staged

ASSIGN = (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
          r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: kind: pattern, the group that holds the secret value, and the least length of that group.
BASE = {
    "assign": (ASSIGN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
#: Long tokens with a digit and a letter; possessive, so that long texts are read once.
LOOSE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
OWNED = "owned"
MOST_OWNERS = 1
#: An owner may use a credential in a few places; what is in more of them is a name or an example.
MOST_REPOSITORIES = 5
_SPANS = "array<struct<start: int, order: int, kind: string, end: int, value: string>>"


def _chunks(items: Column) -> Column:
    """An array as pieces of about the root of its length, so that appending to a piece never copies a long array."""
    def cut(given: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(given))).cast("int"), F.lit(1))
        last = F.floor((F.greatest(F.size(given), F.lit(1)) - 1) / width).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(given, k * width + 1, width))

    return F.flatten(F.transform(F.array(items), cut))  # as a variable, ``items`` is worked out once and not for each piece


def _scan(items: Column, at: Column, kind: str, step) -> Column:
    """Go through an array with a position: ``step(at, item)`` gives the next position and an array to add to the result."""
    def empty(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(kind).alias("found"))

    def one(state: Column, item: Column) -> Column:
        following, found = step(state["at"], item)
        return F.struct(following.alias("at"), F.concat(state["found"], found).alias("found"))

    def chunk(state: Column, items: Column) -> Column:
        done = F.aggregate(items, empty(state["at"], kind), one)
        return F.aggregate(F.array(done), state, lambda s, d: F.struct(
            d["at"].alias("at"), F.concat(s["found"], F.array(d["found"])).alias("found")))

    return F.aggregate(_chunks(items), empty(at, f"array<{kind}>"), chunk, lambda state: F.flatten(state["found"]))


def _matches(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the non-overlapping matches, leftmost first, whose value group is long enough.

    The text splits into gaps and matches by turns, so adding up their lengths gives every position.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                          F.transform(whole, F.length).alias("match"), values.alias("value"))

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        begin = at + piece["gap"]
        end = begin + F.coalesce(piece["match"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                        end.alias("end"), piece["value"].alias("value"))
        return end, F.when(F.length(piece["value"]) >= least, F.array(span)).otherwise(F.array().cast(_SPANS))

    return F.when(text.rlike(pattern), _scan(pieces, F.lit(0), _SPANS, step)).otherwise(F.array().cast(_SPANS))


def _meets(span: Column, others: Column) -> Column:
    """Whether a span overlaps one of ``others``, which are in order and do not overlap: found by halving."""
    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        before = F.get(others, middle)["start"] < span["end"]
        searching = state["low"] < state["high"]
        return F.struct(F.when(searching & before, middle + 1).otherwise(state["low"]).alias("low"),
                        F.when(searching & ~before, middle).otherwise(state["high"]).alias("high"))

    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(others) + 1)).cast("int"))
    # of the others that begin before the span's end, the last one reaches furthest
    begun = F.aggregate(rounds, F.struct(F.lit(0).alias("low"), F.size(others).alias("high")), halve, lambda s: s["low"])
    return F.coalesce(F.get(others, begun - 1)["end"] > span["start"], F.lit(False))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans that are sorted by start and kind, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row per document with its base and loose candidate spans, and a row number that stays the same."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"),
                       *[_matches(text, kind, i, *rule).alias(f"_{kind}") for i, (kind, rule) in enumerate(BASE.items())],
                       _matches(text, OWNED, len(BASE), LOOSE, 0, 20).alias("loose"))
    base = [F.col(f"_{kind}") for kind in BASE]
    apart = F.filter("loose", lambda x: ~reduce(or_, [_meets(x, spans) for spans in base]))
    return staged(rows.select("doc_id", "repository", "owner", F.array_sort(F.concat(*base)).alias("base"), apart.alias("loose"),
                              F.monotonically_increasing_id().alias("row")), "secret-candidates")


def ownership(found: DataFrame) -> DataFrame:
    """For each candidate hash, the number of distinct repositories and owners that have it."""
    values = (found.select("repository", "owner", F.explode(F.concat("base", "loose")).alias("span"))
              .select(F.sha2("span.value", 256).alias("hash"), "repository", "owner"))
    return (values.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("hash", "owner").agg(F.count("one").alias("repositories"))
            .groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")))


def scan(docs: DataFrame, repository: str, owner: str, most_owners: int = MOST_OWNERS,
         most_repositories: int = MOST_REPOSITORIES) -> DataFrame:
    """Every document's secrets: ``base`` and ``spans`` (base and owned), and how many values look live or copied."""
    found = candidates(docs, repository, owner)
    spans = (found.select("row", F.explode(F.concat("base", "loose")).alias("span"))
             .withColumn("hash", F.sha2("span.value", 256)))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    judged = spans.join(ownership(found), "hash").withColumn("live", live)
    added = (judged.groupBy("row").agg(
        F.collect_list(F.when(F.col("live") & (F.col("span.kind") == OWNED), F.col("span"))).alias("owned"),
        F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_copied")))
    return (found.join(added, "row", "left")
            .select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("owned", F.array().cast(_SPANS)))).alias("spans"),
                    F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document; its id stands for the repository and its source for the owner."""
    found = scan(documents(spark, tables_dir), "doc_id", "source")
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long) as n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), "n_live", "n_copied")


def _masked(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with a mark in place of every span; ``spans`` are in order and may overlap.

    Spans are taken some at a time, each time from the part of the text that they lie in.
    """
    cut = "array<struct<since: int, until: int>>"

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        gap = F.array(F.struct(at.alias("since"), span["start"].alias("until")))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, gap).otherwise(F.array().cast(cut))

    def part(gaps: Column) -> Column:
        since = gaps[0]["since"]
        return F.struct(F.substring(text, since + 1, F.element_at(gaps, -1)["until"] - since).alias("text"),
                        since.alias("since"), gaps.alias("gaps"))

    def marked(part: Column) -> Column:
        return F.array_join(F.transform(part["gaps"], lambda g: F.concat(
            F.substring(part["text"], g["since"] - part["since"] + 1, g["until"] - g["since"]), F.lit(mark))), "")

    parts = F.transform(_chunks(_scan(spans, F.lit(0), cut, step)), part)
    return F.concat(F.array_join(F.transform(parts, marked), ""),
                    F.substring(text, F.array_max(F.transform(spans, lambda x: x["end"])) + 1, F.length(text)))


def mask_secrets(spark: SparkSession, docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every live-looking secret and every base match replaced by ``mark``; no document is dropped."""
    rows = numbered(docs)
    repository = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("row "), "_row"))
    found = (scan(rows.select(F.col("_row").alias("doc_id"), repository.alias("repository"), "source", "text"), "repository", "source")
             .where(F.size("spans") > 0).select(F.col("doc_id").alias("_found"), F.col("spans").alias("_spans")))
    text = F.when(F.col("_spans").isNotNull(), _masked(F.col("text"), F.col("_spans"), mark)).otherwise(F.col("text"))
    return (rows.join(found, F.expr("_row = _found"), "left")
            .select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns]))
