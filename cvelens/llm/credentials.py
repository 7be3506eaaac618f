"""Credentials in texts, and how widely each of them is copied.

A value that stands in many repositories of several owners is an example from some manual; any other one
looks live, also if somebody else quotes or mirrors it, or if one owner copies it everywhere.
Every task finds candidates with patterns; their hashes are then counted over the whole corpus by
distinct repository and owner, and each finding learns its value's counts. Besides the patterns that
always count as findings there is a weak one, long values mixing letters of both cases and digits:
these are reported only if they look live.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelens.llm.storage import stored
from cvelens.session import ship_package_code

#: Distinct repositories and owners from which on, both together, a value is an example.
EXAMPLE_REPOSITORIES = 10
EXAMPLE_OWNERS = 3

# A keyword, a sign and a value; a key id; a hexadecimal value; a value mixing cases and digits.
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_KEYWORD = re.compile(r"passw|secret|token|api_?key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
                    r"[A-Za-z0-9+/_-]{24,}")

_FOUND = "kind string, start int, end int, secret_start int, value long"
_KINDS = ("assign", "access", "hex", "mixed")


def _apart(weak: list[tuple], found: list[tuple]) -> list[tuple]:
    """The weak candidates that no other finding overlaps."""
    others = sorted((start, end) for _, start, end, _ in found)
    starts, reach = [start for start, _ in others], [0, *accumulate((end for _, end in others), max)]
    return [x for x in weak if reach[bisect_left(starts, x[2])] <= x[1]]


def scan(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret part) of every candidate, by start, then kind.

    Per kind, matches are leftmost and don't overlap; kinds may overlap each other, but a weak
    ``mixed`` candidate is dropped where another kind has found something.
    """
    found = []
    if _KEYWORD.search(text.lower()):
        found += [("assign", m.start(), m.end(), m.start(1)) for m in _ASSIGN.finditer(text)
                  if m.end(1) - m.start(1) >= 6]
    found += [("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    mixed = [("mixed", m.start(), m.end(), m.start()) for m in _MIXED.finditer(text)]
    found += _apart(mixed, found)
    return sorted(found, key=lambda x: (x[1], _KINDS.index(x[0])))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("secret_start", pa.int32()), ("value", pa.int64())]))
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            rows.append([{"kind": k, "start": a, "end": b, "secret_start": s,
                          "value": xxhash.xxh64_intdigest(text[s:b]) - (1 << 63)} for k, a, b, s in scan(text or "")])
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(rows, kind)],
                                         names=[*names, "found"])


def find_credentials(spark: SparkSession, documents: DataFrame, repository: str = "doc_id", owner: str = "source",
                     example_repositories: int = EXAMPLE_REPOSITORIES, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Every document's credentials with the reach of their values.

    Returns one row per input row: doc_id, text_hash (Spark's ``hash`` of the text) and spans, an array
    of (kind, start, end, secret_start, owners, repositories, live) by start, then kind. Positions are
    code points, ends exclusive. ``repository`` and ``owner`` name columns; unknown ones (null) count as
    one. A value is live unless at least ``example_repositories`` repositories and ``example_owners`` owners
    have it; weak ``mixed`` values that are not live are left out. A null text has no spans.
    """
    ship_package_code()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"),
                             F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                             F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), "text")
    rows = texts.mapInArrow(_candidates, "doc_id long, text_hash int, repository string, owner string, "
                                         f"found array<struct<{_FOUND.replace(' ', ':').replace(',:', ',')}>>")
    rows = stored(spark, rows.withColumn("row", F.monotonically_increasing_id()), "credential-candidates")
    single = rows.select("row", "repository", "owner", F.explode("found").alias("f")).select(
        "row", "repository", "owner", "f.*")
    reach = (single.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
             .groupBy("value", "owner").agg(F.count("*").alias("n"))
             .groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")))
    order = F.when(F.col("kind") == "assign", 0).when(F.col("kind") == "access", 1).when(F.col("kind") == "hex", 2)
    example = (F.col("repositories") >= example_repositories) & (F.col("owners") >= example_owners)
    known = (single.join(reach, "value").withColumn("live", ~example)
             .filter("live or kind != 'mixed'").groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "start", order.otherwise(3).alias("rank"), "kind", "end", "secret_start", "owners", "repositories",
                 "live"))).alias("spans")))
    spans = F.transform("spans", lambda s: F.struct(*(s[k].alias(k) for k in (
        "kind", "start", "end", "secret_start", "owners", "repositories", "live"))))
    joined = rows.select("row", "doc_id", "text_hash").join(known, "row", "left")
    return joined.select("doc_id", "text_hash", F.coalesce(spans, F.array().cast(
        "array<struct<kind:string,start:int,end:int,secret_start:int,owners:bigint,repositories:bigint,live:boolean>>"
    )).alias("spans"))


def mask_live(spark: SparkSession, documents: DataFrame, found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with the secret part of every live finding replaced by ``mask``; all rows and columns stay.

    ``found`` comes from ``find_credentials`` over the same documents. n_chars, if there is such a
    column, is counted again for the texts that changed.
    """
    ship_package_code()
    live = (found.select("doc_id", "text_hash", F.filter("spans", lambda s: s["live"]).alias("spans"))
            .filter("size(spans) > 0").groupBy("doc_id", "text_hash").agg(F.first("spans").alias("spans"))
            .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.transform(
                "spans", lambda s: F.struct(s["secret_start"].alias("a"), s["end"].alias("b"))).alias("_spans")))
    same = (F.col("document.doc_id").cast("long").eqNullSafe(F.col("_id"))
            & (F.hash("document.text") == F.col("_hash")))

    @F.pandas_udf("string")
    def masked(texts, spans):
        out = []
        for text, cuts in zip(texts, spans, strict=True):
            if text is not None and cuts is not None:
                parts, at = [], 0
                for a, b in sorted((c["a"], c["b"]) for c in cuts):
                    if b > at:
                        parts += [text[at:a], mask] if a >= at else []
                        at = b
                text = "".join(parts) + text[at:]
            out.append(text)
        return type(texts)(out, dtype=object)

    # The documents' own columns can't clash with any other inside the struct.
    rows = documents.select(F.struct("*").alias("document")).join(live.hint("shuffle_hash"), same, "left")
    rows = rows.withColumn("_text", F.when(F.col("_spans").isNotNull(), masked("document.text", "_spans")))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text")}
    column = lambda name: F.when(F.col("_spans").isNotNull(), changed[name].cast(documents.schema[name].dataType)).otherwise(
        F.col("document")[name]).alias(name) if name in changed else F.col("document")[name].alias(name)
    return rows.select(*map(column, documents.columns))
