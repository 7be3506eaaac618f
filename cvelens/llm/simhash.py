"""Near-duplicate documents by SimHash fingerprints and tables of distances to reference fingerprints.

If two fingerprints differ in at most r bits, their distances to any third one differ by at most r.
Each distinct fingerprint therefore gets a row of distances to a few fixed references (pivots), and a
pair is discarded as soon as one of its coordinates differs by more than r; survivors are verified on
the fingerprints themselves.

Pairs are only formed among fingerprints that agree on a part of their bits: the 64 bit positions
fall into r + 1 classes, and r differing bits leave one class untouched. Parts shared by more than
``GROUP_ROWS`` fingerprints are divided again by another set of classes, so a dense cloud of near
copies doesn't become one big group. Exact copies are one fingerprint and form no pairs at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelens.llm.components import connected_components
from cvelens.llm.storage import stored
from cvelens.session import ship_package_code

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = 8
#: Fingerprints that agree on a part of their bits and are still compared directly.
GROUP_ROWS = 1000

_SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if more than half of its shingles' XXH64 hashes have it set.

    A-Z count as a-z, words stand between ASCII white space, and shingles are joined by single spaces.
    A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _SLICE):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + _SLICE], ends[at:at + _SLICE], strict=True)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text or b"", shingle_words)
                                  for text in batch.column(1).cast(pa.binary()).to_pylist()), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "text_hash", "fingerprint"])
    return run


def _bit_classes(round_: int, classes: int) -> list[int]:
    """The bit positions dealt into classes, differently in each round, as signed 64-bit masks."""
    order = np.random.default_rng(round_).permutation(64)
    masks = [sum(1 << int(i) for i in order[k::classes]) for k in range(classes)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS,
                group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in at most ``max_bits`` bits."""
    references = np.random.default_rng(64).integers(-(1 << 63), 1 << 63, PIVOTS, dtype=np.int64).tolist()
    table = prints.select("fingerprint", F.array(
        *(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("byte") for p in references)).alias("distances"))
    rows, pairs = table.withColumn("mask", F.lit(0).cast("long")), None
    for round_ in range(6):
        masks = F.explode(F.array(*map(F.lit, _bit_classes(round_, max_bits + 1)))).alias("more")
        rows = (rows.select("fingerprint", "distances", "mask", masks)
                .select("fingerprint", "distances", F.col("mask").bitwiseOR(F.col("more")).alias("mask"))
                .withColumn("part", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        sizes = rows.groupBy("mask", "part").count().filter("count > 1")
        crowded = stored(spark, sizes.filter(F.col("count") > group_rows).select("mask", "part"), "crowded-parts")
        more = round_ < 5 and not crowded.isEmpty()
        small = rows.join(crowded, ["mask", "part"], "left_anti") if more else rows
        a, b = small.alias("a"), small.alias("b")
        near = [F.abs(F.col("a.distances")[k] - F.col("b.distances")[k]) <= max_bits for k in range(PIVOTS)]
        bits = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
        condition = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.part") == F.col("b.part")) & (
            F.col("a.fingerprint") < F.col("b.fingerprint"))
        for test in (*near, bits):
            condition &= test
        found = a.join(b, condition).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
        pairs = found if pairs is None else pairs.union(found)
        if not more:
            return pairs
        rows = rows.join(crowded, ["mask", "part"]).select("fingerprint", "distances", "mask")
    return pairs


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document: doc_id, text_hash, fingerprint (long), component_id, component_hash.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; component_id is the
    smallest doc_id that links reach, the document's own included. One row per input row. Null and
    empty texts have fingerprint 0 and are linked like any other. Rows without a doc_id are grouped
    but name no group: component_id is null if no member has a doc_id. text_hash is Spark's ``hash`` of the
    text, component_hash that of the row that gives component_id; both together name one group only, even
    if ids repeat.
    """
    ship_package_code()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash("text").alias("text_hash"))
    prints = stored(spark, texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, text_hash int, fingerprint long"),
                    "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("first")
    distinct = stored(spark, prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    groups = connected_components(spark, close_pairs(spark, distinct, max_bits))
    grouped = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first").alias("name")).select(
        "component", F.col("name.doc_id").alias("component_id"), F.col("name.text_hash").alias("component_hash"))
    named = grouped.join(names, "component").select("fingerprint", "component_id", "component_hash")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "component_hash")


def keep_first(spark: SparkSession, documents: DataFrame, groups: DataFrame) -> DataFrame:
    """``documents`` without all but the smallest doc_id of each near-duplicate group; columns stay.

    ``groups`` comes from ``near_duplicates``. Rows are told apart by doc_id and text, so different texts
    may share a doc_id. Rows without a doc_id come last in their group. Of equal rows that lead it, one stays.
    """
    groups = stored(spark, groups, "near-duplicates")
    leads = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("component_hash"))
    key = F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")
    rows = documents.select(F.struct("*").alias("document"))  # the documents' own columns can't clash with any other
    same = (F.col("document.doc_id").cast("long").eqNullSafe(F.col("_id"))
            & (F.hash("document.text") == F.col("_hash")))
    kept = rows.join(groups.filter(~leads).select(*key).distinct(), same, "left_anti")
    repeated = groups.filter(leads).groupBy(*key).count().filter("count > 1")
    if repeated.isEmpty():
        return kept.select("document.*")
    return kept.join(repeated, same, "left_anti").select("document.*").unionByName(
        rows.join(repeated, same, "left_semi").select("document.*").dropDuplicates(["doc_id", "text"]))
