"""The language of a text from all evidence at hand, joined by Bayes' rule.

* the text: probabilities of its three-byte sequences in each language, fitted on labelled texts;
* the language that the markup declares: how often texts of each language declare it;
* the address suffix (the last part of the host), likewise;
* the host: the languages of its other texts, smoothed towards those of its site (the last two parts
  of the host), which are smoothed towards all.

The tables behind the last three are grouped sums over the whole corpus, combined before any shuffle.
A text counts in none of its own tables' prior. Besides the known languages there is *other*, in
which every sequence is equally likely: texts in unknown languages or scripts go there.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelens.llm.storage import stored
from cvelens.session import ship_package_code

#: Sequences of a text that count at most: neighbours overlap, so longer texts are no surer than this.
FULL_EVIDENCE = 60.0
#: Rows that a table's parent counts as, where a host or site has few of its own.
PRIOR_ROWS = 10.0

_BUCKETS = 1 << 15
_HELD_LABELS = 64


def _symbols() -> np.ndarray:
    """Letters in lower case and bytes of other scripts as they are, everything else 0."""
    table = np.zeros(256, np.uint32)
    table[0x80:] = np.arange(0x80, 0x100)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


_SYMBOLS = _symbols()


def _sequences(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each position; 0 where there is no letter."""
    s = np.append(_SYMBOLS[data], [0, 0]).astype(np.uint32)
    code = (s[:-2] << 16) | (s[1:-1] << 8) | s[2:]
    bucket = 1 + ((code * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(_BUCKETS - 1)
    return np.where(code == 0, 0, bucket).astype(np.int32)


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each label's texts have each sequence: one table of counts a label, handed on when they are many."""
    def rows():
        for label, seen in counts.items():
            found = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(found), pa.string()), pa.array(found, pa.int64()),
                                              pa.array(seen[found])], names=["lang", "bucket", "n"])
        counts.clear()

    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for label, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            if label not in counts:
                if len(counts) == _HELD_LABELS:
                    yield from rows()
                counts[label] = np.zeros(_BUCKETS, np.int64)
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for low in range(0, len(data), 1 << 16):
                counts[label] += np.bincount(_sequences(data[low:low + (1 << 16)]), minlength=_BUCKETS)
            counts[label][0] = 0
    yield from rows()


def fit(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of every sequence in each, from documents (text, lang).

    Every label whose texts have letters is a language, however few they are: each sequence counts as
    seen a little more often than it was, so the fewer texts there are, the closer their language is to
    *other* in what they don't show. The last column belongs to *other*.
    """
    ship_package_code()
    texts = documents.filter("lang is not null and text is not null").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    counts = (texts.mapInArrow(_count_sequences, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    labels = counts["lang"].combine_chunks().dictionary_encode()
    names = sorted(labels.dictionary.to_pylist())
    column = np.array([names.index(name) for name in labels.dictionary.to_pylist()], int)[labels.indices.to_numpy()]
    seen = np.zeros((_BUCKETS, len(names)), np.float32)
    seen[counts["bucket"].to_numpy(), column] = counts["n"].to_numpy()
    table = np.full((_BUCKETS, len(names) + 1), -np.log(_BUCKETS - 1), np.float32)
    table[:, :-1] = np.log((seen + 0.05) / (seen.sum(0, dtype=np.float64) + 0.05 * _BUCKETS))
    table[0] = 0
    return names, table


def evidence(text: bytes, table: np.ndarray) -> np.ndarray:
    """The text's log likelihood in each language, scaled down to at most ``FULL_EVIDENCE`` sequences."""
    total, n, data = np.zeros(table.shape[1]), 0, np.frombuffer(text, np.uint8)
    for low in range(0, len(data), 1 << 16):
        bucket = _sequences(data[low:low + (1 << 16)])
        total += table[bucket].sum(0, dtype=np.float64)
        n += np.count_nonzero(bucket)
    return total * min(1.0, FULL_EVIDENCE / n) if n else total


def _likelihoods(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            rows = [evidence(t or b"", table) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(
                [r.tolist() for r in rows], pa.list_(pa.float64()))], names=[*names, "text_evidence"])
    return run


def _sums(weights: str, n: int) -> Column:
    """The grouped sum of an array column, place by place."""
    return F.array(*(F.sum(F.col(weights)[k]) for k in range(n)))


def _normal(logs: Column) -> Column:
    """Probabilities from log weights."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    total = F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
    return F.transform(powers, lambda x: x / total)


def _blend(own: Column, parent: Column, less: Column) -> Column:
    """Shares from own sums without one row's part, smoothed towards the parent's shares."""
    rest = F.zip_with(own, less, lambda a, b: F.greatest(a - b, F.lit(0.0)))
    n = F.aggregate(rest, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(rest, parent, lambda a, p: (a + p * PRIOR_ROWS) / (n + PRIOR_ROWS))


def identify(spark: SparkSession, texts: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The language of every text: key, text_hash, language, probability, text_language.

    ``texts`` has key (any type), text, declared (a language tag or null) and host (or null). language is
    null where *other* wins, text_language where it would by the text alone. One row per input row. A
    null or empty text has no evidence of its own and follows the rest; missing tags and hosts add none.
    """
    ship_package_code()
    names, table = model
    n = len(names) + 1
    host = F.lower(F.coalesce(F.col("host").cast("string"), F.lit("")))
    rows = texts.select("key", F.hash("text").alias("text_hash"), host.alias("host"),
                        F.regexp_extract(F.lower(F.coalesce("declared", F.lit(""))), "^[a-z]{2,3}", 0).alias("declared"),
                        F.substring_index(host, ".", -2).alias("site"), F.substring_index(host, ".", -1).alias("suffix"),
                        F.col("text").cast("string").alias("text"))
    kept = rows.drop("text").schema.simpleString()[len("struct<"):-1].replace(":", " ")
    rows = rows.mapInArrow(_likelihoods(spark.sparkContext.broadcast(table)), f"{kept}, text_evidence array<double>")
    rows = stored(spark, rows.withColumn("p", _normal(F.col("text_evidence"))), "text-evidence")
    overall = rows.agg(_sums("p", n).alias("s")).first().s
    overall = [(x or 0.0) + 1.0 for x in overall]
    share = F.array(*(F.lit(x / sum(overall)) for x in overall))
    fused = rows
    for column in ("declared", "suffix", "site", "host"):
        sums = rows.groupBy(column).agg(_sums("p", n).alias(f"{column}_sums"))
        fused = fused.join(sums, column)
    # How much likelier each language makes the tag or suffix than all languages together do.
    lift = lambda column: F.when(F.col(column) == "", F.array(*[F.lit(0.0)] * n)).otherwise(F.zip_with(
        _blend(F.col(f"{column}_sums"), share, F.col("p")), share, lambda a, b: F.log(a / b)))
    prior = _blend(F.col("host_sums"), _blend(F.col("site_sums"), share, F.col("p")), F.col("p"))
    prior = F.when(F.col("host") == "", share).otherwise(prior)
    logs = F.transform(F.arrays_zip(F.col("text_evidence").alias("a"), prior.alias("b"), lift("declared").alias("c"),
                                    lift("suffix").alias("d")), lambda x: x["a"] + F.log(x["b"]) + x["c"] + x["d"])
    best = lambda p: F.get(F.array(*map(F.lit, names), F.lit(None).cast("string")),
                           (F.array_position(p, F.array_max(p)) - 1).cast("int"))
    return (fused.withColumn("logs", logs).withColumn("fused", _normal(F.col("logs")))
            .select("key", "text_hash", best(F.col("fused")).alias("language"),
                    F.array_max("fused").alias("probability"), F.when(
                F.array_max("text_evidence") > F.array_min("text_evidence"), best(F.col("p"))).alias("text_language")))


class _Letters:
    """Which characters are letters, and their lower-case forms, looked up once for each character met."""

    def __init__(self):
        self.folded = np.full(0x110000, -1, np.int32)  # 0: no letter

    def fold(self, text: str) -> np.ndarray:
        """The lower-case letters of a text, as code points."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        folded = self.folded[points]
        for point in np.unique(points[folded < 0]).tolist():
            letter = unicodedata.category(chr(point))[0] == "L"
            self.folded[point] = ord(chr(point).lower()[0]) if letter else 0
        folded = self.folded[points]
        return folded[folded > 0]


def _alphabet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters, seen = _Letters(), np.zeros(0x110000, bool)
    for batch in batches:
        for text in batch.column(0):
            seen[letters.fold(text.as_py())] = True
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen), pa.int32())], names=["letter"])


def _judge(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, names, table = shared.value
        letters, familiar = _Letters(), np.zeros(0x110000, bool)
        familiar[alphabet] = True
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                own = letters.fold(text)
                known = len(own) > 0 and 2 * np.count_nonzero(familiar[own]) >= len(own)
                found.append(names[int(evidence(text.encode(), table)[:-1].argmax())] if known else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], names=["doc_id", "language"])
    return run


def known_languages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The language of every document from its text alone: doc_id, in_known_language, language.

    The known languages are the labels (``lang``) of the documents themselves. A text is in none of them, and its language
    null, if it has no letters, or if fewer than half of them occur in labelled texts, in either case. Null texts have
    no letters. One row per input row; equal texts get equal languages.
    """
    ship_package_code()
    names, table = fit(documents)
    labelled = documents.filter("lang is not null and text is not null").select(F.col("text").cast("string").alias("text"))
    # As many rows as there are different letters, at most.
    alphabet = labelled.mapInArrow(_alphabet, "letter int").distinct().toArrow()["letter"].to_numpy()
    shared = spark.sparkContext.broadcast((alphabet, names, table))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(_judge(shared), "doc_id long, language string")
    return found.select("doc_id", F.col("language").isNotNull().alias("in_known_language"), "language")


def page_texts(pages: DataFrame, host: Column) -> DataFrame:
    """Web pages (page_id, url, html) as input for ``identify``: visible text, declared language and host."""
    html = F.col("html")
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;", " ")
    declared = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)
    return pages.select(F.col("page_id").alias("key"), text.alias("text"), declared.alias("declared"), host.alias("host"))
