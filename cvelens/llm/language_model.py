"""Language-model scores of texts by stupid backoff over the corpus's own n-gram counts.

The score of a word is its share among the words that followed the same context; if no other text
has that n-gram, it is 0.4 times the score with one context word less. A text's own n-grams are taken
out of the counts, so nothing is likely merely because it is in the corpus.

The counts are a table partitioned by n-gram hash. Documents are dealt into segments; each segment
explodes its n-grams once, and rows travel as blocks: one per segment and partition, holding the
segment's distinct n-grams there and their counts. So a very common n-gram is one entry per segment,
not one per occurrence. The partition adds the counts up and sends each segment its totals in the
order it asked, where they are joined to the n-grams by position and summed per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelens.llm.words import SPACED, find_words, sequence_hashes, text_bytes
from cvelens.session import ship_package_code

ORDER = 3
BACKOFF = 0.4
SEGMENT_BYTES = 8 << 20
#: n-grams that one partition of the count table holds, about.
PARTITION_GRAMS = 1 << 21

_SEED = 5
_EMPTY = np.uint64(1)


def _grams(words: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams that end at each word, for n from 1 to ``order``."""
    at = np.arange(len(words))
    return [sequence_hashes(words, at[:len(words) - n + 1], at[n - 1:] + 1, _SEED) for n in range(1, order + 1)]


def _segment_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(table["text"].combine_chunks())
    _, _, counts, (hashes,) = find_words(data, offsets, SPACED, (0,))
    return counts, hashes


def _all_grams(counts: np.ndarray, hashes: np.ndarray, order: int) -> list[np.ndarray]:
    """Per n, the n-grams of all texts of a segment; none crosses from one text into the next."""
    ends = np.cumsum(counts)
    room = np.arange(len(hashes)) - np.repeat(ends - counts, counts)  # words before it in its text
    return [g[room[n:] >= n] for n, g in enumerate(_grams(hashes, order)) if len(hashes) > n]


def _ask(order: int, partitions: int):
    def run(table: pa.Table) -> pa.Table:
        counts, hashes = _segment_words(table)
        grams, seen = np.unique(np.concatenate([np.full(1, _EMPTY), *_all_grams(counts, hashes, order)]),
                                return_counts=True)
        seen[grams == _EMPTY] = len(hashes)  # every word follows the empty context
        part = (grams >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)
        cuts = np.flatnonzero(np.diff(part, prepend=-1).astype(bool))
        ends = np.append(cuts[1:], len(grams)).tolist()
        return pa.table({"partition": part[cuts].astype(np.int64),
                         "segment": np.full(len(cuts), table["segment"][0].as_py()),
                         "grams": pa.array([grams[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                         "counts": pa.array([seen[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, ends)], pa.binary())})
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Total counts of one partition's n-grams, for each segment in the order in which it asked."""
    blocks = table["grams"].to_pylist()
    grams = np.frombuffer(b"".join(blocks), np.uint64)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32)
    order = np.argsort(grams, kind="stable")
    first = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]).astype(bool))
    totals = np.empty(len(grams), np.int64)
    totals[order] = np.repeat(np.add.reduceat(counts[order].astype(np.int64), first), np.diff(first, append=len(grams)))
    ends = np.cumsum([len(b) // 8 for b in blocks])
    return pa.table({"segment": table["segment"], "partition": table["partition"],
                     "totals": pa.array([t.tobytes() for t in np.split(totals, ends[:-1])], pa.binary())})


def score_words(words: np.ndarray, grams: np.ndarray, totals: np.ndarray, order: int) -> np.ndarray:
    """log10 of every word's backoff score; ``grams`` (sorted) and ``totals`` are the corpus's counts."""
    everything = totals[np.searchsorted(grams, _EMPTY)] - len(words)
    context, result = np.full(len(words), max(everything, 1), np.float64), None
    for n, keys in enumerate(_grams(words, min(order, len(words)))):
        distinct, inverse, own = np.unique(keys, return_inverse=True, return_counts=True)
        count = (totals[np.searchsorted(grams, distinct)] - own)[inverse].astype(float)
        if n == 0:  # a word that no other text has counts as seen once
            result = np.log10(np.maximum(count, 1) / context)
        else:
            seen = count > 0
            backed = np.log10(BACKOFF) + result[n:]
            result[n:] = np.where(seen, np.log10(np.maximum(count, 1) / np.maximum(context[:-1], 1)), backed)
        context = count
    return result


def _answer(order: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        counts, hashes = _segment_words(table)
        grams = np.unique(np.concatenate([np.full(1, _EMPTY), *_all_grams(counts, hashes, order)]))
        blocks = answers.sort_by("partition")["totals"].to_pylist()
        totals = np.frombuffer(b"".join(blocks), np.int64)
        ends = np.cumsum(counts).tolist()
        sums = [float(score_words(hashes[b - n:b], grams, totals, order).sum()) if n else None
                for b, n in zip(ends, counts.tolist(), strict=True)]
        return pa.table({"doc_id": table["doc_id"], "n_words": counts.astype(np.int64),
                         "log_score": pa.array(sums, pa.float64())})
    return run


def score_texts(spark: SparkSession, documents: DataFrame, order: int = ORDER) -> DataFrame:
    """doc_id, n_words, log_score and mean_log_score of every text.

    log_score is the sum of the words' log10 scores, null for a text without words (null or empty);
    the mean is per word and comparable between texts. One row per input row; a repeated text makes
    its copies likely, since only the row's own words are taken out of the counts.
    """
    ship_package_code()
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    segments, partitions = 1 + size // SEGMENT_BYTES, 1 + size * order // 6 // PARTITION_GRAMS
    place = F.pmod(F.xxhash64("doc_id", F.hash("text")), F.lit(segments)).alias("segment")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", place)
    texts = texts.repartition(int(segments), "segment")
    asked = texts.groupBy("segment").applyInArrow(
        _ask(order, int(partitions)), "partition long, segment long, grams binary, counts binary")
    answers = asked.groupBy("partition").applyInArrow(_add_up, "segment long, partition long, totals binary")
    scores = texts.groupBy("segment").cogroup(answers.groupBy("segment")).applyInArrow(
        _answer(order), "doc_id long, n_words long, log_score double")
    return scores.withColumn("mean_log_score", F.col("log_score") / F.col("n_words"))
