"""Removal of long passages that an earlier document already has.

A passage counts from ``window`` words on. Comparing all windows of a corpus would move as many rows
as it has words; recompression (see ``recompression``) gives equal stretches equal symbols, so each
window is represented by one symbol inside it that the window alone determines. Consecutive windows
with the same symbol form a *span*, about one for every 17 words.

1. Spans whose symbol stands in one document only hold nothing repeated and go.
2. Spans that are equal as a whole belong to the smallest doc_id; in the others all windows go.
3. What is left are first copies next to a different text under the same symbol, mostly the borders
   of repeats. Only there windows are compared one by one.

Equality is judged on 128-bit hashes of whole word sequences. Every step aggregates before it
shuffles, and a passage with very many copies shrinks to one row per task and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelens.llm.recompression import parse
from cvelens.llm.storage import stored
from cvelens.llm.words import SPACED, find_words, row_groups, sequence_hashes, text_bytes
from cvelens.session import ship_package_code

WINDOW = 50
#: Longest symbol, in words, that still merges in each round: the last symbols know about 20 words.
ROUND_LIMITS = (1, 2, 3, 4)

_SPANS = "symbol long, doc_id long, text_hash int, first int, windows int, h1 long, h2 long"
_WINDOWS = "h1 long, h2 long, doc_id long, text_hash int, first int"
_NONE = np.iinfo(np.int64).max


def _lowest_cover(low: np.ndarray, high: np.ndarray, n: int, window: int) -> np.ndarray:
    """For each window start, the smallest index j with high[j] >= start >= low[j]; ``_NONE`` without one."""
    levels = [np.full(n, _NONE) for _ in range(max(1, window.bit_length()))]
    power = np.frexp((high - low + 1).astype(np.float64))[1] - 1
    for k, best in enumerate(levels):
        mine = np.flatnonzero(power == k)[::-1]  # of equal places the last, smallest index stays
        best[low[mine]] = mine
        other = np.full(n, _NONE)
        other[high[mine] - (1 << k) + 1] = mine
        np.minimum(best, other, out=best)
    for k in range(len(levels) - 1, 0, -1):
        half = 1 << (k - 1)
        np.minimum(levels[k - 1], levels[k], out=levels[k - 1])
        np.minimum(levels[k - 1][half:], levels[k][:-half], out=levels[k - 1][half:])
    return levels[0]


def _spans_of(counts: np.ndarray, h1: np.ndarray, h2: np.ndarray, window: int, limits: tuple[int, ...]):
    """Spans of the texts in one segment: row, first word, number of windows, symbol, two hashes."""
    ends = np.cumsum(counts)
    edge_at = ends + np.arange(1, len(ends) + 1)  # one position without a word before and after every text
    words = np.insert(h1, np.append(0, ends), 0)
    second = np.insert(h2, np.append(0, ends), 0)
    n = len(words)
    edges = np.zeros(n, dtype=bool)
    edges[0] = edges[edge_at] = True
    symbols = None
    for symbols in parse(words, edges, limits):
        pass
    low, high = symbols.low, symbols.high
    fits = (high - low <= window) & ~edges[symbols.start]
    low, high, name = low[fits], high[fits], symbols.name[fits]
    order = np.argsort(name, kind="stable")
    low, high = low[order], high[order]
    best = _lowest_cover(np.maximum(high - window, 0), low, n, window)
    row_of = np.append(0, np.repeat(np.arange(len(counts)), counts + 1))
    starts = np.flatnonzero(~edges & (np.arange(n) + window <= edge_at[row_of]))
    if not len(starts):
        return None
    chosen = best[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (chosen[1:] == _NONE) | (np.diff(starts) > 1)
    at = np.flatnonzero(new)
    windows = np.diff(at, append=len(starts))
    first, chosen = starts[at], chosen[at]
    end = first + windows - 1 + window
    span1, span2 = sequence_hashes(words, first, end, 1), sequence_hashes(second, first, end, 2)
    found = chosen != _NONE  # a window inside one long run has no symbol of its own and stands for itself
    symbol = span1.copy()
    symbol[found] = sequence_hashes(words, low[chosen[found]], high[chosen[found]], 1)
    row = row_of[first]
    return row, first - (edge_at - counts)[row], windows, symbol, span1, span2


def _find_spans(window: int, limits: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(2)
            data, offsets = text_bytes(texts)
            for a, b in row_groups(offsets):
                part = data[offsets[a]:offsets[b]]
                _, _, counts, (h1, h2) = find_words(part, offsets[a:b + 1] - offsets[a], SPACED, (0, 1))
                if (found := _spans_of(counts, h1, h2, window, limits)) is None:
                    continue
                row, first, windows, symbol, span1, span2 = found
                take = pa.array(row + a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(symbol.view(np.int64)), ids.take(take), batch.column(1).take(take),
                     pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(span1.view(np.int64)), pa.array(span2.view(np.int64))],
                    names=["symbol", "doc_id", "text_hash", "first", "windows", "h1", "h2"])
    return run


def _ranges(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, firsts and sizes of a column of arrays of (first, size)."""
    flat = column.flatten()
    counts = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    first, size = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    return np.repeat(np.arange(len(column)), counts), first, size


def _expand_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            rows, firsts, sizes = _ranges(batch.column(3))
            for a, b in row_groups(offsets):
                mine = (rows >= a) & (rows < b)
                row, size = rows[mine], sizes[mine]
                _, _, counts, (h1, h2) = find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a],
                                                    SPACED, (0, 1))
                base = np.cumsum(counts) - counts
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                row, first = np.repeat(row, size), np.repeat(firsts[mine], size) + step
                at = base[row - a] + first
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sequence_hashes(h1, at, at + window, 1).view(np.int64)),
                     pa.array(sequence_hashes(h2, at, at + window, 2).view(np.int64)),
                     batch.column(0).take(take), batch.column(1).take(take), pa.array(first.astype(np.int32))],
                    names=["h1", "h2", "doc_id", "text_hash", "first"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their ranges, the rest joined by single spaces."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        ranges = batch.column("ranges").to_pylist()
        kept, n_words, n_removed = [], [], []
        for text, cuts in zip(texts, ranges, strict=True):
            words = (text or b"").split()
            total, done, parts = len(words), 0, []
            for first, size in sorted((c["first"], c["size"]) for c in cuts or ()):
                parts += words[done:first]
                done = max(done, first + size)
            if done:
                words = parts + words[done:]
            kept.append(b" ".join(words))
            n_words.append(total)
            n_removed.append(total - len(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def repeated_ranges(spark: SparkSession, documents: DataFrame, window: int = WINDOW,
                    limits: tuple[int, ...] = ROUND_LIMITS) -> DataFrame:
    """Word ranges (first, size) that a document with a smaller doc_id has too.

    One row per range with doc_id and text_hash (Spark's ``hash`` of the text, which tells rows that
    share a doc_id apart). Ranges are whole windows or unions of them and may overlap.
    """
    ship_package_code()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"), "text")
    known = texts.filter("doc_id is not null and text is not null")
    spans = stored(spark, known.mapInArrow(_find_spans(window, limits), _SPANS), "spans")
    # Grouped minima are stored before the join: read back, they let it split the rows of a very common symbol.
    shared = stored(spark, spans.groupBy("symbol")
                    .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                         F.min("h1").alias("c"), F.max("h1").alias("d"))
                    .filter("a < b").select("symbol", (F.col("c") != F.col("d")).alias("mixed")), "shared-symbols")
    candidates = stored(spark, spans.join(shared, "symbol"), "shared-spans")
    owners = stored(spark, candidates.groupBy("h1", "h2", "windows")
                    .agg(F.min("doc_id").alias("owner_id"), F.max("mixed").alias("compare")), "span-owners")
    owned = candidates.join(owners, ["h1", "h2", "windows"])
    copies = (owned.filter("doc_id > owner_id")
              .select("doc_id", "text_hash", "first", (F.col("windows") + F.lit(window - 1)).alias("size")))
    # First copies under a symbol that also leads other texts: compare their windows singly.
    borders = (owned.filter("compare and doc_id = owner_id").groupBy("doc_id", "text_hash")
               .agg(F.collect_list(F.struct("first", "windows")).alias("spans")))
    windows = stored(spark, known.join(borders.hint("shuffle_hash"), ["doc_id", "text_hash"])
                     .select("doc_id", "text_hash", "text", "spans")
                     .mapInArrow(_expand_windows(window), _WINDOWS), "windows")
    earliest = stored(spark, windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner_id"), F.max("doc_id").alias("b"))
                      .filter("owner_id < b").drop("b"), "window-owners")
    again = (windows.join(earliest, ["h1", "h2"]).filter("doc_id > owner_id")
             .select("doc_id", "text_hash", "first", F.lit(window).alias("size")))
    return copies.unionByName(again)


def remove_repeats(spark: SparkSession, documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words that windows of smaller doc_ids cover.

    Words are what stands between ASCII white space. Returns doc_id, n_words, n_removed and kept_text
    (the words left, joined by one space), one row per input row. A null text has no words; rows
    without a doc_id are neither cut nor compared; rows that share a doc_id don't cut each other.
    """
    ranges = (repeated_ranges(spark, documents, window).groupBy("doc_id", "text_hash")
              .agg(F.collect_list(F.struct("first", "size")).alias("ranges")))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"), "text")
    return (texts.join(ranges.hint("shuffle_hash"), ["doc_id", "text_hash"], "left").select("doc_id", "text", "ranges")
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string"))
