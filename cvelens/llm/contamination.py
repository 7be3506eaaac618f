"""Benchmark passages inside documents, found with the Wu-Manber multi-pattern search over words.

Patterns are all windows of ``window`` consecutive words of the benchmark texts; a shorter text is one
pattern. For each pattern length there is a *shift table*: for the last two words under the search
position it holds how far the search may move on before any pattern could end there. Most pairs of
words stand in no pattern, so the search looks at every ninth position. Where the shift is 0, the
bucket of the window's hash gives the patterns that may end there, and comparing the words decides.
Many stretches of the documents are searched side by side, one array step for all of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelens.llm.storage import stored
from cvelens.llm.words import ALPHANUMERIC, find_words, mix, row_groups, sequence_hashes, text_bytes
from cvelens.session import ship_package_code

WINDOW = 10
#: Benchmark text that one pass searches for; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_STRETCH = 256


class Patterns(NamedTuple):
    """Patterns of one length: a shift table, and per window (sorted by hash) its hash, its bytes and its item.

    Bytes are a range of the passages' words joined by single spaces; items are numbers of benchmark rows.
    """

    size: int
    shifts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray

    def items_with(self, words: bytes, bucket: int, passages: bytes) -> set[int]:
        """The items with exactly these words, among the windows of a bucket; none if only the hash is the same."""
        last = int(np.searchsorted(self.hashes, self.hashes[bucket], "right"))
        rows = (column[bucket:last].tolist() for column in (self.starts, self.ends, self.items))
        return {item for start, end, item in zip(*rows, strict=True) if passages[start:end] == words}


def _blocks(hashes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A hash of the last two words (of one, for one-word patterns) at each position."""
    last = hashes[ends]
    return mix(last + hashes[ends - 1] * np.uint64(3)) if size > 1 else last


def build_patterns(texts: list[str], window: int = WINDOW) -> tuple[list[Patterns], bytes]:
    """Search tables for benchmark texts, one per pattern length, and the passages that they point into."""
    texts = [b" ".join(_WORD.findall(text.encode().lower())) for text in texts]
    passages = b" ".join(texts)
    data = np.frombuffer(passages, np.uint8)
    offsets = np.minimum(np.cumsum([0] + [len(t) + 1 for t in texts]), len(data))
    begin, end, counts, (hashes,) = find_words(data, offsets, ALPHANUMERIC, (0,))
    sizes, base, tables = np.minimum(counts, window), np.cumsum(counts) - counts, []
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        n = counts[rows] - size + 1
        starts = np.arange(n.sum()) + np.repeat(base[rows] - (np.cumsum(n) - n), n)
        keys = sequence_hashes(hashes, starts, starts + size, 0)
        block = min(2, size)
        table = np.full(1 << max(16, (16 * len(starts)).bit_length()), size - block + 1, np.uint8 if size < 255 else np.int64)
        room = np.uint64(65 - len(table).bit_length())
        for back in range(size - block, -1, -1):  # the nearest possible end counts
            table[_blocks(hashes, starts + size - 1 - back, size) >> room] = back
        order = np.argsort(keys)
        first = starts[order]
        tables.append(Patterns(size, table, keys[order], begin[first].astype(np.int32), end[first + size - 1].astype(np.int32),
                               np.repeat(rows, n)[order].astype(np.int32)))
    return tables, passages


def _search(hashes: np.ndarray, counts: np.ndarray, p: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First words and pattern numbers of the windows whose hash is a pattern's."""
    ends = np.cumsum(counts)
    windows = np.maximum(counts - p.size + 1, 0)
    lanes = -(-windows // _STRETCH)  # each text is cut into stretches of windows
    step = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = np.repeat(ends - counts + p.size - 1, lanes) + step * _STRETCH
    stop = np.minimum(at + _STRETCH, np.repeat(ends, lanes))
    room, hits = np.uint64(65 - len(p.shifts).bit_length()), []
    while len(at):
        shift = p.shifts[_blocks(hashes, at, p.size) >> room].astype(np.int64)
        hits.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        more = at < stop
        at, stop = at[more], stop[more]
    first = np.concatenate(hits) - p.size + 1 if hits else np.zeros(0, np.int64)
    keys = sequence_hashes(hashes, first, first + p.size, 0)
    bucket = np.minimum(np.searchsorted(p.hashes, keys), len(p.hashes) - 1)
    same = p.hashes[bucket] == keys
    return first[same], bucket[same]


def _scan(patterns):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, passages, names = patterns.value
        tables = [Patterns(*p) for p in tables]
        for batch in batches:
            data, offsets = text_bytes(batch.column("document").field("text"))
            n_words = np.zeros(len(batch), np.int64)
            cover: dict[int, list] = {}
            items: dict[int, set] = {}
            for a, b in row_groups(offsets):
                part = data[offsets[a]:offsets[b]]
                begin, end, counts, (hashes,) = find_words(part, offsets[a:b + 1] - offsets[a], ALPHANUMERIC, (0,))
                n_words[a:b] = counts
                base = np.cumsum(counts) - counts
                for p in tables:
                    known: dict[bytes, set] = {}  # a passage that a text repeats is looked up once
                    first, bucket = _search(hashes, counts, p)
                    rows = np.searchsorted(base, first, "right") - 1
                    for at, k, row in zip(first.tolist(), bucket.tolist(), rows.tolist(), strict=True):
                        words = b" ".join(_WORD.findall(part[begin[at]:end[at + p.size - 1]].tobytes().lower()))
                        if words not in known:
                            known[words] = {names[i] for i in p.items_with(words, k, passages)}
                        if known[words]:
                            cover.setdefault(a + row, []).append((at - int(base[row]), p.size))
                            items.setdefault(a + row, set()).update(known[words])
            old = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True)
            hits, named = [], []
            for row, (spans, ids) in enumerate(old):
                spans = [(s["first"], s["size"]) for s in spans] + cover.get(row, [])
                hits.append(_union(spans))
                named.append(sorted({*ids, *items.get(row, ())} - {None}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(n_words),
                 pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("size", pa.int32())]))),
                 pa.array(named, pa.list_(pa.int64()))], names=["document", "n_words", "hits", "items"])
    return run


def _union(spans: list[tuple[int, int]]) -> list[dict]:
    """Word ranges merged where they touch or overlap, in order."""
    out: list[dict] = []
    for first, size in sorted(spans):
        if out and first <= out[-1]["first"] + out[-1]["size"]:
            out[-1]["size"] = max(out[-1]["size"], first + size - out[-1]["first"])
        else:
            out.append({"first": first, "size": size})
    return out


def find_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Where benchmark texts occur in each document.

    ``documents`` needs a text column, ``benchmark`` item_id and text. Returns one row per input row:
    document (a struct of all its columns, whatever their names), n_words, hits (merged ranges of word
    positions: first, size) and items (ids of the benchmark texts found, without null ids). Null and
    empty texts have no words and neither hit nor are hit; repeated benchmark rows count once.
    """
    ship_package_code()
    texts = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(total / pass_bytes))
    found = documents.select(F.struct("*").alias("document")).selectExpr(
        "document", "0L as n_words", "array_repeat(named_struct('first', 0, 'size', 0), 0) as hits",
        "cast(array() as array<long>) as items")
    for k in range(passes):
        items = texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        tables, passages = build_patterns([r.text for r in items], window)
        tables = spark.sparkContext.broadcast(([tuple(p) for p in tables], passages, [r.item_id for r in items]))
        found = found.mapInArrow(_scan(tables), found.schema)
        if k < passes - 1:
            found = stored(spark, found, "leaks")
    return found
