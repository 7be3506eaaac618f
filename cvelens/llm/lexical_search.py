"""The documents that match each query text best, by their words.

A word that few documents hold weighs more, and repeating it in a short document counts more than in a
long one (BM25 with its saturation in whole numbers). The search goes term at a time within blocks of
documents: a query's terms add to the scores of the documents that hold them, rarest first. As soon as the
terms that are left could not lift a new document to the k-th best score so far, no further document gets
an accumulator; the ones that have one are updated to their exact scores, and dropped once they can't reach
that score either. The best scores pass from block to block inside a task, so later blocks start with a high
bar, and each task reports k documents per query at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cvelens.llm.storage import stored
from cvelens.llm.words import ALPHANUMERIC, find_words, row_groups, text_bytes
from cvelens.session import ship_package_code

BEST = 10
#: Query text that is searched for in one pass over the documents; more of it takes several passes.
PASS_BYTES = 4 << 20
#: Document text that shares one set of accumulators.
BLOCK_BYTES = 8 << 20

#: A word in a document of average length gains half its weight at a frequency of about 1.2; lengths count three quarters.
LENGTH_PERCENT = 75
_GAIN, _TIMES, _NORM = 1_000_000_000, 1000, 8

_SEEDS = (0, 1)  # two hashes of 64 bits tell terms apart
_DOCUMENTS, _TERMS = -1, -2


class Terms(NamedTuple):
    """The distinct terms of some queries, sorted by their first hash."""

    first: np.ndarray
    second: np.ndarray

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each term, -1 for one that no query has."""
        if not len(self.first):
            return np.full(len(first), -1)
        at = np.minimum(np.searchsorted(self.first, first), len(self.first) - 1)
        return np.where((self.first[at] == first) & (self.second[at] == second), at, -1)


class Query(NamedTuple):
    """A query's terms, rarest first, with their weights times their repeats in the query."""

    terms: np.ndarray
    weights: np.ndarray


def _query_terms(texts: list[str | None]) -> tuple[Terms, list[tuple[np.ndarray, np.ndarray]]]:
    """All terms, and for each text the numbers of its terms and their repeats."""
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    _, _, counts, (first, second) = find_words(data, offsets, ALPHANUMERIC, _SEEDS)
    distinct = np.unique(np.stack([first, second], axis=1), axis=0)
    terms = Terms(distinct[:, 0].copy(), distinct[:, 1].copy())
    numbers, ends = terms.find(first, second), np.cumsum(counts)
    return terms, [np.unique(numbers[end - n:end], return_counts=True) for end, n in zip(ends, counts, strict=True)]


def _postings(terms: Terms, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words per document, and (term, document, frequency) for the query terms, by term, then document."""
    _, _, counts, (first, second) = find_words(data, offsets, ALPHANUMERIC, _SEEDS)
    number = terms.find(first, second)
    place = number * len(counts) + np.repeat(np.arange(len(counts)), counts)
    place, frequency = np.unique(place[number >= 0], return_counts=True)
    return counts, place // max(len(counts), 1), place % max(len(counts), 1), frequency


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The batch's texts in blocks: first row, bytes and offsets."""
    data, offsets = text_bytes(batch.column("text"))
    for first, last in row_groups(offsets, BLOCK_BYTES):
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def _count(shared):
    """How many documents hold each term, and the numbers of documents and words, per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(*shared.value)
        holders, documents, words = np.zeros(len(terms.first), np.int64), 0, 0
        for batch in batches:
            for _, data, offsets in _blocks(batch):
                counts, term, _, _ = _postings(terms, data, offsets)
                holders += np.bincount(term, minlength=len(holders))
                documents += int(np.count_nonzero(counts))
                words += int(counts.sum())
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [_DOCUMENTS, _TERMS])),
                                          pa.array(np.append(holders[held], [documents, words]))], names=["term", "n"])
    return run


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th highest score; 0 if there are fewer."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def search_block(query: Query, starts: np.ndarray, document: np.ndarray, gain: np.ndarray, most: np.ndarray,
                 documents: int, k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block and their exact scores; none that could be among the k best is missing.

    Term t's postings are ``document[starts[t]:starts[t + 1]]`` with their ``gain`` per unit of weight, of which
    ``most[t]`` is the highest. ``bar`` is a score that k other documents have; equal ones are returned too.
    """
    here = starts[query.terms + 1] > starts[query.terms]
    terms, weights = query.terms[here], query.weights[here]
    rest = np.append(np.cumsum((weights * most[terms])[::-1])[::-1], 0).tolist()  # what term j and later ones can add
    scores = np.zeros(documents, np.int64)
    bounds, step = list(zip(starts[terms].tolist(), starts[terms + 1].tolist(), weights.tolist(), strict=True)), 0
    while step < len(bounds) and rest[step] >= bar:
        a, b, weight = bounds[step]
        scores[document[a:b]] += weight * gain[a:b]
        step += 1
        bar = max(bar, _kth(scores, k))
    alive = np.flatnonzero((scores > 0) & (scores + rest[step] >= bar))
    partial = scores[alive]
    for at in range(step, len(bounds)):
        if not len(alive):
            break
        a, b, weight = bounds[at]
        place = np.minimum(a + np.searchsorted(document[a:b], alive), b - 1)
        partial = partial + np.where(document[place] == alive, weight * gain[place], 0)
        bar = max(bar, _kth(partial, k))
        keep = partial + rest[at + 1] >= bar
        alive, partial = alive[keep], partial[keep]
    return alive, partial


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, queries, total, words = shared.value
        terms, queries = Terms(*terms), [Query(*q) for q in queries]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)  # scores and ids, best first
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, data, offsets in _blocks(batch):
                counts, term, document, frequency = _postings(terms, data, offsets)
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * counts * total // max(words, 1)
                gain = _GAIN * frequency // (_TIMES * frequency + _NORM * length[document])
                starts = np.searchsorted(term, np.arange(len(terms.first) + 1))
                most = np.zeros(len(terms.first), np.int64)
                held = np.flatnonzero(np.diff(starts))
                if not len(held):
                    continue
                most[held] = np.maximum.reduceat(gain, starts[held])
                for at, query in enumerate(queries):
                    scores, named = best[at]
                    found, score = search_block(query, starts, document, gain, most, len(counts), k,
                                                int(scores[k - 1]) if len(scores) == k else 0)
                    if len(found):
                        scores, named = np.append(scores, score), np.append(named, ids[first + found])
                        order = np.lexsort((named, -scores))[:k]
                        best[at] = scores[order], named[order]
        sizes = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best)), sizes)),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(named for _, named in best)])),
            pa.array(np.concatenate([np.zeros(0, np.int64), *(scores for scores, _ in best)]))],
            names=["query", "doc_id", "score"])
    return run


def _weighted(parts: list[tuple[np.ndarray, np.ndarray]], holders: np.ndarray, documents: int) -> list[tuple]:
    """Each query's terms by rarity with their weights; terms that (nearly) all documents hold weigh nothing."""
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    queries = []
    for terms, repeats in parts:
        order = np.lexsort((terms, holders[terms]))
        terms, repeats = terms[order], repeats[order]
        counts = (weight[terms] > 0) & (holders[terms] > 0)
        queries.append((terms[counts], (weight[terms] * repeats)[counts]))
    return queries


def best_documents(spark: SparkSession, documents: DataFrame, queries: DataFrame, k: int = BEST,
                   pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The k documents with the highest scores for every query: item_id, rank, doc_id, score.

    ``documents`` needs doc_id and text, ``queries`` item_id and text. Terms are runs of letters and digits, A-Z
    counting as a-z. Only scores above 0 count; equal ones go by doc_id, and rank numbers them from 1. Null and
    empty texts have no terms: such documents are never found and such queries find nothing. Documents without
    a doc_id count in the statistics but can't be named and are not returned. Equal rows of ``queries`` are answered
    once; different texts of one item_id each get ranks of their own.
    """
    ship_package_code()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes, found = max(1, math.ceil(size / pass_bytes)), None
    for number in range(passes):
        items = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        terms, parts = _query_terms([item.text for item in items])
        counted = texts.select("text").mapInArrow(_count(spark.sparkContext.broadcast(tuple(terms))), "term long, n long")
        counted = dict(counted.groupBy("term").agg(F.sum("n")).collect())
        holders = np.array([counted.get(k, 0) for k in range(len(terms.first))], np.int64)
        total = counted.get(_DOCUMENTS) or 0
        shared = spark.sparkContext.broadcast(
            (tuple(terms), _weighted(parts, holders, total), total, counted.get(_TERMS) or 0))
        names = F.broadcast(spark.createDataFrame([(n, item.item_id) for n, item in enumerate(items)],
                                                  "query long, item_id long"))  # as many as one pass takes
        ranked = texts.filter("doc_id is not null").mapInArrow(_search(shared, k), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        ranked = stored(spark, ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"), "best-documents")
        found = ranked if found is None else found.union(ranked)
    return found
