"""Repeated passages and near-duplicate groups against direct comparison of all rows."""

import numpy as np
import pytest
import xxhash

from cvelens.llm import simhash
from cvelens.llm.components import connected_components
from cvelens.llm.substrings import remove_repeats


@pytest.mark.parametrize("window", [50, 20])
def test_passages_of_earlier_documents_are_cut(spark, documents, made_up_texts, window):
    found = {r.doc_id: r for r in remove_repeats(spark, documents, window).collect()}
    first = {}
    for doc_id, text in made_up_texts:
        words = (text or "").split()
        windows = [tuple(words[k:k + window]) for k in range(len(words) - window + 1)]
        cut = {p for k, w in enumerate(windows) if first.get(w, doc_id) < doc_id for p in range(k, k + window)}
        for w in windows:
            first.setdefault(w, doc_id)
        kept = " ".join(w for p, w in enumerate(words) if p not in cut)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept_text) == (len(words), len(cut), kept)
    assert len(found) == len(made_up_texts)


def test_repeated_and_unnamed_rows_do_not_cut_each_other(spark):
    text = " ".join(map(str, range(70)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(spark, rows).collect()) == [
        (0, 0), (1, 0), (1, 0), (2, 70)]
    assert remove_repeats(spark, rows.limit(0)).count() == 0


def _fingerprint(text):
    words = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, max_bits):
    """Smallest index reachable over pairs within ``max_bits``, by repeated spreading."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    group = np.arange(len(prints))
    while True:
        spread = np.where(near, group[None, :], len(prints)).min(1)
        if (spread == group).all():
            return group
        group = spread


def test_near_duplicates_equal_comparison_of_all_pairs(spark, documents, made_up_texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, documents).collect()}
    prints = np.array([_fingerprint(t) for _, t in made_up_texts], np.uint64)
    assert [found[k].fingerprint for k, _ in made_up_texts] == prints.view(np.int64).tolist()
    assert [found[k].component_id for k, _ in made_up_texts] == _groups(prints, 3).tolist()
    kept = simhash.keep_first(spark, documents, simhash.near_duplicates(spark, documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.values()})


def test_rows_with_repeated_or_missing_ids_are_told_apart(spark):
    a, b, c, d, e, f = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcdef")
    rows = [(1, a), (2, b), (2, a), (3, c), (3, d), (3, d), (None, a), (None, e), (None, e), (None, f), (4, f)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_first(spark, docs, simhash.near_duplicates(spark, docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, e), (1, a), (2, b), (3, c), (3, d), (4, f)]


def test_crowded_parts_are_divided_without_losing_pairs(spark):
    rng = np.random.default_rng(3)
    center = int(rng.integers(1 << 62))
    cloud = sorted({center ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(300)})
    prints = np.array(cloud, np.uint64)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    expected = {(a, b) for a in prints.view(np.int64).tolist() for b in prints.view(np.int64).tolist()
                if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    for group_rows in (1000, 10):
        pairs = simhash.close_pairs(spark, table, 3, group_rows)
        assert {tuple(r) for r in pairs.collect()} == expected


def test_components_of_a_long_chain_and_no_links(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 60)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(spark, links).collect()} == {
        *((k, 0) for k in range(61)), (99, 99), (100, 99)}
    assert connected_components(spark, links.limit(0)).count() == 0
