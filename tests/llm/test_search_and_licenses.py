"""Ranked search and license detection against direct evaluation in plain Python."""

import collections
import math
import re

from pyspark.sql import functions as F

from cvelens.llm import jobs, lexical_search, licenses
from cvelens.llm.license_rules import Rule, standard_rules


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower)


def _ranking(texts, query, k):
    """The k best (doc_id, score) of a query, every document scored in full."""
    counts = {doc_id: collections.Counter(_terms(text)) for doc_id, text in texts}
    counts = {doc_id: c for doc_id, c in counts.items() if c}
    n, words = len(counts), sum(map(lambda c: c.total(), counts.values()))
    holders = collections.Counter(t for c in counts.values() for t in c)
    scores = {}
    for doc_id, count in counts.items():
        length = 25 + 75 * count.total() * n // words
        scores[doc_id] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                             * (10**9 * count[t] // (1000 * count[t] + 8 * length)) for t in _terms(query) if count[t])
    best = sorted(((-s, d) for d, s in scores.items() if s > 0))[:k]
    return [(d, -s) for s, d in best]


def test_search_equals_scoring_every_document(spark, documents, made_up_texts, monkeypatch):
    long = next(t for _, t in made_up_texts if t and len(t.split()) > 1000)
    queries = [(1, " ".join(long.split()[50:90])), (2, "the OF of über W7 w9 w11"), (3, "nobody has this"), (4, None), (5, ""),
               (2, "w5 w6"), (None, "ab, CD"), (7, "one"), (7, "one"), (8, "no no a"), (9, " ".join(f"w{k}" for k in range(300)))]
    table = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, doc_id int")
    expected = {(item, n + 1, *hit) for item, text in queries for n, hit in enumerate(_ranking(made_up_texts, text, 4))}
    for block_bytes, pass_bytes in ((1 << 20, 1 << 20), (3000, 200)):
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
        found = lexical_search.best_documents(spark, documents, table, 4, pass_bytes)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert lexical_search.best_documents(spark, documents, table.limit(0)).count() == 0
    assert lexical_search.best_documents(spark, documents.limit(0), table).count() == 0


def test_equal_documents_rank_by_id_and_unnamed_ones_only_count(spark):
    rows = [(k, "same text here") for k in (9, 3, 7, 5)] + [(None, "same text here"), (1, "something else"), (2, "more")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    query = spark.createDataFrame([(1, "here same")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in lexical_search.best_documents(spark, docs, query, 3).orderBy("rank").collect()] == [(1, 3), (2, 5), (3, 7)]


def _detections(text, rules):
    """Every match with whether no other one of the same or a better rank spans it."""
    words = " ".join(_terms(text))
    found = []
    for number, rule in enumerate(rules):
        for m in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", words):
            start = words[:m.start()].count(" ")
            found.append((start, start + m[0].count(" ") + 1, rule.rank, number))
    kept = lambda d: not any(e[0] <= d[0] and e[1] >= d[1] and e[2] <= d[2] and e != d and ((e[0], e[1]) != (d[0], d[1]) or e[2:] < d[2:])
                             for e in found)
    return sorted((start, end, rules[n].label, rules[n].kind, rules[n].confidence, kept((start, end, rank, n)))
                  for start, end, rank, n in found)


LICENSED = [
    "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.",
    "This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-2.0-or-later",
    "GNU Lesser General Public License v2.1 or later; BSD-3-Clause; Mozilla Public License 2.0 (MPL-2.0)", "summit licenses",
    "mit\nLICENSE mit license, mit-license the apache  license " + "x " * 3000 + "General (Public) License", None, "", "ünder mit licensé",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit mit license " * 400,
]


def test_licenses_equal_direct_matching(spark, documents, made_up_texts):
    rows = list(made_up_texts) + [(1000 + k, text) for k, text in enumerate(LICENSED)] + [(1000, LICENSED[0]), (None, LICENSED[1])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"rule": F.lit(1), "words": F.lit("x"), "row": F.lit(None)})
    rules = standard_rules()
    assert len(rules) > 250 and len({(r.kind, r.label, r.pattern) for r in rules}) == len(rules)
    found = licenses.find_licenses(spark, table).collect()
    result = sorted((str(r.doc_id), r.n_words, [tuple(d) for d in r.detections]) for r in found)
    assert result == sorted((str(doc_id), len(_terms(text)), _detections(text, rules)) for doc_id, text in rows)
    assert licenses.find_licenses(spark, table.limit(0)).count() == 0


def test_rank_decides_before_length(spark):
    rules = [Rule("long", "name", ("a",), "a b c", 2, 0.5), Rule("short", "name", ("b",), "b", 1, 0.9), Rule("part", "name", ("c",), "b c", 2, 0.7)]
    found = licenses.find_licenses(spark, spark.createDataFrame([(1, "A b; c")], "doc_id long, text string"), rules).first()
    assert [(d.label, d.kept) for d in found.detections] == [("long", True), ("short", True), ("part", False)]


def test_license_summary(spark, scratch_dir):
    spark.createDataFrame(list(enumerate(LICENSED)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in jobs.license_findings(spark, scratch_dir).collect()}
    for doc_id, text in enumerate(LICENSED):
        words = _terms(text)
        places = [(k, label) for label, phrase in (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
                  for k in range(len(words)) if " ".join(words[k:k + len(phrase.split())]) == phrase]
        starts = [k for k, _ in places]
        r = found[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")
    assert [found[k].labels for k in range(6)] == ["mit", "apache,apache-2.0", "cc-by-nc", "gpl,gpl-3.0", "gpl-2.0",
                                                   "bsd-3-clause,gpl,lgpl-2.1,mpl-2.0"]
