"""URL rules, languages, quality and vector search: direct evaluation and held-out accuracy."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cvelens.llm import inner_products, jobs, languages, quality, url_filters


def test_longest_rule_decides_and_sites_follow(spark):
    urls = {"http://A.NET/": ("a.net", "/", "net/", "block"), "ftp://x.example.net/en/1?q": ("x.example.net", "/en/1", "example.net/en/", "allow"),
            "http://a.example.com/de": ("a.example.com", "/de", None, "allow"), "http://bad.io": ("bad.io", "", None, "block"),
            "http://a.bad.io/x#/": ("a.bad.io", "/x", None, "block"), "http://notbad.io/": ("notbad.io", "/", None, "allow"),
            "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    rows = list(enumerate(urls)) + [(99, "http://A.NET/")]
    found = url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), ["net/", "example.com/de/"],
                                   ["example.net/en/"], ["bad.io"])
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {k: urls[u] for k, u in rows}


def test_unwanted_sites_are_blocked_under_any_suffix(spark, scratch_dir):
    urls = {"http://casino-win.example.com/": "block", "http://www.Casino-Win.example.org/x": "block", "http://m.spam-farm.io": "block",
            "http://my-casino-win.example.com/": "allow", "http://example.com/casino-win.example.com": "allow",
            "http://casino-win.example.net/en/": "allow", "http://casino-win.example.net/": "block", None: "allow"}
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = jobs.url_verdicts(spark, scratch_dir).collect()
    assert {r.page_id: r.verdict for r in found} == dict(enumerate(urls.values()))


def test_cascade_is_exact_for_every_key_of_the_universe(spark):
    universe = spark.range(60_000).select(F.concat(F.lit("k"), "id").alias("key"))
    levels = url_filters.build_cascade(universe.filter("key like '%7'"), universe)
    wrong = universe.filter(url_filters.contains(levels, F.col("key")) != F.col("key").like("%7"))
    assert wrong.count() == 0 and len(levels) > 1
    assert url_filters.build_cascade(universe.limit(0), universe) == []


def test_cascade_of_many_keys(spark):
    universe = spark.range(1_200_000).select("id", F.concat(F.lit("site-"), "id", F.lit(".example")).alias("key"))
    levels = url_filters.build_cascade(universe.filter("id % 2 = 0"), universe)
    assert universe.filter(url_filters.contains(levels, F.col("key")) != (F.col("id") % 2 == 0)).count() == 0


def test_languages_of_held_out_texts_and_other_scripts(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "eng", "ich", "ung"]}  # two made-up languages
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12))
    known = spark.createDataFrame([(k, text(l), l) for k, l in enumerate(["aa", "bb"] * 40)], "doc_id long, text string, lang string")
    rows = [(k, text(l), None, f"h{k % 3}.x.org") for k, l in enumerate(["aa", "bb"] * 20)]
    rows += [(100, "привет как дела сегодня", None, None), (101, None, "aa-XX", ""), (101, "", None, "h1.x.org")]
    found = languages.identify(spark, spark.createDataFrame(rows, "key long, text string, declared string, host string"),
                               languages.fit(known)).collect()
    assert len(found) == len(rows)
    assert all(r.language == ("aa", "bb")[r.key % 2] for r in found if r.key < 100)
    assert next(r for r in found if r.key == 100).language is None


def test_every_label_with_text_is_learned(spark):
    rng = random.Random(4)
    parts = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(4)] for _ in range(210)]  # made-up languages
    text = lambda k: " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30))
    rows = [(text(k), f"l{k:03}") for k in range(210)] + [(text(0), "l000") for _ in range(50)]
    known = spark.createDataFrame([*rows, ("", "empty"), (None, "null"), ("12 34", "digits"), (text(1), None)], "text string, lang string")
    names, table = languages.fit(known)
    assert names == [f"l{k:03}" for k in range(210)]
    best = [int(languages.evidence(text(k).encode(), table).argmax()) for k in range(210)]
    assert np.mean(np.array(best) == np.arange(210)) > 0.95

    few = languages.fit(known.filter("lang in ('l000', 'l001', 'l002')"))
    asked = spark.createDataFrame([(k, text(k), None, None) for k in range(3)], "key long, text string, declared string, host string")
    assert {r.key: r.language for r in languages.identify(spark, asked, few).collect()} == {0: "l000", 1: "l001", 2: "l002"}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    make = lambda good: " ".join(word() + ("" if good else "%%%") for _ in range(rng.randrange(20, 80)))
    rows = [(k, make(k % 4 > 0)) for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 4 > 0).cast("int").alias("label"))
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.5) == (k % 4 > 0) for k in range(200, 400)]) > 0.95
    long = [(k, "\n".join(make(k > 0) for _ in range(800))) for k in (0, 1)]
    long = quality.score(spark.createDataFrame(long, "doc_id long, text string"), quality.fit(docs, labels)).collect()
    assert all((r.score >= quality.THRESHOLD) == (r.doc_id > 0) for r in long)
    nothing = quality.fit(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs, nothing).collect()} == {0.5}


def test_top_products_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK_ROWS", 100)
    monkeypatch.setattr(inner_products, "QUERY_ROWS", 7)
    x = np.random.default_rng(5).normal(size=(400, 6)) * np.random.default_rng(6).uniform(0.1, 2, (400, 1))
    x[50:120] = x[40]  # many equal rows: ties go to small ids
    rows = [(k, v) for k, v in enumerate(x.tolist())] + [(500, None), (510, [float("nan")] * 6), (520, [None] * 6)]
    found = inner_products.top_products(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
    whole = np.floor(256 * x).astype(int)
    expected = set()
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(400), -scores)).tolist() if k != q][:5]
        expected |= {(q, n + 1, k, int(scores[k])) for n, k in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_only_scores_that_can_be_among_the_best_are_sorted(monkeypatch):
    x = np.floor(np.random.default_rng(7).normal(size=(3000, 16)) * 256)
    x[100:160] = x[5]  # ties at the last place
    vectors = pa.table({"vec_id": range(3000), "x": x.tolist()})
    queries = vectors.slice(0, 200).append_column("least", pa.nulls(200, pa.float64()))
    sizes, best = [], inner_products._best
    monkeypatch.setattr(inner_products, "_best", lambda query, *rest: sizes.append(len(query)) or best(query, *rest))
    found = inner_products._search(SimpleNamespace(value=np.eye(16)), 16, 5)(vectors, queries)
    expected = set()
    for q in range(200):
        scores = x @ x[q]
        expected |= {(q, k, int(scores[k])) for k in [k for k in np.lexsort((range(3000), -scores)).tolist() if k != q][:5]}
    assert {tuple(r.values()) for r in found.to_pylist()} == expected
    assert sum(sizes) < 200 * 3000 // 20


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_vectors_give_few_products(spark, n):
    rows = [(10 * k, [float(k), -1.0]) for k in range(n)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = inner_products.top_products(spark, vectors, F.col("vec_id") == 0).collect()
    best = sorted((-65536, 10 * k) for k in range(1, n))  # (0, -256) with (256 k, -256) makes 65,536
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(at + 1, k, -s) for at, (s, k) in enumerate(best)]
