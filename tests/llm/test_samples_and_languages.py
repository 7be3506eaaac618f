"""Language lists from texts alone, and samples of labelled texts."""

import unicodedata

from pyspark.sql import functions as F

from cvelens.llm import credentials, languages, quality, samples


def test_known_languages_depend_on_familiar_letters(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "die Katze über dem Hund", "de"), (3, "THE CAT", None), (4, "приве", None), (5, "при the", None),
            (6, "прив the", None), (7, None, "en"), (8, "12 ...", "fr"), (9, "ÜBER", None), (10, "", None), (3, "THE CAT", None), (None, "日本 a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("language", F.lit("x"))
    letters = lambda t: [c.lower() for c in t or "" if unicodedata.category(c)[0] == "L"]
    familiar = {c for _, text, lang in rows if lang for c in letters(text)}
    found = languages.known_languages(spark, docs).collect()
    expected = [(doc_id, bool(own := letters(text)) and 2 * sum(c in familiar for c in own) >= len(own)) for doc_id, text, _ in rows]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.in_known_language)) for r in found)
    assert all((r.language in ("de", "en")) if r.in_known_language else r.language is None for r in found)
    named = {r.doc_id: r.language for r in found}
    assert named[1] == "en" and named[2] == "de"
    unlabelled = languages.known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert len(unlabelled) == len(rows) and not any(r.in_known_language for r in unlabelled)
    assert languages.known_languages(spark, docs.limit(0)).count() == 0


def test_language_counts_equal_direct_counting_however_many_labels(spark, monkeypatch):
    monkeypatch.setattr(languages, "_HELD_LABELS", 2)
    rows = [(f"text{k} in l{k % 5} " * (1 + k), f"l{k % 5}") for k in range(40)]
    once = languages.fit(spark.createDataFrame(rows, "text string, lang string").coalesce(1))
    spread = languages.fit(spark.createDataFrame(rows, "text string, lang string").repartition(7))
    assert once[0] == spread[0] == [f"l{k}" for k in range(5)] and (once[1] == spread[1]).all()


def test_samples_are_even_stable_and_include_long_texts(spark, monkeypatch):
    monkeypatch.setattr(samples, "PIECE_CHARS", 50)
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id", F.when(
        F.col("id") % 2 == 0, F.repeat(F.lit(" long"), 100)).otherwise("")).alias("text"), F.lit(5).alias("label"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label")).union(spark.createDataFrame([(None, 1), (0, 1), (-5, 0)], "a long, b int"))
    found = samples.labelled_texts(docs, labels, [0, 1], 200)
    assert all(120 < len(found[k]) < 280 for k in (0, 1)) and found == samples.labelled_texts(docs.repartition(5), labels, [0, 1], 200)
    assert all(len(t) == 50 for t in found[1]) and any(len(t) < 50 for t in found[0])
    everything = samples.labelled_texts(docs, labels, [0, 1], 10_000)
    assert [len(everything[k]) for k in (0, 1)] == [1500, 500]
    assert samples.labelled_texts(docs, labels.limit(0), [0, 1], 10) == {0: [], 1: []}
    assert quality.fit(docs.limit(0), labels, 10).bad is None


def test_overlaps_of_weak_candidates():
    # Made up for the test; no real credentials.
    found = [("hex", 5, 9, 5), ("assign", 0, 20, 2), ("hex", 30, 40, 30)]
    weak = [("mixed", a, b, a) for a in range(0, 60, 3) for b in range(a + 1, 60, 7)]
    assert credentials._apart(weak, found) == [x for x in weak if not any(x[1] < f[2] and f[1] < x[2] for f in found)]
    assert credentials._apart(weak, []) == weak
