"""Benchmark passages, credentials, subwords and language-model scores against plain Python."""

import collections
import math
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cvelens.llm import contamination, credentials, language_model, subwords


def test_leaks_equal_a_search_at_every_position(spark, documents, made_up_texts):
    texts = dict(made_up_texts)
    long = next(t for t in texts.values() if t and len(t.split()) > 1000)
    items = [(1, " ".join(long.split()[100:140]).upper()), (2, "One!"), (3, None), (4, ""), (None, "ab, CD"), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words_of = lambda t: re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    patterns = collections.defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for k in range(max(0, len(words) - 9) or bool(words)):
            patterns[tuple(words[k:k + 10])].add(item)
    for pass_bytes in (1 << 20, 100):
        found = {r.document.doc_id: r for r in contamination.find_leaks(spark, documents, benchmark, pass_bytes=pass_bytes).collect()}
        assert found[0].document.hits == "x"
        for doc_id, text in made_up_texts:
            words, hit, named = words_of(text), set(), set()
            for pattern, ids in patterns.items():
                for k in range(len(words) - len(pattern) + 1):
                    if tuple(words[k:k + len(pattern)]) == pattern:
                        hit.update(range(k, k + len(pattern)))
                        named |= ids
            r = found[doc_id]
            assert r.n_words == len(words) and r["items"] == sorted(named - {None})
            assert {p for h in r.hits for p in range(h.first, h.first + h.size)} == hit


def test_credentials_are_judged_by_their_owners(spark):
    # All credentials here are made up for the test.
    shared, own, key = "0123456789abcdef01234567", "Zq8rT1vXw2Yp", "AKIA" + "Q1W2E3R4T5Y6U7I8"
    rows = [(1, f'é token = "{own}" end', "a"), (2, f"SECRET:{shared}", "a"), (3, f"x {shared} {key}", "b"),
            (4, "secret=token:abcdef passwd=short", None), (5, None, "a"), (6, "", "a"), (6, "", "a")]
    rows += [(k, f"as in the manual: {shared}", f"c{k % 4}") for k in range(10, 20)]  # a widely copied example
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    found = credentials.find_credentials(spark, docs)
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in found.collect()}
    assert all(spans.pop(k) == [("hex", 18, 42, False)] for k in range(10, 20))
    assert spans == {1: [("assign", 2, 23, True)], 2: [("assign", 0, 31, False), ("hex", 7, 31, False)],
                     3: [("hex", 2, 26, False), ("access", 27, 47, True)], 4: [], 5: [], 6: []}
    masked = {r.doc_id: r for r in credentials.mask_live(spark, docs, found).collect()}
    assert masked[1].text == 'é token = "[secret]" end' and masked[1].n_chars == 24
    assert masked[2].text == rows[1][1] and masked[5].text is None
    assert credentials.mask_live(spark, docs, found).count() == len(rows)


def test_quoted_and_mirrored_credentials_stay_live(spark):
    # All credentials here are made up for the test.
    quoted, inside, example = "Ab3dEf6hIj9lMn2pQr5tUv8x", "0a1b2c3d4e5f60718293a4b5", "Zx9cVb6nMa3sDf0gHj7kLq4w"
    rows = [(k, f"x {quoted}", f"s{k}") for k in range(3)] + [(k, f"x {inside}", "s0") for k in range(10, 40)]
    rows += [(k, f"x {example}", f"s{k % 3}") for k in range(50, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = credentials.find_credentials(spark, docs)
    live = {r.doc_id: [s.live for s in r.spans] for r in found.collect()}
    assert live == {k: [] if k >= 50 else [True] for k, _, _ in rows}
    assert {r.text for r in credentials.mask_live(spark, docs, found).collect()} == {"x [secret]", f"x {example}"}


def test_rows_without_an_id_are_masked_and_rejected_too(spark):
    # The credential is made up for the test.
    rows = [(None, "token=Zq8rT1vXw2Yp and some plain words of this text", "en"), (None, "привет как дела сегодня", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit(None).cast("string"))
    masked = credentials.mask_live(spark, docs, credentials.find_credentials(spark, docs))
    assert {r.text for r in masked.collect()} == {rows[0][1].replace("Zq8rT1vXw2Yp", "[secret]"), rows[1][1]}
    assert [r.text for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [rows[0][1]]


def test_subwords_equal_the_tokenizers_library(spark, documents, tokenizer_file):
    from tokenizers import Tokenizer

    odd = [(-1, "a <|endoftext|> b<|endoftext|>"), (-2, "x's  I'LL 3½Ⅷ 日本語  \n\n a\t\t b \U00010940 ՠ'"), (-3, None)]
    texts = documents.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = subwords.encode(texts, tokenizer_file)
    for doc_id, ids, text, source in subwords.decode(encoded, tokenizer_file).join(
            texts.select("doc_id", F.col("text").alias("source")), "doc_id").collect():
        assert ids == tokenizer.encode(source or "", add_special_tokens=False).ids
        assert text == tokenizer.decode(ids, skip_special_tokens=False) == (source or "")


def test_scores_depend_on_more_than_the_word_before(spark):
    texts = ["a b c", "x b d"] * 3 + ["a b c", "a b d"]  # "b c" and "b d" are equally common, "a b c" and "a b d" are not
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.log_score for r in language_model.score_texts(spark, rows).collect()}
    assert found[6] > found[7] + 0.3


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_equal_direct_counting(spark, documents, made_up_texts, monkeypatch, order):
    monkeypatch.setattr(language_model, "SEGMENT_BYTES", 20_000)
    monkeypatch.setattr(language_model, "PARTITION_GRAMS", 5_000)
    found = {r.doc_id: r for r in language_model.score_texts(spark, documents, order).collect()}
    grams = lambda w: collections.Counter(tuple(w[k:k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1))
    texts = {k: (t or "").split() for k, t in made_up_texts}
    total = sum((grams(w) for w in texts.values()), collections.Counter({(): sum(map(len, texts.values()))}))
    for doc_id, words in texts.items():
        own = grams(words) + collections.Counter({(): len(words)})

        def score(gram, own=own):
            count, context = (total[g] - own[g] for g in (gram, gram[:-1]))
            if len(gram) == 1:
                return max(count, 1) / context
            return count / context if count else 0.4 * score(gram[1:])

        expected = sum(math.log10(score(tuple(words[max(0, k - order + 1):k + 1]))) for k in range(len(words)))
        assert found[doc_id].n_words == len(words)
        assert found[doc_id].log_score == (pytest.approx(expected) if words else None)
