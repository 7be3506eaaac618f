"""Training-data jobs over a folder of tables; each takes a session and the folder.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Results keep
texts, spans and ids as digests where they would be as large as the corpus; the operators in the
neighbouring modules return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelens.llm import (contamination, credentials, inner_products, language_model, languages, lexical_search, licenses,
                         quality, simhash, substrings, subwords, url_filters)
from cvelens.llm.storage import stored

#: URL rules of host and path, and names of sites whose pages are unwanted, under any suffix, where no rule fits.
BLOCK_RULES = ["net/", "example.com/de/"]
ALLOW_RULES = ["example.net/en/", "org/fr/"]
BLOCKED_SITES = ["spam-farm", "cheap-pills", "casino-win", "adult-x", "free-bets", "ads-track"]

#: One row in this many, by a checksum of its doc_id, is kept from the classifier to measure it.
HELD_OUT_FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in 50-word windows of earlier documents, and a digest of the rest."""
    kept = substrings.remove_repeats(spark, _table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = _table(spark, folder, "pages")
    sites = stored(spark, url_filters.hosts_of_sites(pages, BLOCKED_SITES), "unwanted-hosts")
    return url_filters.judge_urls(pages, BLOCK_RULES, ALLOW_RULES, sites)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document to be of good quality, learned from labels outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(HELD_OUT_FOLDS)) == 0
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality.score(documents, quality.fit(documents, labels))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page from its text, markup and address."""
    model = languages.fit(_table(spark, folder, "documents"))
    host, _ = url_filters.split_url(F.col("url"))
    found = languages.identify(spark, languages.page_texts(_table(spark, folder, "pages"), host), model)
    return found.select(F.col("key").alias("page_id"), "language", "probability", "text_language")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the corpus's languages every document is written in, or that it is in none of them."""
    return languages.known_languages(spark, _table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and a digest of the items found."""
    found = contamination.find_leaks(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["size"])
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select(F.col("document.doc_id").alias("doc_id"), "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vec_id."""
    return inner_products.top_products(spark, _table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def credential_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document by kind and place, and how many look live."""
    found = credentials.find_credentials(spark, _table(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "mixed")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language-model score against the rest of the corpus."""
    return language_model.score_texts(spark, _table(spark, folder, "documents"))


def tokenizer_path() -> str:
    """The default tokenizer definition, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _digest(ids: Column) -> Column:
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def subword_round_trip(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text decoded from them."""
    file = tokenizer_file or tokenizer_path()
    decoded = subwords.decode(subwords.encode(_table(spark, folder, "documents"), file), file)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _digest(F.col("ids")).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(spark, _table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses in every document: the three best-known names wherever they stand, and all that the rules find."""
    found = licenses.find_licenses(spark, _table(spark, folder, "documents"))
    short, kept = F.filter("detections", lambda d: d["kind"] == "phrase"), F.filter("detections", lambda d: d["kept"])
    names = lambda detections: F.array_distinct(F.transform(detections, lambda d: d["label"]))
    starts = F.transform(short, lambda d: d["start"].cast("long"))
    written = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.select("doc_id", "n_words", F.size(short).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), written(names(short)).alias("base_labels"),
                        written(F.array_union(names(short), names(kept))).alias("labels"),
                        F.coalesce(F.array_max(F.transform(kept, lambda d: d["confidence"])), F.lit(0.0)).alias("score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.best_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
