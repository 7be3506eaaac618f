"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder), where ``folder`` holds the other tables, and returns the
documents it keeps with their columns; the last one returns token ids. ``run`` applies them all,
writing the result of each below the cluster's ``spark.checkpoint.dir`` before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelens.llm import contamination, credentials, languages, simhash, subwords
from cvelens.llm.jobs import tokenizer_path
from cvelens.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; those in none of them go. Without any labelled language all stay."""
    model = languages.fit(docs)
    if not model[0]:
        return docs
    texts = docs.select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = languages.identify(spark, texts, model).filter("language is null").select("key", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("document"))  # the documents' own columns can't clash with any other
    same = F.col("document.doc_id").eqNullSafe(F.col("key")) & (F.hash("document.text") == F.col("text_hash"))
    return rows.join(found, same, "left_anti").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return simhash.keep_first(spark, docs, simhash.near_duplicates(spark, docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = contamination.find_leaks(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.filter(F.size("hits") == 0).select("document.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking credentials masked in their texts."""
    return credentials.mask_live(spark, docs, credentials.find_credentials(spark, docs))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token ids, their number, and the text that they decode to."""
    tokenizer = tokenizer_path()
    # Stored in between, so that no executor holds encoders and decoders at the same time.
    ids = stored(spark, subwords.encode(docs, tokenizer), "token-ids")
    decoded = subwords.decode(ids, tokenizer)
    return decoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name)
    return docs
