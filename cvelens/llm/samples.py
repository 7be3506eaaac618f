"""Bounded samples of labelled texts, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of one text that models are fitted on; of a longer text that many from a place chosen by its hash.
PIECE_CHARS = 20_000

_SHARES = 1 << 40


def labelled_texts(documents: DataFrame, labels: DataFrame, classes: list, rows: int) -> dict:
    """For each class, about ``rows`` texts (all, if there are fewer), chosen by a hash of doc_id.

    ``labels`` has doc_id and label. Each class is thinned out evenly by its size, so the chosen ids are few; they are sent
    to the documents, and only the chosen texts move. The choice depends on the tables alone, not on the run.
    """
    known = labels.filter(F.col("label").isin(classes) & F.col("doc_id").isNotNull())
    sizes = dict(known.groupBy("label").count().collect())
    share, place = F.lit(0).cast("long"), F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES))
    for label, size in sizes.items():
        share = F.when(F.col("label") == label, min(_SHARES, rows * _SHARES // size)).otherwise(share)
    chosen = known.filter(place < share).select(F.col("doc_id").alias("chosen_id"), "label").distinct()  # about rows a class
    texts = documents.select("doc_id", "text").filter("text != ''").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PIECE_CHARS + 1, F.lit(1)))
    piece = F.substring("text", start.cast("int"), F.lit(PIECE_CHARS))
    single = texts.select("doc_id", "label", piece.alias("text")).groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    found = {label: [] for label in classes}
    for row in sorted(single.withColumn("place", place).collect(), key=lambda r: (r.place, r.doc_id)):
        found[row.label].append(row.text)
    return found
