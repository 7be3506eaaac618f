"""Licenses named or quoted in texts, by ordered signature rules, in DataFrame functions alone.

Few texts speak of licenses, so the hundreds of patterns are gated: a rule is tried only on texts that have its
gate words, found by one pass over each text's words. What matches is marked in the text, which gives the places of
all matches at once. Detections that overlap are settled by rank and containment: one that lies within another of
the same or a better rank is covered by it, as "apache license" is within "licensed under the apache license 2.0".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cvelens.llm.license_rules import Rule, standard_rules
from cvelens.llm.storage import stored

# Marks around a match; no word has them.
_OPEN, _CLOSE = "\x01", "\x02"


def word_text(text: Column) -> Column:
    """Runs of a-z, digits and characters beyond ASCII, joined by single spaces; A-Z count as a-z."""
    lower = F.translate(text.cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _places(words: str, found) -> Column:
    """The positions of the words for which ``found`` holds."""
    at = F.transform(words, lambda word, k: F.when(found(word), k))
    return F.filter(at, lambda k: k.isNotNull())


def _uncovered(rank: Column, ranks: list[int]) -> Column:
    """Whether no other detection of the same text, of this rank or a better one, spans a detection."""
    before = (Window.partitionBy("row").orderBy("start", F.desc("end"), "rank", "rule")
              .rowsBetween(Window.unboundedPreceding, -1))
    reach = F.lit(None).cast("int")
    for limit in ranks:
        reach = F.when(rank == limit, F.max(F.when(rank <= limit, F.col("end"))).over(before)).otherwise(reach)
    return F.coalesce(reach < F.col("end"), F.lit(True))


def find_licenses(spark: SparkSession, documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The licenses in every text: doc_id, n_words and detections, one row per input row.

    A detection has start and end (word positions, end exclusive), label, kind, confidence and kept, which is false
    where another one covers it; they are sorted by place, and each rule's matches don't overlap. Null and empty
    texts have no words and no detections. Of ``documents`` only doc_id and text are read.
    """
    rules = standard_rules() if rules is None else rules
    table = F.array(*(F.struct(F.lit(k).alias("rule"), F.array(*map(F.lit, r.gate)).alias("gate"),
                               F.lit(f"(?<![^ ])(?:{r.pattern})(?![^ ])").alias("pattern")) for k, r in enumerate(rules)))
    gates = F.array(*map(F.lit, sorted({word for r in rules for word in r.gate})))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), word_text(F.coalesce("text", F.lit(""))).alias("words"))
    texts = texts.withColumn("list", F.split("words", " ")).select(
        "doc_id", "words", F.when(F.col("words") == "", 0).otherwise(F.size("list")).cast("long").alias("n_words"),
        F.array_intersect("list", gates).alias("gates"))
    tried = F.filter(table, lambda r: F.forall(r["gate"], lambda word: F.array_contains("gates", word))
                     & F.regexp_like("words", r["pattern"]))
    texts = texts.withColumn("tried", F.when(F.size("gates") > 0, tried))
    hit = F.size("tried") > 0
    texts = stored(spark, texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words",
                                       F.when(hit, F.col("tried")).alias("tried"), F.when(hit, F.col("words")).alias("words")),
                   "license-texts")

    marked = texts.select("row", "words", F.explode("tried").alias("r")).select("row", "r.rule", F.split(F.regexp_replace(
        F.col("words"), F.col("r.pattern"), F.lit(f"{_OPEN}$0{_CLOSE}")), " ").alias("list"))
    places = marked.select("row", "rule", F.explode(F.arrays_zip(
        _places("list", lambda w: w.startswith(_OPEN)).alias("start"),
        _places("list", lambda w: w.endswith(_CLOSE)).alias("last"))).alias("place"))
    named = F.broadcast(spark.createDataFrame(
        [(k, r.label, r.kind, r.rank, r.confidence) for k, r in enumerate(rules)],
        "rule int, label string, kind string, rank int, confidence double"))  # one row per rule
    single = places.select("row", "rule", F.col("place.start").alias("start"), (F.col("place.last") + 1).alias("end")).join(
        named, "rule")
    single = single.withColumn("kept", _uncovered(F.col("rank"), sorted({r.rank for r in rules})))
    found = single.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "end", "label", "kind", "confidence", "kept"))).alias("detections"))
    none = F.array().cast(found.schema["detections"].dataType)
    return texts.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("detections", none).alias("detections"))
