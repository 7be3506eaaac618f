"""The corpus pipeline over small tables with odd rows. Texts and credentials are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT = "Some plain words that make up the text number {} of this small corpus and nothing else, {}."


def _folder(spark, scratch_dir, rows, clashing=()):
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in clashing:
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    items = [(1, "a passage of the benchmark that has more than ten words in a row"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


ROWS = [
    (1, TEXT.format(1, "apple tree river stone"), "en", "a", 5), (2, TEXT.format(1, "apple tree river stone"), "en", "b", 5),
    (3, "It says: a passage of the benchmark that has more than ten words in a row! So it goes.", "en", None, 5),
    (4, "The entry here reads token=Zq8rT1vXw2Yp9 and was left behind by somebody else", None, "a", 5),
    (5, "это совсем другой текст на другом языке и он тут лишний", None, None, 5), (None, TEXT.format(9, "blue light window"), "en", "a", None),
]
CLASHING = ["key", "text_hash", "_id", "_hash", "_spans", "document", "language", "fingerprint", "hits", "count"]


def test_all_stages_take_effect_beside_clashing_columns(spark, scratch_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = _folder(spark, scratch_dir, ROWS, CLASHING)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and {r._id for r in kept.collect()} == {"own _id"}
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(found, key=str) == [1, 4, None]
    assert found[1].text == ROWS[0][1] and found[1].n_tokens == len(found[1].ids) > 0
    assert found[4].text == ROWS[3][1].replace("Zq8rT1vXw2Yp9", "[secret]")


@pytest.mark.parametrize("rows", [[], [(k, t, None, None, None) for k, t in ((1, "no label has this text"), (2, None), (3, "привет"))]])
def test_empty_tables_and_tables_without_labels(spark, scratch_dir, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = corpus_pipeline.run(spark, _folder(spark, scratch_dir, rows)).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
