"""Text quality by compression: does a text share more with good or with bad examples?

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled bad.
Every text is compressed with both, in short pieces: a compressor that has seen a few KB of a text finds
its matches there and no longer in the dictionary. The difference of the two summed sizes, as a part of the
larger one, says which examples the text resembles, however long it is. A logistic curve, fitted on labelled texts that no dictionary has seen and
weighted to the labels' true shares, turns that into the probability of the good label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelens.llm.samples import labelled_texts
from cvelens.session import ship_package_code

#: Texts per label and use: this many build the dictionary, as many again fit the curve.
SAMPLE_ROWS = 2000
DICTIONARY_BYTES = 112_640
THRESHOLD = 0.3
#: Bytes of a text that are compressed at a time.
PIECE_BYTES = 2048

_LEVEL = 3


class Model(NamedTuple):
    """Dictionaries of bad and good texts (None: nothing to learn from) and the curve's parameters."""

    bad: bytes | None
    good: bytes | None
    slope: float
    offset: float


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform texts to select from: take them as they are
        return b"\n".join(texts)[:DICTIONARY_BYTES]


def _compressors(model: Model) -> list:
    return [zstandard.ZstdCompressor(level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(d))
            for d in (model.bad, model.good)]


def size_difference(text: bytes, bad, good) -> float:
    """Bytes that the good dictionary saves against the bad one, as a part of the larger result; 0 for no text."""
    if not text:
        return 0.0
    pieces = [text[at:at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]
    sizes = [sum(len(c.compress(piece)) for piece in pieces) for c in (bad, good)]
    return (sizes[0] - sizes[1]) / max(sizes)


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one input by Newton's method, lightly regularised."""
    scale = x.std() or 1.0
    inputs, beta = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        ridge = np.array([1e-3, 0.0])
        slope = inputs.T @ (weight * (y - p)) - ridge * beta
        curve = (inputs * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ inputs + np.diag(ridge + 1e-9)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def fit(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """A model from ``labels`` (doc_id, label 0 or 1) of ``documents``.

    Uses about 2 * ``rows`` texts per label, of long ones a piece; the shares of the labels are counted over all of them.
    With labels of one kind only, or none, every text gets their share (0.5 without any label).
    """
    counts = dict(labels.filter("label in (0, 1)").groupBy("label").count().collect())
    texts = labelled_texts(documents, labels, [0, 1], 2 * rows)
    texts = {label: [t.encode() for t in found] for label, found in texts.items()}
    if min(map(len, texts.values())) < 2:
        share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        return Model(None, None, 0.0, float(np.log(share / (1 - share))))
    model = Model(*(_dictionary(texts[label][::2]) for label in (0, 1)), 0.0, 0.0)
    bad, good = _compressors(model)
    x, y, weight = [], [], []
    for label in (0, 1):
        own = texts[label][1::2]
        x += [size_difference(t, bad, good) for t in own]
        y += [label] * len(own)
        weight += [counts[label] / len(own)] * len(own)
    weight = np.array(weight) / np.mean(weight)
    return model._replace(**dict(zip(("slope", "offset"), _fit_curve(np.array(x), np.array(y), weight), strict=True)))


def _score(broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*broadcast.value)
        bad, good = _compressors(model) if model.bad is not None else (None, None)
        for batch in batches:
            x = [size_difference(t or b"", bad, good) if bad else 0.0
                 for t in batch.column(1).cast(pa.binary()).to_pylist()]
            score = 1 / (1 + np.exp(-np.clip(model.slope * np.array(x, dtype=float) + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])
    return run


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every row: the probability that its text would be labelled good.

    Whole texts count, nothing else of the row does. Null and empty texts resemble neither kind and
    get the curve's value at 0.
    """
    ship_package_code()
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_score(shared), "doc_id long, score double")
