"""Byte-pair encoding of whole texts, and back, with a table of distinct words.

A byte-level BPE never merges across the words its split pattern finds, so a word has the same ids
wherever it stands. Each task splits its texts, encodes every distinct word once and joins the ids
back by position; both the table and the join are arrays, so no object is made per token. Decoding
looks the ids up in the table of pieces, whose size the tokenizer file fixes.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cvelens.llm.words import row_groups
from cvelens.session import ship_package_code

#: How the tokenizer splits text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters outside these ranges are rare, and their classes change between Unicode versions.
RARE = r"[^\u0000-ԯḀ-⁯₠-₿℀-⯿　-鿿가-힣＀-￯]"
#: Words that a task remembers before it starts a new table.
TABLE_WORDS = 250_000

# Text encoded, and ids decoded, at a time.
_GROUP_BYTES = 1 << 19
_GROUP_IDS = 1 << 17


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of flat[start:start + size] for every entry."""
    out = np.arange(sizes.sum(), dtype=np.int64)
    out += np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return flat[out]


def _word_encoder(tokenizer):
    """A function from one word to its ids: tiktoken's, which is quicker, if merges are ranked by id."""
    merges, vocabulary = json.loads(tokenizer.to_str())["model"]["merges"], tokenizer.get_vocab()
    pieces = byte_pieces(tokenizer)[:256 + len(merges)]
    if all(vocabulary["".join(pair)] == 256 + k for k, pair in enumerate(merges)) and len(set(pieces)) == len(pieces):
        ranks = {piece: k for k, piece in enumerate(pieces)}
        return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda word: tokenizer.encode(word, add_special_tokens=False).ids


class WordTable:
    """The ids of every word seen so far; each word is encoded once."""

    def __init__(self, tokenizer):
        self.tokenizer, self.encode_word = tokenizer, _word_encoder(tokenizer)
        self.special_ids = {t.content: [k] for k, t in tokenizer.get_added_tokens_decoder().items()}
        special = map(regex.escape, sorted(self.special_ids, key=len, reverse=True))
        self.special = regex.compile("(" + "|".join(special) + ")") if self.special_ids else None
        self.split, self.rare = regex.compile(SPLIT).findall, regex.compile(RARE)
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        """The words of a text; a special token is a word of its own."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return list(chain.from_iterable([p] if k % 2 else self._plain(p) for k, p in enumerate(parts)))
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if self.rare.search(text):  # leave the classes of such characters to the tokenizer
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.split(text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        split = [self.words(t) for t in texts]
        new = set(chain.from_iterable(split)).difference(self.index)
        if new:
            if len(self.index) + len(new) > TABLE_WORDS:
                self.clear()
                new = set(chain.from_iterable(split))
            new = list(new)
            ids = [self.special_ids.get(word) or self.encode_word(word) for word in new]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.index.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new)), strict=True))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum())))
        n = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64, int(n.sum()))
        totals = np.append(0, np.cumsum(self.sizes[at]))
        ends = np.cumsum(n)
        return gather(self.ids, self.starts[at], self.sizes[at]), totals[ends] - totals[ends - n]


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def _encode(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_tokenizer(definition.value))
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            for a, b in row_groups(np.append(0, np.cumsum(lengths)), _GROUP_BYTES):
                ids, sizes = table.encode([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), _lists(ids, sizes)],
                                                 names=["doc_id", "ids"])
    return run


def byte_pieces(tokenizer) -> list[bytes]:
    """The bytes of every id: the vocabulary spells each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printable}
    spelled |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    pieces = [b""] * tokenizer.get_vocab_size()
    for text, at in tokenizer.get_vocab().items():
        pieces[at] = bytes(spelled[c] for c in text) if all(c in spelled for c in text) else text.encode()
    return pieces


def _decode(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = byte_pieces(_tokenizer(definition.value))
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            offsets = batch.column(1).offsets.to_numpy().astype(np.int64)
            ids = batch.column(1).values.to_numpy()
            for a, b in row_groups(offsets - offsets[0], _GROUP_IDS):
                own = ids[offsets[a]:offsets[b]]
                data = gather(flat, starts[own], sizes[own]).tobytes()
                ends = np.append(0, np.cumsum(sizes[own]))[offsets[a:b + 1] - offsets[a]].tolist()
                texts = [data[x:y].decode("utf-8", "replace") for x, y in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(texts, pa.string())],
                    names=["doc_id", "ids", "text"])
    return run


def _definition(documents: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return documents.sparkSession.sparkContext.broadcast(f.read())


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ids of every text, as the tokenizers library encodes it without adding special tokens.

    A special token that is written out in a text becomes its id. Null and empty texts have no ids.
    One row per input row. ``tokenizer_file`` is a byte-level BPE in the library's JSON format.
    """
    ship_package_code()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_encode(_definition(documents, tokenizer_file)), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, ids and text for rows of doc_id and ids; bytes that are no UTF-8 become U+FFFD.

    A null list of ids counts as empty.
    """
    ship_package_code()
    rows = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(_decode(_definition(encoded, tokenizer_file)), "doc_id long, ids array<int>, text string")
