"""Words of many texts at once: positions and 64-bit hashes from the UTF-8 bytes of an Arrow column.

A text column of an Arrow batch is one run of bytes plus row offsets. The functions here find the
words of all rows with array operations, so no Python object is made per word. Work goes through in
segments of a quarter megabyte, which bounds memory whatever the length of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 18

_SPACES = b" \t\n\x0b\x0c\r"


def _byte_values(seed: int, word_bytes: np.ndarray, fold_case: bool) -> np.ndarray:
    """A random odd 64-bit value per word byte and 0 for separators."""
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[~word_bytes] = 0
    return values


class WordRule:
    """Which bytes make up a word, and whether A-Z counts as a-z in its hash.

    ``seed`` selects one of many independent hash functions; two seeds together give 128 bits.
    """

    def __init__(self, word_bytes: np.ndarray, fold_case: bool):
        self.word_bytes = word_bytes
        self.fold_case = fold_case
        self._tables: dict[int, np.ndarray] = {}

    def table(self, seed: int) -> np.ndarray:
        if seed not in self._tables:
            self._tables[seed] = _byte_values(seed, self.word_bytes, self.fold_case)
        return self._tables[seed]


def _not_space() -> np.ndarray:
    mask = np.ones(256, dtype=bool)
    mask[list(_SPACES)] = False
    return mask


def _alphanumeric() -> np.ndarray:
    mask = np.zeros(256, dtype=bool)
    mask[0x30:0x3A] = mask[0x41:0x5B] = mask[0x61:0x7B] = mask[0x80:] = True
    return mask


#: Words are what stands between ASCII white space.
SPACED = WordRule(_not_space(), fold_case=False)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; case of A-Z is ignored.
ALPHANUMERIC = WordRule(_alphanumeric(), fold_case=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(seed: int, n: int) -> np.ndarray:
    """The first ``n`` powers (at least) of the odd 64-bit base that belongs to ``seed``."""
    have = _POWERS.get(seed)
    if have is None or len(have) < n:
        base = np.random.default_rng(seed + 1000).integers(1, 1 << 61, dtype=np.uint64) * np.uint64(8) + np.uint64(3)
        factors = np.full(1 << max(10, int(n - 1).bit_length() if n > 1 else 1), base, dtype=np.uint64)
        factors[0] = 1
        have = _POWERS[seed] = np.multiply.accumulate(factors)
    return have


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the row offsets into them; a null row is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_groups(offsets: np.ndarray, limit: int = SEGMENT_BYTES):
    """Row ranges of at most ``limit`` bytes each; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, rule: WordRule,
               seeds: tuple[int, ...] = (0,)) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Words of the rows in ``data``: first bytes, end bytes, words per row, one hash array per seed."""
    starts, ends, hashes = [], [], [[] for _ in seeds]
    low, n = 0, len(data)
    while low < n:
        high = min(n, low + SEGMENT_BYTES)
        while high < n and rule.word_bytes[data[high]]:  # never cut inside a word
            gap = np.flatnonzero(~rule.word_bytes[data[high:high + 4096]])
            high = high + int(gap[0]) if len(gap) else min(n, high + 4096)
        part = data[low:high]
        inside = rule.word_bytes[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)] - low
        first[cuts] = inside[cuts]
        last = np.empty_like(inside)
        last[:-1] = inside[:-1] & (~inside[1:] | first[1:])
        last[-1] = inside[-1]
        begin = np.flatnonzero(first)
        if len(begin):
            at = np.arange(len(part), dtype=np.int64)
            at -= np.maximum.accumulate(np.where(first, at, 0))
            longest = int(at.max()) + 1
            for out, seed in zip(hashes, seeds, strict=True):
                values = rule.table(seed)[part]
                values *= powers(seed, longest)[at]
                out.append(mix(np.add.reduceat(values, begin)))
            starts.append(begin + low)
            ends.append(np.flatnonzero(last) + low + 1)
        low = high
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    begin = join(starts, np.int64)
    counts = np.diff(np.searchsorted(begin, offsets))
    return begin, join(ends, np.int64), counts, [join(h, np.uint64) for h in hashes]


_INVERSES: dict[int, np.ndarray] = {}


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """One hash per word range [start, end): equal ranges of words, equal hashes, wherever they stand."""
    n = len(hashes) + 1
    forward = powers(seed, n)
    inverse = _INVERSES.get(seed)
    if inverse is None or len(inverse) < len(forward):
        factors = np.full(len(forward), pow(int(forward[1]), -1, 1 << 64), dtype=np.uint64)
        factors[0] = 1
        inverse = _INVERSES[seed] = np.multiply.accumulate(factors)
    sums = np.zeros(n, np.uint64)
    np.cumsum(hashes * forward[:n - 1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
