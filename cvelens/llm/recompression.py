"""Locally consistent names for stretches of words, by recompression.

Each round merges neighbouring symbols into a new one: first runs of one symbol, then pairs whose
left and right halves fall on different sides of a two-way split of all symbols. A new symbol's name
is a hash of what it is made of, so every task gives equal stretches the same name without asking
the others. Whether two neighbours merge depends on them alone; each symbol therefore keeps the word
range that decided it, its *context*. Wherever that range of words occurs again, in any document,
the same symbol stands in it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cvelens.llm.words import mix

#: Longest symbol, in words, that may still merge in each round.
ROUND_LIMITS = (1, 2, 3, 4, 6, 8, 12)

_RUN, _PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


class Symbols(NamedTuple):
    """Symbols of one round: names, first words, and contexts as [low, high) word ranges."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _merge(s: Symbols, first: np.ndarray, names: np.ndarray) -> Symbols:
    """Join each symbol to the one before it unless ``first``; names are those of the results."""
    at = np.flatnonzero(first)
    return Symbols(names, s.start[at], np.minimum.reduceat(s.low, at), np.maximum.reduceat(s.high, at))


def parse(words: np.ndarray, edges: np.ndarray, limits: tuple[int, ...] = ROUND_LIMITS):
    """The symbols after each round. ``edges`` marks positions that hold no word but the gap between two texts;
    the first and the last position are edges.

    An edge never merges, and what an edge decided has a context that reaches into it, so no range
    of words inside one text can claim it.
    """
    n = len(words)
    position = np.arange(n + 1, dtype=np.int64)
    s = Symbols(words, position[:-1], position[:-1].copy(), position[1:].copy())
    for k, limit in enumerate(limits):
        size = np.diff(s.start, append=n)
        active = (size <= limit) & ~edges[s.start]
        # Runs: a symbol differs from its neighbour, or is joined to it; both ends had to be looked at.
        low, high = s.low.copy(), s.high.copy()
        np.minimum(low[1:], np.where(active[1:], s.low[:-1], n), out=low[1:])
        np.maximum(high[:-1], np.where(active[:-1], s.high[1:], 0), out=high[:-1])
        same = np.zeros(len(s.name), dtype=bool)
        same[1:] = (s.name[1:] == s.name[:-1]) & active[1:] & active[:-1]
        if same.any():
            at = np.flatnonzero(~same)
            length = np.diff(at, append=len(same)).astype(np.uint64)
            name = np.where(length > 1, mix(s.name[at] * _RUN + length), s.name[at])
            s = _merge(Symbols(s.name, s.start, low, high), ~same, name)
            active = (np.diff(s.start, append=n) <= limit) & ~edges[s.start]
        else:
            s = Symbols(s.name, s.start, low, high)
        # Pairs: a left symbol takes the right symbol after it. The side is a bit of the name.
        left = active & ((s.name >> np.uint64(k + 3)) & np.uint64(1) == 0)
        right = active & ~left
        low, high = s.low.copy(), s.high.copy()
        np.minimum(low[1:], np.where(right[1:], s.low[:-1], n), out=low[1:])
        np.maximum(high[:-1], np.where(left[:-1], s.high[1:], 0), out=high[:-1])
        joined = np.zeros(len(s.name), dtype=bool)
        joined[1:] = right[1:] & left[:-1]
        at = np.flatnonzero(~joined)
        name = s.name[at].copy()
        pairs = np.flatnonzero(np.append(joined[1:], False)[at])
        name[pairs] = mix(name[pairs] * _PAIR + (s.name[at[pairs] + 1] ^ (s.name[at[pairs] + 1] >> np.uint64(29))))
        s = _merge(Symbols(s.name, s.start, low, high), ~joined, name)
        yield s
