"""Cheapest edits that turn a conversation's turns into an optional system turn and pairs of user and assistant.

The search goes turn by turn and keeps, for each state of the wanted order, the cheapest edits so far. Among equally
cheap ones the alphabetically least wins. Their letters are linked nodes: edits that begin alike share their
beginning, each node knows its ancestors 1, 2, 4, ... steps back and a rolling hash of all letters up to it, so
two long edit lists are compared in a few jumps to the place where they part.

A turn is one character: ``u``, ``a``, ``s`` or ``x`` for its role (user, assistant, system, other), in upper case if its
text is cut off, or ``-`` if it has to go. Edits are K (keep), R (give the role that is due), D (delete) and, before a turn
or at the end, I (insert an empty turn of the role that is due).
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: States: nothing yet, after the system turn, after a user turn, after a whole pair. The second and third are unfinished.
NOTHING, SYSTEM, ASKED, PAIRED = range(4)
_DUE = {NOTHING: ASKED, SYSTEM: ASKED, ASKED: PAIRED, PAIRED: ASKED}
_KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: ASKED, SYSTEM: ASKED, PAIRED: ASKED}, "a": {ASKED: PAIRED}, "x": {}}

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Trail:
    """A list of letters, given by its last one and the list before it."""

    __slots__ = ("hash", "letter", "length", "up")

    def __init__(self, letter: str, before: Trail | None):
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME if before else 0
        self.up = [before] if before else []
        while len(self.up) and len(self.up[-1].up) >= len(self.up):  # 2, 4, 8, ... letters back
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def back(self, steps: int) -> Trail:
        """The list without its last letters."""
        node = self
        while steps:
            jump = steps.bit_length() - 1
            node, steps = node.up[jump], steps - (1 << jump)
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.up:
            found.append(node.letter)
            node = node.up[0]
        return "".join(reversed(found))


def _alike(a: Trail, b: Trail) -> bool:
    """Whether two lists of equal length are the same, letter by letter back to where they share their nodes."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def precedes(a: Trail, b: Trail) -> bool:
    """Whether ``a`` comes before ``b`` in alphabetical order."""
    x, y = a.back(max(0, a.length - b.length)), b.back(max(0, b.length - a.length))
    if x.hash == y.hash and _alike(x, y):
        return a.length < b.length
    for jump in range(len(x.up) - 1, -1, -1):  # back to the first letter that differs
        if jump < len(x.up) and x.up[jump].hash != y.up[jump].hash:
            x, y = x.up[jump], y.up[jump]
    if x.letter != y.letter and _alike(x.up[0], y.up[0]):
        return x.letter < y.letter
    return a.letters() < b.letters()  # different letters had equal hashes


class Arc(NamedTuple):
    """A way from one state to another: its cost and its letters."""

    source: int
    target: int
    cost: int
    letters: str


_ARCS: dict[str, list[Arc]] = {}


def turn_arcs(turn: str) -> list[Arc]:
    """The best way between any two states that consumes one turn, insertions before it included."""
    if turn not in _ARCS:
        _ARCS[turn] = _find_arcs(turn)
    return _ARCS[turn]


def _find_arcs(turn: str) -> list[Arc]:
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for source in range(4):
        state = source
        for inserted in range(3):
            ways = [(state, DELETE, "D")]
            if turn != "-":
                extra = CUT_OFF if turn.isupper() else 0
                ways.append((_DUE[state], RELABEL + extra, "R"))
                if state in _KEPT[turn.lower()]:
                    ways.append((_KEPT[turn.lower()][state], extra, "K"))
            for target, cost, letter in ways:
                way = inserted * INSERT + cost, "I" * inserted + letter
                best[source, target] = min(way, best.get((source, target), way))
            state = _DUE[state]
    return [Arc(*ends, *way) for ends, way in sorted(best.items())]


def cheapest(source: int, steps: Iterable[list[Arc]]) -> dict[int, tuple[int, Trail]]:
    """The cheapest, then alphabetically least, way through all steps to each state that can be reached."""
    known = {source: (0, Trail("", None))}
    for arcs in steps:
        after: dict[int, tuple[int, Trail]] = {}
        for arc in arcs:
            if arc.source not in known:
                continue
            cost, trail = known[arc.source]
            cost += arc.cost
            best = after.get(arc.target)
            if best and cost > best[0]:
                continue
            for letter in arc.letters:
                trail = Trail(letter, trail)
            if not best or cost < best[0] or precedes(trail, best[1]):
                after[arc.target] = cost, trail
        known = after
    return known


def finish(known: dict[int, tuple[int, Trail]]) -> tuple[int, int, Trail]:
    """State, cost and trail of the best end, with turns inserted where the order is unfinished."""
    best = None
    for end, (cost, trail) in known.items():
        state = end
        while state in (SYSTEM, ASKED):
            state, cost, trail = _DUE[state], cost + INSERT, Trail("I", trail)
        if not best or cost < best[1] or (cost == best[1] and precedes(trail, best[2])):
            best = end, cost, trail
    return best


def plan(source: int, turns: str, letters: str) -> str:
    """The edits with their roles: K and D as they are, u or a for a new role, U or A for an inserted turn."""
    state, at, out = source, 0, []
    for letter in letters:
        if letter in "RI":
            state = _DUE[state]
            out.append({"R": {ASKED: "u", PAIRED: "a"}, "I": {ASKED: "U", PAIRED: "A"}}[letter][state])
        else:
            state = _KEPT[turns[at].lower()][state] if letter == "K" else state
            out.append(letter)
        at += letter != "I"
    return "".join(out)


def repair_turns(turns: str) -> tuple[int, str]:
    """Cost and plan of the best edits of a whole conversation."""
    _, cost, trail = finish(cheapest(NOTHING, map(turn_arcs, turns)))
    return cost, plan(NOTHING, turns, trail.letters())


def repair_part(turns: str) -> list[tuple[int, int, int, int, str]]:
    """The best edits of a part of a conversation between all states: source, target, cost, rank, plan.

    Ranks order the edits' letters. No edits of a part begin with other ones of the same part, since all consume the same
    turns and end with one, so edits of several parts in a row are ordered by their ranks.
    """
    found = [(source, target, cost, trail.letters()) for source in range(4)
             for target, (cost, trail) in cheapest(source, map(turn_arcs, turns)).items()]
    rank = {letters: k for k, letters in enumerate(sorted({f[3] for f in found}))}
    return [(source, target, cost, rank[letters], plan(source, turns, letters)) for source, target, cost, letters in found]
