"""Regular expressions compiled into one deterministic automaton with transition arrays.

Several expressions are compiled together: the parts of each become a nondeterministic automaton,
subset construction makes all of them one deterministic automaton, and minimisation merges the
states that no text can tell apart. The result answers for every position of a text which of the
expressions match there, at one array look-up for each byte.

Expressions may hold literal characters, classes ``[...]`` with ranges and ``^``, ``.``, groups,
``|``, ``?``, ``*``, ``+``, ``{m}``, ``{m,}``, ``{m,n}`` and escapes ``\\x20``, ``\\d``, ``\\w``,
``\\s`` or ``\\`` before a sign. They work on bytes; every character beyond ASCII is the byte 0x80.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

BEYOND_ASCII = 0x80
ALPHABET = 256

_DIGITS = frozenset(string.digits.encode())
_SHORTHAND = {
    "d": _DIGITS,
    "w": _DIGITS | frozenset(string.ascii_letters.encode()) | {ord("_")},
    "s": frozenset(b" \t\n\r\f\v"),
    "n": frozenset(b"\n"),
    "t": frozenset(b"\t"),
    "r": frozenset(b"\r"),
}


class _Parser:
    """Turns an expression into nested tuples: ``("set", bytes)``, ``("all", parts)``,
    ``("any", parts)`` and ``("repeat", part, least, most)``."""

    def __init__(self, pattern: str, any_case: bool):
        self.pattern, self.at, self.any_case = pattern, 0, any_case

    def parse(self) -> tuple:
        tree = self._choice()
        if self.at < len(self.pattern):
            raise ValueError(f"unexpected {self.pattern[self.at]!r} at {self.at} of {self.pattern!r}")
        return tree

    def _next(self, expected: str = "") -> str:
        sign = self.pattern[self.at : self.at + 1]
        if not sign or (expected and sign != expected):
            raise ValueError(f"{expected or 'more'} expected at {self.at} of {self.pattern!r}")
        self.at += 1
        return sign

    def _is(self, signs: str) -> bool:
        return self.at < len(self.pattern) and self.pattern[self.at] in signs

    def _choice(self) -> tuple:
        parts = [self._sequence()]
        while self._is("|"):
            self.at += 1
            parts.append(self._sequence())
        return ("any", parts) if len(parts) > 1 else parts[0]

    def _sequence(self) -> tuple:
        parts = []
        while self.at < len(self.pattern) and not self._is("|)"):
            parts.append(self._repeated(self._item()))
        return ("all", parts)

    def _repeated(self, item: tuple) -> tuple:
        while self._is("?*+{"):
            sign = self._next()
            if sign != "{":
                item = ("repeat", item, int(sign == "+"), 1 if sign == "?" else None)
                continue
            least, comma, most = self.pattern[self.at : self.pattern.index("}", self.at)].partition(",")
            self.at = self.pattern.index("}", self.at) + 1
            item = ("repeat", item, int(least), int(most) if most else None if comma else int(least))
        return item

    def _item(self) -> tuple:
        sign = self._next()
        if sign == "(":
            tree = self._choice()
            self._next(")")
            return tree
        if sign == "[":
            return ("set", self._class())
        if sign == ".":
            return ("set", frozenset(range(ALPHABET)) - {ord("\n")})
        return ("set", self._cased(self._escaped() if sign == "\\" else frozenset([self._byte(sign)])))

    def _class(self) -> frozenset:
        negated = self._is("^")
        self.at += negated
        found: set[int] = set()
        while not found or not self._is("]"):
            sign = self._next()
            one = self._escaped() if sign == "\\" else frozenset([self._byte(sign)])
            if len(one) == 1 and self._is("-") and self.pattern[self.at + 1 : self.at + 2] != "]":
                self._next("-")
                sign = self._next()
                last = self._escaped() if sign == "\\" else frozenset([self._byte(sign)])
                one = frozenset(range(min(one), max(last) + 1))
            found |= one
        self._next("]")
        named = self._cased(frozenset(found))
        return frozenset(range(ALPHABET)) - named if negated else named

    def _escaped(self) -> frozenset:
        sign = self._next()
        if sign == "x":
            self.at += 2
            return frozenset([int(self.pattern[self.at - 2 : self.at], 16)])
        return _SHORTHAND.get(sign) or frozenset([self._byte(sign)])

    def _byte(self, sign: str) -> int:
        return ord(sign) if sign.isascii() else BEYOND_ASCII

    def _cased(self, found: frozenset) -> frozenset:
        if not self.any_case:
            return found
        letters = bytes(found)
        return frozenset(letters.lower() + letters.upper())


class _Steps:
    """A nondeterministic automaton: byte sets that lead on, and free steps."""

    def __init__(self):
        self.on: list[tuple[frozenset, int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.on.append(None)
        self.free.append([])
        return len(self.on) - 1

    def add(self, tree: tuple, start: int, backwards: bool) -> int:
        """Add an expression from ``start`` on; returns the state that it ends in."""
        kind, what = tree[0], tree[1]
        if kind == "set":
            end = self.state()
            begin = self.state()
            self.free[start].append(begin)
            self.on[begin] = (what, end)
            return end
        if kind == "all":
            for part in reversed(what) if backwards else what:
                start = self.add(part, start, backwards)
            return start
        if kind == "any":
            end = self.state()
            for part in what:
                self.free[self.add(part, start, backwards)].append(end)
            return end
        least, most = tree[2:]
        for _ in range(least):
            start = self.add(what, start, backwards)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(what, loop, backwards)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(most - least):
            start = self.add(what, start, backwards)
            self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset:
        found, left = set(states), list(states)
        while left:
            for nxt in self.free[left.pop()]:
                if nxt not in found:
                    found.add(nxt)
                    left.append(nxt)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``step[state + byte]`` is the next state; states are multiples of 256.

    States from ``matching`` on have a match, ``matches[state]`` names the expressions by number.
    No match can follow in state ``dead``.
    """

    step: list[int]
    start: int
    matching: int
    matches: dict[int, tuple[int, ...]]
    dead: int


def compile_patterns(
    patterns: Sequence[str], any_case: Sequence[bool], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """One automaton for all ``patterns``.

    It tells which of them match the text read so far as a whole, or with ``anywhere`` which match
    some last part of it. ``backwards`` is for texts read from their end.
    """
    steps = _Steps()
    start = steps.state()
    ends = {}
    for number, (pattern, either) in enumerate(zip(patterns, any_case, strict=True)):
        ends[steps.add(_Parser(pattern, either).parse(), start, backwards)] = number
    # An end may lead on into a loop of its own; a state set matches if it holds the end itself.
    sets = [on[0] for on in steps.on if on]
    alike = defaultdict(list)
    for byte in range(ALPHABET):
        alike[tuple(byte in s for s in sets)].append(byte)
    classes = list(alike.values())

    first = steps.closure([start])
    number_of, rows, waiting = {first: 0}, [], [first]
    for states in waiting:
        row = []
        for same in classes:
            reached = {steps.on[s][1] for s in states if steps.on[s] and same[0] in steps.on[s][0]}
            nxt = steps.closure(reached | {start} if anywhere else reached)
            if nxt not in number_of:
                number_of[nxt] = len(number_of)
                waiting.append(nxt)
            row.append(number_of[nxt])
        rows.append(row)
    found = [tuple(sorted({ends[s] for s in states if s in ends})) for states in waiting]
    return _arrays(*_minimal(rows, found), classes)


def _minimal(rows: list[list[int]], found: list[tuple]) -> tuple[list[list[int]], list[tuple]]:
    """Merge states with the same matches whose next states are merged as well."""
    names: dict = {}
    group = [names.setdefault(f, len(names)) for f in found]
    while True:
        finer: dict = {}
        split = [finer.setdefault((g, *(group[n] for n in row)), len(finer)) for g, row in zip(group, rows, strict=True)]
        if len(finer) == len(set(group)):
            break
        group = split
    kept: dict = {}
    for state, g in enumerate(group):
        kept.setdefault(g, state)
    place = {g: i for i, g in enumerate(kept)}  # the first state stays first
    return [[place[group[n]] for n in rows[s]] for s in kept.values()], [found[s] for s in kept.values()]


def _arrays(rows: list[list[int]], found: list[tuple], classes: list[list[int]]) -> Automaton:
    """Spread classes over bytes, with the states that match at the end."""
    order = sorted(range(len(rows)), key=lambda s: bool(found[s]))
    place = {s: ALPHABET * i for i, s in enumerate(order)}
    step = [0] * (ALPHABET * len(rows))
    for s, row in enumerate(rows):
        for same, nxt in zip(classes, row, strict=True):
            for byte in same:
                step[place[s] + byte] = place[nxt]
    dead = [place[s] for s, row in enumerate(rows) if not found[s] and set(row) == {s}]
    matching = ALPHABET * sum(not f for f in found)
    return Automaton(step, place[0], matching, {place[s]: f for s, f in enumerate(found) if f}, dead[0] if dead else -1)
