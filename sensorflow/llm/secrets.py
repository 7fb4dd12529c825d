"""Find secrets in texts: credentials, keys and tokens, with their places.

All rules are compiled into one deterministic automaton (``automaton``). It reads a text once,
from its end, and so learns for every position which rules have a match that begins there. Each
rule then takes its matches from left to right, every one as long as possible and none beginning
within the one before.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from sensorflow.llm.automaton import BEYOND_ASCII, Automaton, compile_patterns


@dataclass(frozen=True)
class Rule:
    """``before`` and ``secret`` are expressions that match one after the other.

    A match counts if its secret has ``least`` characters; the secret begins after the longest
    possible ``before``. A match that is too short still hides others that begin within it.
    """

    kind: str
    secret: str
    before: str = ""
    least: int = 1
    any_case: bool = False


#: What secrets look like. The hexadecimal rule has its length in the expression, since nearly
#: every word has a letter from a to f.
RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        before=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        least=6,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", least=100),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
)


_STATE_BITS = 32


def _beyond_ascii(error: UnicodeEncodeError) -> tuple[bytes, int]:
    return bytes([BEYOND_ASCII]) * (error.end - error.start), error.end


codecs.register_error("beyond_ascii", _beyond_ascii)


class Scanner:
    """The automata of a set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        whole = [f"({r.before})({r.secret})" for r in rules]
        self.starts = compile_patterns(whole, [r.any_case for r in rules], anywhere=True, backwards=True)
        self.ends = [compile_patterns([w, f"({r.before})"], [r.any_case] * 2) for w, r in zip(whole, rules, strict=True)]

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """Start, rule number and end of every secret, in this order; places count characters."""
        data = (text or "").encode("ascii", "beyond_ascii")
        step, matching, state = self.starts.step, self.starts.matching, self.starts.start
        begins = array("q")  # distance from the end and state, packed: a text may be one long key
        for at, byte in enumerate(data[::-1], 1):
            state = step[state + byte]
            if state >= matching:
                begins.append(at << _STATE_BITS | state)
        found, free = [], [0] * len(self.rules)
        for packed in reversed(begins):
            start = len(data) - (packed >> _STATE_BITS)
            for number in self.starts.matches[packed & (1 << _STATE_BITS) - 1]:
                if start >= free[number]:
                    secret, free[number] = _longest(self.ends[number], data, start)
                    if free[number] - secret >= self.rules[number].least:
                        found.append((start, number, free[number]))
        return found


def _longest(ends: Automaton, data: bytes, start: int) -> tuple[int, int]:
    """Where the secret begins and ends of the longest match from ``start`` on."""
    state, secret, end = ends.start, start, start
    for at in range(start, len(data)):
        state = ends.step[state + data[at]]
        if state == ends.dead:
            break
        if state >= ends.matching:
            matches = ends.matches[state]
            if 1 in matches:
                secret = at + 1
            if 0 in matches:
                end = at + 1
    return secret, end


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: an array of ``kind``, ``start`` and ``end``.

    Places count characters from 0, ``end`` is the first one after the secret. The array is sorted
    by start, then by the order of the rules; different rules may report the same place. Null and
    empty texts have an empty array. Texts are scanned whole, whatever their length. Repeated rows
    stay, and an input column named ``secrets`` is replaced.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(tuple(rules)))

    @pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def secrets(texts: pd.Series) -> pd.Series:
        scan = scanner.value
        return pd.Series([[(scan.rules[n].kind, start, end) for start, n, end in scan.spans(t)] for t in texts], dtype=object)

    return docs.withColumn("secrets", secrets(text_col))
