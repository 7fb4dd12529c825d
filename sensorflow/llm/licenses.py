"""Find license notices inside texts by patience alignment with known notices.

Known notices are whole license texts, the headers that licenses ask for, and sentences that name
a license. Where a text may hold one, the words around the place are aligned with the notice:
words that occur once on both sides are paired, the longest increasing run of such pairs anchors
the alignment, and the gaps between anchors are aligned in the same way. The share of the
notice's words that find a partner is its coverage, so a notice with changed, missing or added
words is still found. Words without a partner count against a notice on both sides, so that of
similar licenses the right one is named.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sensorflow.llm.license_notices import known_notices

MIN_COVERAGE = 0.8
#: Notices with more words are looked for by runs of three words, others by a naming word.
_LONG = 60
_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)?")
_SAME = {"licence": "license", "licenced": "licensed", "v": "version"}


@lru_cache(1 << 16)
def _plain(word: str) -> str:
    """The word in lower case, in one spelling: ``v2.0`` is ``2``, ``licence`` is ``license``."""
    word = word.lower()
    version = _VERSION.fullmatch(word)
    return version[1] if version else _SAME.get(word, word)


def words_of(text: str) -> list[str]:
    """Words without punctuation, in one spelling; dots inside version numbers stay."""
    return [_plain(w) for w in _WORD.findall(text)]


@dataclass(frozen=True)
class Notice:
    """A license notice. ``naming`` holds words that tell it from other notices; a text must
    have all of them, in any notice-like surroundings, to match."""

    license: str
    text: str
    naming: tuple[str, ...]
    words: list[str] = field(init=False, compare=False, repr=False)
    runs: dict[tuple[str, ...], int] = field(init=False, compare=False, repr=False)

    def __post_init__(self) -> None:
        words = words_of(self.text)
        object.__setattr__(self, "words", words)
        object.__setattr__(self, "naming", tuple(_plain(w) for w in self.naming))
        if missing := set(self.naming) - set(words):
            raise ValueError(f"{self.license}: naming words not in the notice: {sorted(missing)}")
        runs = list(zip(words, words[1:], words[2:], strict=False)) if len(words) > _LONG else []
        times = Counter(runs)
        object.__setattr__(self, "runs", {r: i for i, r in enumerate(runs) if times[r] == 1})

    @property
    def slack(self) -> int:
        """How many words more than the notice's own are aligned on each side."""
        return 2 + len(self.words) // 4

    def windows(self, words: Sequence[str], places: dict[str, list[int]]) -> Iterator[tuple[int, int]]:
        """Ranges of a text's words that may hold the notice."""
        size, slack = len(self.words), self.slack
        if not self.runs:
            before = self.words.index(self.naming[0])
            for i in places[self.naming[0]]:
                yield max(i - before - slack, 0), i - before + size + slack
            return
        # Where the notice would begin, by each run of words that it shares with the text.
        begins = Counter(
            (j - self.runs[r]) // slack for j, r in enumerate(zip(words, words[1:], words[2:], strict=False)) if r in self.runs
        )
        for part, shared in begins.items():
            if shared >= size // 20:
                yield max((part - 1) * slack, 0), (part + 2) * slack + size


#: Whole license texts, headers and naming sentences, by SPDX identifier.
NOTICES = tuple(Notice(*n) for n in known_notices())


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first number, whose second numbers ascend."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        below.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(b)
            piles.append(i)
        else:
            tops[pile], piles[pile] = b, i
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(pairs[i])
        i = below[i]
    return run[::-1]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Positions of equal words in both sequences, ascending on both sides.

    Gaps without anchors are matched from their ends inwards as far as the words agree.
    """
    found: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        once_a, once_b = _once(a, a0, a1), _once(b, b0, b1)
        anchors = _increasing(sorted((i, once_b[w]) for w, i in once_a.items() if w in once_b))
        if not anchors:
            continue
        found += anchors
        for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)], strict=True):
            gaps.append((i + 1, k, j + 1, m))
    return sorted(found)


def _once(words: Sequence[str], start: int, end: int) -> dict[str, int]:
    """Positions of the words that occur once between ``start`` and ``end``."""
    at: dict[str, int] = {}
    for i in range(start, end):
        at[words[i]] = -1 if words[i] in at else i
    return {w: i for w, i in at.items() if i >= 0}


def _densest(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretch of an alignment without stray pairs far before or after it.

    A pair weighs as much as two words of the text without a partner.
    """
    best, begin, end, weight, since = 0, 0, 0, 0, 0
    for k, (_, j) in enumerate(pairs):
        weight -= j - pairs[k - 1][1] - 1 if k else 0
        if weight <= 0:
            weight, since = 0, k
        weight += 2
        if weight > best:
            best, begin, end = weight, since, k + 1
    return pairs[begin:end]


def notices_in(text: str | None, notices: Sequence[Notice] = NOTICES, min_coverage: float = MIN_COVERAGE) -> Iterator[dict]:
    """Every notice in a text: ``license``, ``coverage``, ``start`` and ``end`` in characters.

    Of notices that overlap, the one is kept that has most aligned words after taking off the
    words without a partner, its own and the text's.
    """
    lowered = (text or "").lower().replace("licence", "license")
    inside = {w: w in lowered for w in {w for n in notices for w in n.naming}}
    possible = [n for n in notices if all(inside[w] for w in n.naming)]
    if not possible:
        return
    spans = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    words = [_plain(text[i:j]) for i, j in spans]
    known = set(words)
    possible = [n for n in possible if known.issuperset(n.naming)]
    places: dict[str, list[int]] = {n.naming[0]: [] for n in possible}
    for i, word in enumerate(words):
        if word in places:
            places[word].append(i)
    found = set()
    for notice in possible:
        size = len(notice.words)
        for start, end in notice.windows(words, places):
            pairs = _densest(align(notice.words, words[start:end]))
            if len(pairs) < min_coverage * size or not {notice.words[p] for p, _ in pairs}.issuperset(notice.naming):
                continue
            first, last = start + pairs[0][1], start + pairs[-1][1]
            foreign = last - first + 1 - len(pairs)
            if foreign <= 2 + (1 - min_coverage) * size:
                found.add((2 * len(pairs) - size - foreign, first, last, len(pairs) / size, notice.license))
    taken: list[tuple[int, int]] = []  # kept places, in order; they never overlap
    for _, first, last, coverage, name in sorted(found, key=lambda f: (-f[0], f[1:])):
        at = bisect_left(taken, (first, last))
        if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or last < taken[at][0]):
            taken.insert(at, (first, last))
            yield {"license": name, "coverage": coverage, "start": spans[first][0], "end": spans[last][1]}


def scan_licenses(
    docs: DataFrame, text_col: str = "text", notices: Sequence[Notice] = NOTICES, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """One row for each license notice found, with the columns of ``docs`` but the text.

    Adds ``license``, ``coverage`` (share of the notice's words), ``start`` and ``end`` (characters
    from 0, end exclusive) and ``notice``, the text between them. Whole texts are searched. Null
    and empty texts have no notice; a text with several has several rows, repeated rows are each
    reported. Input columns named like a result are replaced.
    """
    spans = "array<struct<license string, coverage double, start int, end int>>"

    shared = docs.sparkSession.sparkContext.broadcast(notices)

    @pandas_udf(spans)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([list(notices_in(t, shared.value, min_coverage)) for t in texts])

    results = ["license", "coverage", "start", "end", "notice"]
    kept = [c for c in docs.columns if c != text_col and c not in results]
    hit = F.col("__hit")
    return docs.select(*kept, F.col(text_col).alias("__text"), F.explode(found(text_col)).alias("__hit")).select(
        *kept,
        *[hit[c].alias(c) for c in results[:4]],
        F.substring("__text", hit["start"] + 1, hit["end"] - hit["start"]).alias("notice"),
    )
