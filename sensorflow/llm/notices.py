"""Short license notices: a phrase such as "licensed under", and the name of a license.

This finds licenses that a text names, to filter a corpus by license. Whole license texts and
reworded notices are found by :mod:`sensorflow.llm.licenses`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.udfs import expand

LEADS = ["licensed under", "released under", "SPDX-License-Identifier:"]

_GNU = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]
_IDENTIFIERS = [
    "MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "EUPL-1.2", "CC0-1.0",
    "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", *[name + form for name in _GNU for form in ("", "-only", "-or-later")],
]
#: What a license may be called, and its identifier.
NAMES = {name: name for name in _IDENTIFIERS} | {
    "MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
    "GNU General Public License, version 2": "GPL-2.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "CC BY 4.0": "CC-BY-4.0",
    "CC BY-SA 4.0": "CC-BY-SA-4.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
}

_SPACE = r"(?u:\s+)"
_LETTER_OR_DIGIT = r"(?u:[^\W_])"


def _any_of(phrases: list[str]) -> str:
    """A pattern of the phrases, the longest first, with any white space for their spaces."""
    return "|".join(_SPACE.join(map(re.escape, p.split())) for p in sorted(phrases, key=len, reverse=True))


def find_notices(docs: DataFrame, leads: list[str] = LEADS, names: dict[str, str] = NAMES) -> DataFrame:
    """``(doc_id, license, start, end, wording)`` for every notice in the whole texts of ``docs``.

    A notice is a lead, optionally "the", and a name, in whatever ASCII case and white space; the
    longest name that fits counts. ``start`` and ``end`` count code points from 0, ``end`` exclusive.
    Null and empty texts have no notice, a repeated row has its notices again, and other columns are
    ignored. Only texts with the first word of a lead are sent to Python.
    """
    notice = re.compile(
        rf"(?<!{_LETTER_OR_DIGIT})(?:{_any_of(leads)}){_SPACE}(?:the{_SPACE})?({_any_of(list(names))})(?!{_LETTER_OR_DIGIT}|[-+])",
        re.ASCII | re.IGNORECASE,
    )
    identifiers = {name.lower(): identifier for name, identifier in names.items()}

    def notices(text: str) -> Iterator[tuple]:
        for found in notice.finditer(text):
            yield identifiers[" ".join(found[1].lower().split())], found.start(), found.end(), found[0]

    begins = "|".join(sorted({re.escape(lead.split()[0]) for lead in leads}))
    likely = docs.select("doc_id", "text").where(F.col("text").rlike(f"(?i){begins}"))
    return expand(likely, notices, ["text"], "license string, start long, end long, wording string").drop("text")
