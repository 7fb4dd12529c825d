import random
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from sensorflow.llm import licenses
from sensorflow.llm.license_notices import WHOLE_TEXTS
from sensorflow.llm.licenses import NOTICES, align, notices_in


def longest_common(a, b):
    """Length of the longest common subsequence, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_alignment_is_ascending_and_near_the_longest():
    rng = random.Random(7)
    found = longest = 0
    for _ in range(300):
        a = [rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(20))]
        b = [w for w in a if rng.random() > 0.2]
        pairs = align(a, b)
        found, longest = found + len(pairs), longest + longest_common(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False))
        if len(set(a)) == len(a):  # all words are anchors
            assert len(pairs) == len(b)
    assert 0.9 * longest < found <= longest
    assert len(align("the quick brown fox jumps".split(), "oh the quick red fox jumps high".split())) == 4


def test_notices_are_found_where_they_stand():
    for notice in NOTICES:
        text = f"Some words. {notice.text}.\nMore words under the same license of version 2.0 follow, {notice.text.upper()}!"
        found = sorted(notices_in(text), key=lambda f: f["start"])
        assert [f["license"] for f in found] == [notice.license] * 2
        assert text[found[0]["start"] : found[0]["end"]] == notice.text


def test_changed_and_absent_notices():
    assert [f["license"] for f in notices_in("licensed under the new Apache License Version 2.0")] == ["Apache-2.0"]
    for text in (None, "", "The general idea of version 3 at MIT: a license.", "apache 2.0 " * 3, "Licensed under the Apache tree"):
        assert not list(notices_in(text)), text


def test_notice_that_repeats_its_name_is_whole():
    text = "Licensed under the Apache License (Apache-2.0), Version 2.0"
    found = list(notices_in(f"See below. {text}. Thanks."))
    assert [(f["license"], f["coverage"], f["start"], f["end"]) for f in found] == [("Apache-2.0", 1.0, 11, 11 + len(text))]


GPL_HEADER = """
 * This file is part of Example. This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {0}General Public License as published by the Free Software
 * Foundation; either version {1} of the License, or (at your option) any later version."""


@pytest.mark.parametrize(
    ("text", "license_id"),
    [
        (GPL_HEADER.format("", "3"), "GPL-3.0"),
        (GPL_HEADER.format("", "2"), "GPL-2.0"),
        (GPL_HEADER.format("Lesser ", "2.1"), "LGPL-2.1"),
        (GPL_HEADER.format("Affero ", "3"), "AGPL-3.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("You may use it under the terms of the GNU General Public License v2.0.", "GPL-2.0"),
    ],
)
def test_standard_headers(text, license_id):
    assert [f["license"] for f in notices_in(f"Some words. {text} More words.")] == [license_id]


@pytest.mark.parametrize(
    ("text", "license_id"),
    [
        ("SPDX-License-Identifier: MIT", "MIT"),
        ("Licensed under Apache-2.0", "Apache-2.0"),
        ("licensed under GPL-3.0-or-later", "GPL-3.0"),
        ("SPDX-License-Identifier: LGPL-2.1-only", "LGPL-2.1"),
        ("SPDX-License-Identifier: CC-BY-SA-4.0", "CC-BY-SA-4.0"),
        ("MIT licensed", "MIT"),
        ("Licensed under the EUPL, Version 1.2", "EUPL-1.2"),
    ],
)
def test_identifiers(text, license_id):
    found = list(notices_in(f"Some words. {text}. More words."))
    assert [(f["license"], f["start"], f["end"]) for f in found] == [(license_id, 12, 12 + len(text))]


def test_many_notices_in_one_text():
    text = "Released under the MIT License. Some words. " * 4000
    found = sorted((f["start"], f["end"]) for f in notices_in(text))
    assert len(found) == 4000 and all(a[1] < b[0] for a, b in zip(found, found[1:], strict=False))


def test_whole_license_texts_are_one_notice():
    for name in WHOLE_TEXTS:
        text = (files("sensorflow.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")
        words = text.split()
        changed = " ".join(w for i, w in enumerate(words) if i % 25)
        for wording in (text, changed):
            found = list(notices_in(f"Copyright 2020 Someone. All rights reserved.\n\n{wording}\nint main() {{}}"))
            assert [f["license"] for f in found] == [name], name
            assert found[0]["end"] - found[0]["start"] > 0.95 * len(wording)


def test_similar_licenses_keep_their_names():
    for text, name in [
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"),
        ("licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
        ("licensed under the GNU General Public License, version 3", "GPL-3.0"),
    ]:
        assert [f["license"] for f in notices_in(f"Some words. {text}. More words.")] == [name], text
    # A license with the terms of another and a long one of its own is not that other license.
    terms = next(n.text for n in NOTICES if n.license == "BSD-2-Clause" and "Redistributions" in n.text)
    own = " ".join(f"condition{i}" for i in range(60))
    assert not list(notices_in(terms.replace("THIS SOFTWARE IS", f"3. {own}. THIS SOFTWARE IS")))


def test_scan_of_odd_rows(spark):
    mit = "Released under the MIT License"
    rows = [(1, None), (2, ""), (3, mit), (3, mit), (None, "w " * 50_000 + mit), (5, "nothing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("extra"))
    got = licenses.scan_licenses(docs).collect()
    assert sorted((r.doc_id or 0, r.license, r.start, r.notice) for r in got) == [(0, "MIT", 100_000, mit), (3, "MIT", 0, mit), (3, "MIT", 0, mit)]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
