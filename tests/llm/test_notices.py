from sensorflow.llm.notices import find_notices


def _found(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as license", "1 as start")
    rows = find_notices(docs, **options).collect()
    assert all(texts[r.doc_id][r.start : r.end] == r.wording for r in rows)
    return sorted((r.doc_id, r.start, r.license) for r in rows)


def test_notices_are_found_in_place(spark):
    # Texts made up for this test.
    texts = [
        "SPDX-License-Identifier: MIT", "😀 Licensed under the\n Apache  License,\u00a0Version 2.0.", "released under gpl-3.0-OR-LATER, see",
        "licensed under the MIT License; released under CC BY-SA 4.0", "licensed under the MIT Licensed", "Licensed under GNU General Public License, version 3",
        "x" * 300_000 + " licensed under ISC" * 3000,
    ]
    expected = [(0, 0, "MIT"), (1, 2, "Apache-2.0"), (2, 0, "GPL-3.0-or-later"), (3, 0, "MIT"), (3, 32, "CC-BY-SA-4.0"), (4, 0, "MIT"), (5, 0, "GPL-3.0")]
    assert _found(spark, texts) == expected + [(6, 300_001 + 19 * i, "ISC") for i in range(3000)]


def test_other_texts_have_none(spark):
    texts = [
        None, "", "unlicensed under MIT", "élicensed under MIT", "9licensed under MIT", "licensed under MITRE", "licensed under GPL-3.0+", "licensed under MIT-0",
        "licensed under", "licensed MIT", "SPDX-License-Identifier:MIT", "licenſed under MIT", "licensed under GPL-3.0-or-laterx", "licensed under MITé",
    ]
    assert _found(spark, texts) == []
    assert _found(spark, []) == []


def test_callers_names(spark):
    assert _found(spark, ["under Own Terms 1", "licensed under MIT"], leads=["under"], names={"own terms": "Own"}) == [(0, 0, "Own")]
