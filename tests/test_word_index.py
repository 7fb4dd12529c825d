import os
import re
import unicodedata
from collections import defaultdict

from sensorflow.plans import words
from sensorflow.sources.tables import TEXT_LINES, read_table


def _index(rows):
    """The index of (file_name, line_no, line) rows, character by character."""
    found = defaultdict(list)
    for name, number, line in rows:
        for token in re.split(r"[\t-\r ]+", unicodedata.normalize("NFKC", line or "").casefold()):
            kinds = [unicodedata.category(c)[0] for c in token]
            starts = [i for i, kind in enumerate(kinds) if kind in "LN"]
            if starts:
                end = max(i for i, kind in enumerate(kinds) if kind in "LNM")
                found[token[starts[0] : end + 1], name].append(number)
    return {key: (len(numbers), sorted(set(numbers))) for key, numbers in found.items()}


def _rows(index):
    return {(r.term, r.file_name): (r.n, r.lines) for r in index.collect()}


def test_index_equals_a_plain_one(spark, sf001):
    lines = read_table(spark, sf001, "word_lines").select("file_name", "line_no", "line").collect()
    assert _rows(words.word_index_job(spark, sf001)) == _index(lines)


def test_spellings_meet_and_lookups_find_them(spark, scratch):
    # Lines made up for this test: composed and decomposed accents, full-width letters, a sharp s,
    # words in other scripts with combining marks, and tokens without a letter.
    lines = [
        "Café, tea", "cafe CAFÉ!", "café ́x", "ＴＥＡ (tea)", "Straße STRASSE", "-- … !", "", None,
        "İstanbul की ‘की’", "a b a\tb", "don't",
    ]
    path, out = os.path.join(scratch, "lines"), os.path.join(scratch, "index")
    spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines, 1)], TEXT_LINES).write.parquet(path)
    for _ in range(2):
        words.run_word_index_job(spark, path, out)
    got = _rows(spark.read.parquet(out))
    assert got == _index([("f", i, line) for i, line in enumerate(lines, 1)])
    assert got["café", "f"] == (3, [1, 2, 3]) and got["tea", "f"] == (3, [1, 4])
    found = words.look_up(spark, out, ["CAFÉ?", "strasse", "absent"])
    assert {r.term for r in found.collect()} == {"café", "strasse"}
    assert "In(term" in found._jdf.queryExecution().executedPlan().toString()
    assert words.look_up(spark, out, ["!"]).count() == 0
