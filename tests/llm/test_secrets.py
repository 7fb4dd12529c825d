import hashlib
import random
import re

import pytest

from sensorflow.llm import queries, secrets
from sensorflow.llm.automaton import compile_patterns

# All keys and passwords in this file are made up for the tests.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
PLAIN = [
    ("assign", ASSIGN, lambda m: len(m[2]) >= 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]
PARTS = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", '"', "'", " ", ":", "=", "AKIA", "ABCD1234", "to", "ken"]
PARTS += ["0123456789abcdef", "deadbeef", "\n", "x", "-", "a", "F", "\u017fecret", "\u65e5\u672c", "\U0001f600", "\x80", ""]


def plain_spans(text):
    found = [(m.start(), k, m.end()) for k, (_, p, long) in enumerate(PLAIN) for m in p.finditer(text or "") if long(m)]
    return [(PLAIN[k][0], start, end) for start, k, end in sorted(found)]


def random_texts(count):
    rng = random.Random(4)
    return ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(count)]


def test_scanner_finds_what_each_expression_finds_alone():
    scanner = secrets.Scanner(secrets.RULES)
    texts = random_texts(5000) + ["f" * 100_000, "token=" * 5000, "secret: token: abcdefgh"]
    for text in texts:
        found = [(secrets.RULES[n].kind, start, end) for start, n, end in scanner.spans(text) if n < len(PLAIN)]
        assert found == plain_spans(text), text
    assert sum(map(len, map(plain_spans, texts))) > 500


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[^ab]{2,3}c", "x{2}|x{4,}", r"\d+\.\w?", ".[]a-c-]", "(ab?){1,2}c", r"\x41\+"])
def test_automaton_agrees_with_regular_expressions(pattern):
    rng = random.Random(pattern)
    whole = compile_patterns([pattern, "a"], [False, False])
    for _ in range(3000):
        text = "".join(rng.choices("abcdex1.]-A+ ", k=rng.randrange(1, 7)))
        state = whole.start
        for byte in text.encode():
            state = whole.step[state + byte]
        expected = [n for n, p in enumerate((pattern, "a")) if re.fullmatch(p, text)]
        assert list(whole.matches.get(state, ())) == expected, text


def test_equivalent_expressions_have_automata_of_one_size():
    sizes = [len(compile_patterns([p], [False]).step) for p in ("(a|b)*abb", "(b|a)*ab(b|b)", "([ab]*a)bb|[ab]*abb")]
    assert len(set(sizes)) == 1


def test_other_kinds_of_secrets():
    key = "-----BEGIN RSA PRIVATE KEY-----\n" + "Ab1+" * 20 + "\n"
    texts = {"private_key": key, "code_host": "ghp_" + "x1Y2" * 9, "chat": "xoxb-123456789012-abc", "signed_token": "eyJhbGci.eyJzdWIi." + "s" * 30}
    scanner = secrets.Scanner(secrets.RULES)
    for kind, text in texts.items():
        assert [(secrets.RULES[n].kind, start, end) for start, n, end in scanner.spans(f"é {text}")] == [(kind, 2, 2 + len(text))]
    assert scanner.spans("Our secret is a token of trust. The password changes: daily.") == []


def test_every_row_keeps_its_columns(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "token=abcdef", "y"), (None, "token=abcdef", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = secrets.find_secrets(docs)
    assert got.columns == docs.columns
    assert sorted(len(r.secrets) for r in got.collect()) == [0, 0, 1, 1]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_query_reports_counts_digest_and_places(spark, scratch):
    texts = [None, *random_texts(300)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in queries.document_secrets(spark, scratch).collect():
        spans = plain_spans(texts[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == kind for s in spans) for kind, _, _ in PLAIN]
        assert r.spans == listed
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
