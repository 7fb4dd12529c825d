import random
import re

from sensorflow.llm import urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.Example.com", "/en/", "allow"), ("net", "/es", "block"),
         ("a.net", "", "allow"), ("net", "/es/x?", "block"), (None, "/", "block"), ("", "/", "block"), ("org", None, "block")]


def plain_verdict(url):
    """Host, path, rule and verdict, by trying every rule."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h) + len(p), len(h), v, h.lower(), p) for h, p, v in RULES if h and p is not None
            and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3] + best[4], best[2] if best else "allow"


def test_verdicts_match_trying_every_rule(spark):
    rng = random.Random(1)
    made = ["".join(rng.choice(["http://", "a.", "www.", "example.", "com", "net", "/", "en/", "es/", "x", "?q", "#f", "COM", "É"]) for _ in range(9)) for _ in range(400)]
    fixed = [None, "", "no scheme", "http://com", "http://com/", "x://y.net/es://b.com/", "http://net/es" + "/x" * 5000, "http://" + "a." * 3000 + "net/esx", "http://a.net", "http://b.a.net/es\n/"]
    made += [f"http://{h}{p}" for h in ("example.com", "WWW.example.com", "m.www.example.com", "notexample.com", "x.net") for p in ("", "/", "/en", "/en/", "/en/1?x#y", "/es/1")]
    rows = [(i % 300, u, "old") for i, u in enumerate(fixed + made)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted(map(tuple, urls.judge(pages, rules).collect()), key=repr)
    assert got == sorted(((i, u, *plain_verdict(u)) for i, u, _ in rows), key=repr)
    assert urls.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge(pages, rules.limit(0), default="block").collect()} == {"block"}
