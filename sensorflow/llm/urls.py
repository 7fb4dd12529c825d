"""Judge URLs by a list of allow and block rules for hosts and paths.

A rule names a host and the beginning of a path. It fits a URL on that host or a subdomain whose
path begins so. Each distinct URL is expanded into its host suffixes and path prefixes, which are
joined with the rules on the first bits of a digest; the full digest and the exact beginning of
the path then confirm a match, and the longest matching rule decides.

Rules are entered by their path up to its last slash, so the prefixes of a URL end at its slashes
only, and none is longer than the longest rule. URLs are made distinct before they are expanded,
so a host with a third of all pages costs only its distinct paths. Spark sends the rules to every
executor if they are small, and otherwise joins by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a digest that the join compares.
PREFIX_BITS = 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column | str) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """The path from its first slash up to a query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _short(digest: Column | str) -> Column:
    return F.substring(digest, 1, PREFIX_BITS // 4)


def _to_last_slash(path: Column | str) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _expressions(urls: DataFrame, labels: int, slashes: int) -> DataFrame:
    """Each URL with its host suffixes of up to ``labels`` labels and its path prefixes of up to
    ``slashes`` slashes."""
    suffixes = F.expr(
        f"transform(sequence(1, least(size(split(host, '[.]')), {labels})), n -> substring_index(host, '.', -n))"
    )
    prefixes = F.expr(
        f"""transform(sequence(0, least(size(split(path, '/')) - 1, {slashes})),
                      n -> if(n = 0, '', substring_index(path, '/', n) || '/'))"""
    )
    return urls.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has text columns ``host``, ``path`` and ``verdict``. Of the rules that fit, the one
    with the longest host and path together wins, then the one with the longer host, then
    ``block`` over ``allow``. URLs that no rule fits have a null ``rule`` and verdict ``default``.
    Null URLs and those without ``://`` have an empty host and path, which no rule fits. Rules
    with a null or empty host or a null path are ignored. Repeated pages are judged alike. Input
    columns named like a result column are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    rules = rules.where("host != '' and path is not null").select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    )
    longest = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)
    ).first()
    entered = rules.withColumn("entry", _digest(F.col("rule_host"), _to_last_slash("rule_path")))
    placed = pages.withColumn("host", url_host(url_col)).withColumn("path", url_path(url_col))
    expanded = _expressions(placed.select("host", "path").distinct().where("host != ''"), longest[0] or 1, longest[1] or 0)
    full = _digest(F.col("suffix"), F.col("prefix"))
    fits = (
        expanded.withColumn("full", full)
        .join(entered, _short("full") == _short("entry"))
        .where((F.col("full") == F.col("entry")) & F.col("path").startswith(F.col("rule_path")))
    )
    order = F.struct(
        F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("verdict"), "rule_host", "rule_path"
    )
    winners = fits.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), order).alias("winner")
    )
    return placed.join(winners, ["host", "path"], "left").select(
        *[placed[c] for c in pages.columns],
        "host",
        "path",
        F.col("winner.rule").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
