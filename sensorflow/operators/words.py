"""Word tokens and counts over tables of text lines.

A line splits into tokens at every single space; trailing empty tokens are dropped, inner and
leading ones are the word ``''``. Words are exact text: case, punctuation, tabs, carriage
returns and Unicode forms are kept as they are.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sensorflow.functions.text import split_dropping_trailing
from sensorflow.operators.prefix import Running, bucket_by_width, running

#: Lines per bucket of the running word count: bounds the tokens one window task sorts.
DEFAULT_LINES_PER_BUCKET = 1 << 12


def tokens(lines: DataFrame, key: str = "line_id", line: str = "line") -> DataFrame:
    """``(key, pos, word)``: one row per token with its 0-based position in the line."""
    return lines.select(
        key, F.posexplode(split_dropping_trailing(F.col(line), " ")).alias("pos", "word")
    )


def word_counts(token_rows: DataFrame, word: str = "word") -> DataFrame:
    """``(word, n)``: tokens per distinct word, aggregated partially before the shuffle."""
    return token_rows.groupBy(word).agg(F.count(F.lit(1)).alias("n"))


def running_word_counts(
    token_rows: DataFrame, key: str = "line_id", word: str = "word",
    lines_per_bucket: int = DEFAULT_LINES_PER_BUCKET,
) -> DataFrame:
    """``(key, pos, word, n)``: occurrences of each token's word so far, in (key, pos) order.

    The count runs per word in line order with the skew-safe prefix scan, so a word that makes
    up a large share of all tokens is counted by many tasks.
    """
    return running(
        token_rows, [word], [key, "pos"], bucket_by_width(key, lines_per_bucket),
        [Running("n", "count", F.lit(1))],
    ).select(key, "pos", word, "n")


def approx_distinct_words(
    token_rows: DataFrame, word: str = "word", relative_sd: float = 0.004
) -> DataFrame:
    """One row: ``distinct_words`` (HyperLogLog++ estimate) and the exact ``tokens`` count."""
    return token_rows.agg(
        F.approx_count_distinct(word, relative_sd).alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def frequent_words(
    token_rows: DataFrame, share: float = 0.01, word: str = "word",
) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with approximate counts ``est_n``.

    One pass builds a frequent-items sketch per task and merges them, so no per-word shuffle
    happens. The sketch tracks ``100 / share`` words, which keeps its error below ``share / 20`` of
    the token count (Spark allows a million words, so ``share`` is at least 0.0001); the report
    threshold sits that margin below ``share``, so every word at or above ``share`` is reported
    and none under half of it is.
    """
    if share < 0.0001:
        raise ValueError("share must be at least 0.0001")
    top, tracked = int(2 / share), int(100 / share)
    summary = token_rows.agg(
        F.count(F.lit(1)).alias("__total"),
        F.expr(f"approx_top_k(`{word}`, {top}, {tracked})").alias("__top"),
    )
    items = summary.select("__total", F.inline("__top"))
    item_col, count_col = items.columns[1], items.columns[2]
    margin = share / 20
    return items.where(
        F.col(count_col) >= F.col("__total") * F.lit(share - margin)
    ).select(F.col(item_col).alias("word"), F.col(count_col).cast("bigint").alias("est_n"))


def file_keywords(lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` words per file that are frequent in it and rare in the other files.

    ``(file_name, rank, word, n, files, score)``: a word's count in the file times the logarithm
    of all files over those holding the word. Words of every file score 0 and are left out; equal
    scores go by word.
    """
    all_files = lines.select("file_name").distinct().count()
    counts = tokens(lines, "file_name").where("word <> ''").groupBy("file_name", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("n") * F.log(F.lit(all_files) / F.col("files")), 6)
    best_first = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return (
        counts.join(holding.where(F.col("files") < all_files), "word")
        .withColumn("score", score)
        .where("score > 0")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= top)
        .select("file_name", "rank", "word", "n", "files", "score")
    )


@F.pandas_udf(StringType())
def _folded_form(lines: pd.Series) -> pd.Series:
    return lines.map(lambda line: unicodedata.normalize("NFKC", line).casefold(), na_action="ignore")


def search_terms(line: Column) -> Column:
    """The terms of a line: its tokens in one spelling, without case and outer punctuation.

    The line is taken in Unicode form NFKC and case-folded, and split at white space. A token loses
    what stands before its first letter or digit and after its last letter, digit or combining mark;
    tokens without a letter or digit have no term. Only lines beyond ASCII are sent to Python.
    """
    plain = line.rlike(r"\A[\x00-\x7F]*\z")
    folded = F.when(plain, F.lower(line)).otherwise(_folded_form(F.when(~plain, line)))
    core = F.transform(
        F.split(folded, r"[\x09-\x0D\x20]+"),
        lambda token: F.regexp_replace(token, r"\A[^\p{L}\p{N}]+|[^\p{L}\p{N}\p{M}]+\z", ""),
    )
    return F.filter(core, lambda term: term != "")


def word_index(lines: DataFrame) -> DataFrame:
    """``(term, file_name, n, lines)``: how often and in which lines each file holds each term.

    Occurrences are counted per line first, so a frequent term is aggregated before it is gathered.
    """
    found = lines.select("file_name", "line_no", F.explode(search_terms(F.col("line"))).alias("term"))
    per_line = found.groupBy("term", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    places = F.sort_array(F.collect_list("line_no"))
    return per_line.groupBy("term", "file_name").agg(F.sum("n").alias("n"), places.alias("lines"))
