"""Word jobs over text lines: tokens, batch counts, running counts and sketches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.udfs import expand
from sensorflow.operators import words
from sensorflow.session import fresh_dir, prepare
from sensorflow.sinks.files import write_parquet
from sensorflow.sources.tables import read_table, table_path
from sensorflow.sources.text import read_text_lines

_TOKENS = """
WITH split AS (
  SELECT line_id,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS parts
  FROM word_lines),
tokens AS (
  SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS word
  FROM split, LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i))
"""

WORD_TOKENS_SQL = _TOKENS + "SELECT line_id, pos, word, 1 AS one FROM tokens"

BATCH_WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS n FROM tokens GROUP BY word"

RUNNING_WORD_COUNT_SQL = _TOKENS + """
SELECT line_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n
FROM tokens
"""

FILE_KEYWORDS_SQL = _TOKENS + """,
counts AS (
  SELECT file_name, word, count(*) AS n FROM tokens JOIN word_lines USING (line_id)
  WHERE word <> '' GROUP BY file_name, word),
scored AS (
  SELECT *, round(n * ln((SELECT count(DISTINCT file_name) FROM word_lines) / files), 6) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM counts)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank
  FROM scored WHERE score > 0)
SELECT file_name, rank, word, n, files, score FROM ranked WHERE rank <= 10
"""

LINE_SENTENCES_SQL = r"""
WITH pieces AS (
  SELECT line_id, list_filter(list_transform(
    string_split(regexp_replace(line, '([.!?…])[\x09-\x0D ]+', '\1' || chr(1), 'g'), chr(1)),
    lambda p: regexp_replace(p, '^[\x09-\x0D ]+|[\x09-\x0D ]+$', '', 'g')), lambda p: p <> '') AS found
  FROM word_lines)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, found[i] AS sentence
FROM pieces, LATERAL (SELECT unnest(range(1, len(found) + 1)) AS i)
"""

_WHITE = "\t\n\v\f\r "
_SENTENCE_END = re.compile(rf"(?<=[.!?…])[{_WHITE}]+")


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return words.tokens(read_table(spark, folder, "word_lines"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word token with its position, and the constant one."""
    return _tokens(spark, folder).select("line_id", "pos", "word", F.lit(1).alias("one"))


def count_words(lines: DataFrame, output_path: str | None = None) -> DataFrame:
    """Word counts of a lines table, written to ``output_path`` when given."""
    counts = words.word_counts(words.tokens(lines))
    if output_path:
        write_parquet(counts, output_path)
    return counts


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count the words of a folder of text files and write one row per word."""
    prepare(spark)
    count_words(read_text_lines(spark, input_path), output_path)


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Run the word count over the word lines table and return the written counts."""
    prepare(spark)
    out = fresh_dir(spark, "batch_word_count")
    count_words(read_table(spark, folder, "word_lines"), out)
    return spark.read.parquet(out)


def running_word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each token's word in line order, computed as one batch job."""
    return words.running_word_counts(_tokens(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words and the exact number of tokens."""
    return words.approx_distinct_words(_tokens(spark, folder))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that make up at least 1% of all tokens, with approximate counts."""
    return words.frequent_words(_tokens(spark, folder), share=0.01)


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best characterise each text file."""
    prepare(spark)
    return words.file_keywords(read_table(spark, folder, "word_lines"))


def sentences(line: str) -> Iterable[str]:
    """Pieces that end after full stops, question or exclamation marks before white space."""
    return filter(None, (piece.strip(_WHITE) for piece in _SENTENCE_END.split(line)))


def split_lines(lines: DataFrame, rule: Callable[[str], Iterable[str]] = sentences) -> DataFrame:
    """``(line_id, pos, sentence)`` for every piece that ``rule`` gives for a line, in its order."""
    return expand(lines.select("line_id", "line"), lambda line: enumerate(rule(line)), ["line"], "pos int, sentence string").drop("line")


def line_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """The sentences of each text line."""
    return split_lines(read_table(prepare(spark), folder, "word_lines"))


def run_word_index_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Index the text lines at ``input_path`` by word, replacing an earlier index.

    The index is sorted by term over all its files, so a lookup reads only the parts that hold its words.
    """
    index = words.word_index(prepare(spark).read.parquet(input_path))
    write_parquet(index.repartitionByRange("term", "file_name").sortWithinPartitions("term", "file_name"), output_path)


def look_up(spark: SparkSession, index_path: str, wanted: list[str]) -> DataFrame:
    """The index entries of the ``wanted`` words, in whatever case or with punctuation."""
    asked = spark.createDataFrame([(word,) for word in wanted], "word string")
    terms = {term for row in asked.select(words.search_terms(F.col("word"))).collect() for term in row[0] or []}
    return spark.read.parquet(index_path).where(F.col("term").isin(*terms))


def word_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Index the word lines table and return the written index."""
    out = fresh_dir(spark, "word_index_job")
    run_word_index_job(spark, table_path(folder, "word_lines"), out)
    return spark.read.parquet(out)
