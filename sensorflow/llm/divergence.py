"""Compare the sources of each language by their words.

Every group of documents, one source in one language, gives each word a smoothed share of its
text. Two groups differ by the sum of ``(p - q) ** 2 / (p + q)`` over all words, in integers.

A share depends on a word's count in the group alone, so the sum needs no word-by-word comparison:
it is enough to know how many words have count a in one group and count b in the other. For each
group and count a bitmap marks the words with that count, 64 words to a number. AND and a bit count
give the joint cells of two groups; cells with count zero follow from the totals. Frequent words
are numbered first, so that the long tail of rare words has few counts for each 64 of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.sharding import with_row_numbers
from sensorflow.llm.stored import stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000

#: Terms that a task counts before it sends them on, and bytes of a text that it splits at once.
_HELD_TERMS, _SPLIT_BYTES = 500_000, 1 << 24
#: Letters stay, A-Z in lower case, and all else becomes a space.
_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else ord(" ") for b in range(256))


def _text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lists of bounded length."""
    letters, start = text.translate(_LETTERS), 0
    while start < len(letters):
        end = letters.find(b" ", start + _SPLIT_BYTES)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, summed up as far as memory allows."""
    names = ["lang", "source", "term", "count", "documents"]
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def sums() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in groups.items():
            columns = [pa.repeat(lang, len(counts)), pa.repeat(source, len(counts)), pa.array(counts.keys(), pa.binary())]
            columns += [pa.array(counts.values(), pa.int64()), pa.array(map(documents.__getitem__, counts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)
        groups.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts, documents = groups.setdefault((lang, source), (Counter(), Counter()))
            met: set[bytes] = set()
            for terms in _text_terms(text):
                counts.update(terms)
                met.update(terms)
            documents.update(met)
        if sum(len(counts) for counts, _ in groups.values()) > _HELD_TERMS:
            yield from sums()
    yield from sums()


def term_counts(docs: DataFrame) -> DataFrame:
    """``count`` and ``documents`` of every ``term`` (binary) in each ``lang`` and ``source``."""
    texts = docs.select("lang", "source", F.col("text").cast("binary"))
    parts = texts.mapInArrow(_counted, "lang string, source string, term binary, count long, documents long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed share of a term with ``count`` among ``total``, from 1 to ``SCALE + 1``."""
    of = F.when(F.col(total) + F.col(terms) > 0, (F.col(total) + 2 * F.col(terms)).cast("decimal(20, 0)"))
    parts = (F.lit(count) if isinstance(count, int) else F.col(count)) + 2
    return 1 + F.call_function("div", parts.cast("decimal(20, 0)") * F.lit(SCALE).cast("decimal(10, 0)"), of)


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _np_apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shared_terms(levels: pa.Table) -> pa.Table:
    """For 64 terms, what each pair of groups gains from terms that both of them have.

    A row of ``levels`` is a bitmap of the terms with one share in one group. The gain is the
    terms' distance less what it would be if either group or both had none of them.
    """
    levels = levels.sort_by("group")
    group, bits, share, none = (levels[c].to_numpy() for c in ("group", "bits", "share", "none"))
    bits = bits.view(np.uint64)
    starts = np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(group)]
    found = []
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        joint = np.bitwise_count(bits[start:end, None] & bits[None, end:]).astype(np.int64)
        a, b = np.nonzero(joint)
        terms, a, b = joint[a, b], a + start, b + end
        gain = _np_apart(share[a], share[b]) - _np_apart(share[a], none[b])
        gain += _np_apart(none[a], none[b]) - _np_apart(none[a], share[b])
        others, place = np.unique(group[b], return_inverse=True)
        values = np.zeros(len(others), np.int64)
        np.add.at(values, place, terms * gain)
        found.append((np.full(len(others), group[start]), others, values))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], ["group", "other", "value"])


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for every ordered pair of groups of a language."""
    bit = F.expr("shiftleft(1L, cast(number & 63 as int))")
    word = F.shiftright("number", 6).alias("word")
    levels = stored(
        terms.groupBy(word, "group", "count", "share", "none").agg(F.bit_or(bit).alias("bits")), "term-bitmaps"
    )
    shared = levels.groupBy("word").applyInArrow(_shared_terms, "group long, other long, value long")
    sizes = levels.groupBy("group", "share").agg(F.sum(F.bit_count("bits")).alias("size"))
    others = groups.select("lang", F.col("group").alias("other"), F.col("none").alias("other_none"))
    pairs = groups.select("lang", "group", "none", "terms").join(others, "lang").where(F.col("group") != F.col("other"))
    apart = _apart(F.col("none"), F.col("other_none"))
    # Distance of two groups that had no term at all, and what the terms of the one group add.
    nothing = pairs.select("group", "other", F.coalesce(F.col("terms") * apart, F.lit(0)).alias("value"))
    alone = pairs.join(sizes, "group").select(
        "group", "other", (F.col("size") * (_apart(F.col("share"), F.col("other_none")) - apart)).alias("value")
    )
    both_ways = shared.unionByName(alone)
    return (
        nothing.unionByName(both_ways)
        .unionByName(both_ways.select(F.col("other").alias("group"), F.col("group").alias("other"), "value"))
        .groupBy("group", "other")
        .agg(F.sum("value").alias("value"))
    )


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source.

    Terms are runs of letters and characters beyond ASCII, A-Z in lower case; those in fewer than
    ``least_documents`` documents of their language play no part. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has every other source of the language
    as item, part ``term`` up to ``top_terms`` terms that the source uses more than its language
    does. Ranks go from 1 by falling value, ties by the item's UTF-8 bytes.

    Null languages, sources and texts count as empty. A group whose documents have no terms is a
    group like any other; if its language keeps no term, all its values are 0. Repeated rows count
    each time. Other columns are not read, and an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(docs), "term-counts")
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )
    frequent_first = ("lang", F.desc("lang_count"), "term")
    vocabulary = with_row_numbers(
        stored(kept.repartitionByRange(*frequent_first).sortWithinPartitions(*frequent_first), "vocabulary"), "number"
    )
    used = stored(counts.drop("documents").join(vocabulary, ["lang", "term"]), "term-uses")
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    languages = vocabulary.groupBy("lang").agg(F.sum("lang_count").alias("lang_total"), F.count("*").alias("terms"))
    groups = stored(
        docs.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .na.fill(0, ["total", "lang_total", "terms"])
        .withColumn("group", F.monotonically_increasing_id())
        .withColumn("none", _share(0, "total", "terms")),
        "groups",
    )
    terms = used.join(groups, ["lang", "source"]).withColumn("share", _share("count", "total", "terms"))
    names = groups.select(F.col("group").alias("other"), F.col("source").cast("binary").alias("item"))
    pairs = (
        _pair_values(terms, groups)
        .join(names, "other")
        .join(groups.select("group", "lang", "source"), "group")
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    usual = _share("lang_count", "lang_total", "terms")
    marks = (
        terms.withColumn("usual", usual)
        .where(F.col("share") > F.col("usual"))
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart(F.col("share"), F.col("usual")).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked).withColumn("item", F.col("item").cast("string"))
