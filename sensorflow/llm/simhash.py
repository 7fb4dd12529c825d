"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. A bit is set if it is set in more than half of the hashes of the
text's word shingles, so texts that share most shingles differ in few bits.

Fingerprints within ``max_bits`` of each other are found without comparing all of them. The bits
are cut into ``max_bits // 2 + 1`` segments; two fingerprints within ``max_bits`` then differ by
at most one bit in some segment. Every fingerprint is entered in the table of each segment under
its own value and under the values in its Hamming ball of radius one. Of two values one bit
apart, exactly one has that bit set, so it is enough to enumerate the cleared bits. Everything
met under one table entry is verified over all 64 bits. An entry that many fingerprints share is
divided by the segments of their other bits.

Copies with one fingerprint are merged before the search. A table entry may still hold thousands
of near copies; for these the search returns links that connect them, not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sensorflow.llm.components import components
from sensorflow.llm.sharding import with_row_numbers
from sensorflow.llm.stored import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that one table entry may hold before it is divided.
CROWD = 20_000
_ENTRY = ("segment", "value", "part", "rest")

_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]
_LOW_BITS = np.uint64(0x0101010101010101)
#: Hashes whose bits are added up in the eight bytes of one integer before a byte can overflow.
_LANE = 255


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set."""
    total = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), _LANE * 256):
        part = hashes[start : start + _LANE * 256]
        part = np.concatenate([part, np.zeros(-len(part) % _LANE, np.uint64)])
        lanes = ((part >> _SHIFTS) & _LOW_BITS).reshape(8, -1, _LANE).sum(axis=2, dtype=np.uint64)
        total += lanes.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return total.T.ravel()


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned integer.

    Letters A-Z are lower-cased and words end at ASCII white space. A text with fewer words than
    a shingle is one shingle; a text without words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    majority = _bit_counts(hashes) * 2 > count
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, its 64 bits stored as a signed long."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return of(text)


def _rotated(fingerprint: str, bits: int) -> Column:
    """The fingerprint with its lowest ``bits`` bits moved to the top."""
    if bits % 64 == 0:
        return F.col(fingerprint)
    return F.shiftrightunsigned(fingerprint, bits).bitwiseOR(F.shiftleft(fingerprint, 64 - bits))


def _cut(start: Column, bits: int, segments: int) -> tuple[Column, int]:
    """The lowest ``bits`` bits of ``start`` in segments, and the width of one."""
    width = -(-bits // segments)
    places = range(0, bits, width)
    masks = [(1 << min(width, bits - p)) - 1 if width < 64 else -1 for p in places]
    return F.array(*[F.shiftrightunsigned(start, p).bitwiseAND(F.lit(m)) for p, m in zip(places, masks, strict=True)]), width


def _with_cleared_bits(rows: DataFrame, value: str, width: int) -> DataFrame:
    """Every row under its own ``value``, and under each one that lacks one of its set bits."""
    bit_set = F.expr(f"(shiftright({value}, bit) & 1L) = 1L")
    return (
        rows.withColumn("bit", F.explode(F.sequence(F.lit(-1), F.lit(width - 1))))
        .where((F.col("bit") < 0) | bit_set)
        .withColumn(value, F.expr(f"if(bit < 0, {value}, {value} & ~shiftleft(1L, bit))"))
        .drop("bit")
    )


def _table_entries(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint in the tables of its segments, as ``segment``, ``value`` and ``rest``.

    A table entry that may hold more than about ``CROWD`` fingerprints is divided: they differ in
    at most ``max_bits`` of their remaining bits too, so these are cut into segments once more.
    """
    segments = max_bits // 2 + 1
    values, width = _cut(F.col("fingerprint"), 64, segments)
    own = prints.select("fingerprint", F.posexplode(values).alias("segment", "value"))
    entries = _with_cleared_bits(own, "value", width)
    entry = ["segment", "value"]
    # An entry gathers the fingerprints of up to ``width + 1`` values.
    frequent = own.groupBy(*entry).count().where(F.col("count") > CROWD // (width + 1))
    crowded = stored(_with_cleared_bits(frequent.select(*entry), "value", width).distinct(), "crowded-entries")
    whole = entries.withColumns({"part": F.lit(0), "rest": F.lit(0).cast("long")})
    if segments == 1 or crowded.isEmpty():
        return whole
    divided = []
    for i in range(segments):
        end = min((i + 1) * width, 64)
        rests, rest_width = _cut(_rotated("fingerprint", end), 64 - (end - i * width), segments)
        inside = entries.where(F.col("segment") == i).join(crowded, entry, "left_semi")
        divided.append(_with_cleared_bits(inside.select("fingerprint", *entry, F.posexplode(rests).alias("part", "rest")), "rest", rest_width))
    return reduce(DataFrame.unionByName, divided, whole.join(crowded, entry, "left_anti"))


def _connecting_links(prints: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links within ``max_bits`` that connect whatever such links connect among ``prints``.

    Walks breadth-first: each fingerprint reached is compared with those not reached yet, so a
    crowd of near copies shrinks the rest at once.
    """
    left, right = [], []
    rest = np.unique(prints)
    while len(rest) > 1:
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            for one in queue.pop():
                near = np.bitwise_count(rest ^ one) <= max_bits
                if near.any():
                    found, rest = rest[near], rest[~near]
                    left.append(np.full(len(found), one))
                    right.append(found)
                    queue.append(found)
    return left, right


def _links_of_entries(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each table entry; rows arrive sorted by entry."""
    names = (*_ENTRY, "fingerprint")
    kept = tuple(np.empty(0, np.int64) for _ in names)
    ended = False
    while not ended:
        batch = next(batches, None)
        ended = batch is None
        if not ended:
            new = [batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in names]
            kept = tuple(np.concatenate(x) for x in zip(kept, new, strict=True))
        *entry, prints = kept
        if not len(prints):
            continue
        starts = np.flatnonzero(np.r_[True, np.any([x[1:] != x[:-1] for x in entry], axis=0)])
        ends = np.r_[starts[1:], len(prints)]
        if not ended:  # the last entry may go on in the next batch
            starts, ends, cut = starts[:-1], ends[:-1], starts[-1]
            kept = tuple(x[cut:] for x in kept)
        left, right = [], []
        for i in np.flatnonzero(ends - starts > 1):
            a, b = _connecting_links(prints[starts[i] : ends[i]].view(np.uint64), max_bits)
            left += a
            right += b
        if left:
            ends_of_links = [np.concatenate(x).view(np.int64) for x in (left, right)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends_of_links], ["a", "b"])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has distinct values in column ``fingerprint``. The links connect every group that
    all such pairs would connect; pairs that add nothing to the connection may be left out.
    """
    return (
        _table_entries(prints, max_bits)
        .repartition(*_ENTRY)
        .sortWithinPartitions(*_ENTRY)
        .mapInArrow(lambda batches: _links_of_entries(batches, max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (long) and ``component_id``, the
    smallest id of the row's group. A document without copies is its own group. Null and empty
    texts have fingerprint zero and link like any other. Rows with a null id belong to their
    group but never name it, unless the group has no other id. Other columns of ``docs`` are not
    read.
    """
    rows = stored(
        docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    firsts = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = near_links(firsts.select("fingerprint"), max_bits)
    members = stored(components(links, "a", "b").withColumnRenamed("node", "fingerprint"), "members")
    least = members.join(firsts, "fingerprint").groupBy("component").agg(F.min("first").alias("least"))
    linked = members.join(least, "component").select("fingerprint", "least")
    groups = firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("component_id")
    )
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def one_of_each_group(
    docs: DataFrame,
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group its first row stays.

    ``docs`` must be read from Parquet files. Groups are formed over row numbers, so repeated and
    null document ids do no harm. The numbers depend on the files alone and stay the same if
    executors come or go between the two reads. Only the numbers of the rows to drop are joined
    with the texts.
    """
    position = "__position"
    placed = with_row_numbers(docs, position)
    groups = near_duplicates(placed, position, text_col, shingle_words, max_bits)
    extra = stored(groups.where(F.col(position) != F.col("component_id")).select(position), "copies")
    return placed.join(extra, position, "left_anti").drop(position)
