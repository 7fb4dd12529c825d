"""Pack tokenized documents into sequences of a fixed length, best fit decreasing.

Documents longer than a sequence are cut into full pieces and a last shorter one; no other
document is cut. Pieces go into sequences from the longest to the shortest, each into the open
sequence it fills most tightly. A segment tree over the remaining capacities finds that sequence
in logarithmic time.

Packing needs no global view: pieces are dealt at random into groups of a bounded number of
documents, and each group is packed by one task. A group fills its sequences almost completely,
so the groups together need hardly more sequences than one packing of everything, at most about
one for each group.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

#: Documents whose pieces one task packs together.
GROUP_DOCUMENTS = 16_384
#: Words whose ids a Python worker remembers, about 200 bytes each.
_KNOWN_WORDS = 400_000
#: Marks of words met once; each is a byte, and words share them by hash.
_MARKS = 1 << 21
#: Token ids that leave a task in one batch, in bytes.
_BATCH_BYTES = 4 << 20


class FreeSpace:
    """Open sequences by remaining capacity, in a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # open sequences below each node
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, sequence: int) -> None:
        self.sequences[free].append(sequence)
        self._count(free, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the capacity and number of the open sequence with the least room
        that still holds ``length``."""
        node = length + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not self.open[node]:
                    node += 1
        free = node - self.leaves
        self._count(free, -1)
        return free, self.sequences[free].pop()

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece; sequences are numbered from 0."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    space, used = FreeSpace(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = space.take_tightest(length) if length < capacity else None
        if found is None:
            found, used = (capacity, used), used + 1
        free, sequence[i] = found
        offset[i] = capacity - free
        if free > length:
            space.add(free - length, int(sequence[i]))
    return sequence, offset


def _byte_symbols() -> dict[int, int]:
    """The characters that byte-level vocabularies write for bytes: visible ones for themselves,
    the others counted up from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}


#: Letters and digits up to U+00FF, lower case.
_LETTERS, _DIGITS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit integers.

    For lower-case byte-level vocabularies that drop white space, treat it as a border, and cut
    words into contractions, runs of letters, single digits and runs of other characters: the ids
    of a text are those of its parts. Words of characters up to U+00FF are cut here and go
    straight to the vocabulary's merges. In other words lower-casing or normalising can turn a
    letter into a letter and a mark, which moves the cuts, so they go whole to the tokenizer.

    Most words of a corpus occur once, so a word is remembered from its second use on. When the
    table is full, words not used since it was half full are forgotten.
    """

    #: Python splits words at these control characters, a tokenizer does not.
    NOT_SPACE = "\x1c\x1d\x1e\x1f"
    SYMBOLS = _byte_symbols()
    PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_DIGITS}]|[^{_LETTERS}{_DIGITS}]+")
    #: Begins the names of special tokens, which are not cut.
    SPECIAL = "<|"

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        self.met = bytearray(_MARKS)

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        if any(c in text for c in self.NOT_SPACE):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encoded(word)
            mark = hash(word) % _MARKS
            if not self.met[mark]:
                self.met[mark] = 1
                return ids
        if len(self) >= _KNOWN_WORDS // 2:
            self.older = dict(self)
            self.clear()
            self.met = bytearray(_MARKS)
        self[word] = ids
        return ids

    def _encoded(self, word: str) -> bytes:
        symbols = word.lower()
        if not (word.isascii() and word.isalpha()):
            if max(word) > "\xff" or self.SPECIAL in word:
                return self._whole(word)
            parts = self.PARTS.findall(symbols)
            if len(parts) > 1:
                return b"".join(map(self.__getitem__, parts))
            symbols = symbols.encode().decode("latin-1").translate(self.SYMBOLS)
        return _id_bytes([token.id for token in self.merges.tokenize(symbols)])

    def _whole(self, text: str) -> bytes:
        return _id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """One table for all tasks that a Python worker runs."""
    return WordIds(tokenizer_json)


def _id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _pieces_of(batches: Iterator[pa.RecordBatch], tokenizer_json: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    word_ids, end = _word_ids(tokenizer_json), _id_bytes([end_id])
    encoded, tokens = None, b""
    for batch in batches:
        row, piece, ids, held = [], [], [], 0
        texts = batch.column(0)
        for i in range(len(texts)):
            text = texts[i].as_py() or ""
            if text != encoded:  # a mix repeats documents one after the other
                encoded, tokens = text, word_ids.of(text) + end
            for k, start in enumerate(range(0, len(tokens), 4 * capacity)):
                row.append(i)
                piece.append(k)
                ids.append(tokens[start : start + 4 * capacity])
            held += len(tokens)
            if held > _BATCH_BYTES or i == len(texts) - 1:
                number = pa.array(piece, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row, pa.int64())) for c in batch.columns[1:]), number, pa.array(ids, pa.binary())],
                    [*batch.schema.names[1:], "piece", "ids"],
                )
                row, piece, ids, held = [], [], [], 0


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``.

    Returns the ``keep`` columns, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit integers, as binary). Every
    document ends with ``end_id``; a null or empty text is that id alone. Other columns of ``docs``
    are left out, whatever their names. The tokenizer file is read where the job starts and sent
    to the executors, which need no copy of it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.select(F.col(text_col).alias("__text"), *keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[1:])
    return kept.mapInArrow(
        lambda batches: _pieces_of(batches, tokenizer.value, capacity, end_id), f"{schema}, piece int, ids binary"
    ).select(
        *keep,
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, documents: int, capacity: int, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``documents`` is the number of documents that the pieces come from; it sets the number of
    groups. A task holds the pieces of one group with all their columns, so pieces that carry their
    ids need a smaller ``group_documents``. Every row is placed once, repeated rows too. Of pieces
    of equal length and of equally full sequences any may come first. Sequences are filled from
    offset 0 without gaps. Input columns named like a result are replaced. An empty table gives an
    empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, math.ceil(documents / group_documents))
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = StructType([*dealt.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit_decreasing(group["length"].to_numpy(), capacity)
        first = group["__group"][0].as_py() << 32
        return group.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    return dealt.groupBy("__group").applyInArrow(place, schema).drop("__group")
