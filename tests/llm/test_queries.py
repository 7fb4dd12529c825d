"""The queries' own columns against plain Python, over a small table with odd rows."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from sensorflow.llm import queries

#: Made-up documents: null, empty and repeated texts, a long one, and one that ends in a cut pair.
TEXTS = [
    None, "", "One two three four", "One two three four", "ONE two  three four", "é ü ß x İ. ड़, 12", "word " * 9000, "token = abcdef12 " * 3,
    *(f"Text number {i} says {i * i} things about {i % 7}" for i in range(40)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [(i * 3, t, ("en", "de", None)[i % 3], ("a", "b", None, "c")[i % 4]) for i, t in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_languages_name_the_held_out_third(spark, folder):
    got = _by_id(queries.document_languages(spark, folder))
    for i, text in enumerate(TEXTS):
        row = got[i * 3]
        assert row.held_out == (zlib.crc32(str(i * 3).encode()) % 3 == 1)
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_pieces_hold_the_tokenizers_ids(spark, folder):
    pieces = defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = [ids[start : start + 4096] for start in range(0, len(ids), 4096)]
        assert sorted(pieces[i * 3]) == [(k, 4096 * k, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(parts)]


def test_shards_are_even_and_their_slots_gapless(spark, folder):
    rows, slots = queries.document_shards(spark, folder).collect(), defaultdict(list)
    for r in rows:
        data = (TEXTS[r.doc_id // 3] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(TEXTS) and set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix_counts_words_between_ascii_white_space(spark, folder):
    rows = queries.source_mix(spark, folder).collect()
    sizes = {i * 3: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(TEXTS)}
    of_source, taken = Counter(), Counter()
    for r in rows:
        of_source[r.source] += sizes[r.doc_id]
        taken[r.source] += r.taken
    for r in rows:
        assert (r["size"], r.source_size) == (sizes[r.doc_id], of_source[r.source])
        assert r.taken in (0, r["size"], 2 * r["size"])
        assert abs(taken[r.source] - r.target) <= max(s for d, s in sizes.items())


def test_fingerprints_and_groups(spark, folder):
    def plain(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "").encode())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [plain(t) for t in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
    got = _by_id(queries.duplicate_groups(spark, folder))
    assert [(got[i * 3].fingerprint, got[i * 3].component_id) for i in range(len(TEXTS))] == [
        (f"{p:016x}", 3 * g) for p, g in zip(prints, group, strict=True)]
