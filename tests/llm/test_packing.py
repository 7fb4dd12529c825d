import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sensorflow.llm import packing


def plain_best_fit(lengths, capacity):
    """Number of sequences, looking at every open one for each length."""
    free = []
    for n in sorted(lengths, reverse=True):
        room = [f for f in free if f >= n]
        if room:
            free.remove(min(room))
            free.append(min(room) - n)
        else:
            free.append(capacity - n)
    return len(free)


def assert_packed(lengths, sequence, offset, capacity):
    places = {}
    for n, s, o in zip(lengths, sequence, offset, strict=True):
        places.setdefault(s, []).append((o, n))
    for parts in places.values():
        end = 0
        for o, n in sorted(parts):
            assert o == end
            end += n
        assert end <= capacity


def test_best_fit_uses_as_many_sequences_as_the_plain_search():
    rng = np.random.default_rng(2)
    for capacity, count in ((1, 5), (7, 50), (16, 300), (100, 500), (4096, 800)):
        lengths = rng.integers(1, capacity + 1, count)
        sequence, offset = packing.best_fit_decreasing(lengths, capacity)
        assert_packed(lengths.tolist(), sequence.tolist(), offset.tolist(), capacity)
        assert len(set(sequence.tolist())) == plain_best_fit(lengths.tolist(), capacity)


def test_word_ids_equal_whole_text_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    whole = Tokenizer.from_file(path)
    for text in ("", " ", "It's  HERE\u00a0now\u3000e\u0301 x", "a\x1cb \x1f c", "x<|endoftext|>y ΣΑΣ İ", "12 34.5 'll 's", "\u200bzero\u2028line",
                 "BİLGİSİ. İSTANBUL BELEDİYESİ, 2020", "\u095c, \u0921\u093c, \ufb2a, \u05e9\u05c1,", "\x01a\x7f, \x1ba",
                 "Été, ÀÿßµªÐ!! STRAẞE x's don't. a''s ...", "".join(map(chr, range(32, 0x250))), " ".join(map(chr, range(32, 0x250)))):
        ids = np.frombuffer(words.of(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def test_word_ids_stay_right_while_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "_KNOWN_WORDS", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    whole = Tokenizer.from_file(path)
    text = " ".join(f"word{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}, again" for i in range(300))
    ids = np.frombuffer(words.of(text), "<u4").tolist()
    assert ids == whole.encode(text, add_special_tokens=False).ids
    assert len(words) <= 20 and len(words.older) <= 20


def test_documents_come_back_from_their_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "one two three", "one two three", "long " * 100, "a b c d e f g h"]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    pieces = packing.token_pieces(docs, path, 8, 1)
    rows = packing.pack(pieces, docs.count(), 8, group_documents=4).collect()
    assert_packed([r.length for r in rows], [r.sequence_id for r in rows], [r.offset for r in rows], 8)
    assert all(len(r.ids) == 4 * r.length and r.start == 8 * r.piece for r in rows)
    whole = Tokenizer.from_file(path)
    found = {}
    for r in sorted(rows, key=lambda r: r.piece):
        found.setdefault(r.doc_id, []).append(r.ids)
    for doc in (0, 1, 2):
        ids = [whole.encode(t or "", add_special_tokens=False).ids + [1] for t in texts[2 * doc : 2 * doc + 2]]
        cut = [one[i : i + 8] for one in ids for i in range(0, len(one), 8)]
        assert sorted(np.frombuffer(x, "<u4").tolist() for x in found[doc]) == sorted(cut)
    assert packing.pack(packing.token_pieces(docs.limit(0), path, 8, 1), 0, 8).count() == 0


def test_pieces_may_have_columns_named_like_results(spark):
    pieces = spark.createDataFrame([(3, "x", 1), (5, "y", 2)], "length long, offset string, sequence_id int")
    packed = packing.pack(pieces, 2, 8)
    assert packed.columns == ["length", "sequence_id", "offset"]
    assert sorted(r.offset for r in packed.collect()) == [0, 5]


def test_copies_in_a_row_are_encoded_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoded, of = [], packing.WordIds.of
    monkeypatch.setattr(packing.WordIds, "of", lambda self, text: encoded.append(text) or of(self, text))
    texts = ["", "one two", "one two", "three", None, "", "one two"]
    # The first batch ends between copies.
    batches = [pa.record_batch({"text": pa.array(x, pa.string()), "doc_id": range(len(x))}) for x in (texts[:2], texts[2:])]
    got = [r["ids"] for b in packing._pieces_of(iter(batches), tokenizer_json, 8, 1) for r in b.to_pylist()]
    assert encoded == ["", "one two", "three", "", "one two"]
    whole = Tokenizer.from_file(path)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [whole.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
