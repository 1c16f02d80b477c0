import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fundscope.llm import packing


def check(rows, docs, window):
    encoder = Tokenizer.from_file(packing.tokenizer_file())
    want = sorted((d, tuple(encoder.encode(t or "", add_special_tokens=False).ids) + (2,)) for d, t in docs)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length > 0 and zlib.crc32(r.ids) == r.ids_crc32
        pieces[r.doc_id].append((r.start, tuple(ids.tolist()), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    got = []
    for doc_id, parts in pieces.items():
        assert sum(len(ids) for _, ids, _ in parts) == sum(len(w) for d, w in want if d == doc_id)
        copies = sum(d == doc_id for d, _ in want)
        if copies == 1:
            parts.sort()
            assert [p[0] for p in parts] == list(np.cumsum([0, *(len(p[1]) for p in parts)])[:-1])
            got.append((doc_id, sum((p[1] for p in parts), ())))
    assert sorted(got) == [w for w in want if sum(d == w[0] for d, _ in want) == 1]
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == list(np.cumsum([0, *(p[1] for p in parts)])[:-1])
        total = sum(p[1] for p in parts)
        assert total <= window and total & (total - 1) == 0


def test_every_id_lies_in_one_piece_without_padding(spark, documents, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 7)
    docs = [(0, None), (1, ""), (2, "  \n"), (3, "Hello, World's  best"), (4, "a|b | c||"), (5, "<|endoftext|> x"),
            (6, "é ü   漢字 ½ it's"), (7, "long " * 3000), (8, "same text"), (8, "same text"), (9, "y" * 3000)]
    docs += [(100 + k, " ".join(f"word{j % (k + 2)}" for j in range(k * 9))) for k in range(40)]
    frame = documents(docs).withColumnRenamed("lang", "start").coalesce(2)
    check(packing.pack_documents(frame, packing.tokenizer_file(), window=256).collect(), docs, 256)
    assert packing.pack_documents(documents([]), packing.tokenizer_file()).count() == 0


def test_words_beyond_the_cache_get_the_same_ids(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    encoder = packing.WordTokenizer(packing.tokenizer_file())
    plain = Tokenizer.from_file(packing.tokenizer_file())
    for text in ("one two", "one two three four", "five one | |x one"):
        assert encoder.encode([text.encode()])[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_best_scoring_neighbours_share_a_window():
    cats, dogs = np.arange(10, 30), np.arange(50, 70)
    docs = [cats, dogs, cats + 1, dogs + 1, cats + 2, dogs + 2] + [np.arange(100 + 30 * k, 120 + 30 * k) for k in range(8)]
    order = packing.reading_order([d.astype(np.uint32) for d in docs], 60, 60)
    assert sorted(order) == list(range(len(docs)))
    assert set(order[:3]) == {0, 2, 4} and set(order[3:6]) == {1, 3, 5}
