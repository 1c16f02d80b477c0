import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fundscope.llm import lm_scoring as lm


def tokens(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + [""]


def test_base_scores_equal_plain_counts_and_the_model_beats_them(documents, monkeypatch):
    monkeypatch.setattr(lm, "DICTIONARY_WORDS", 60)  # so that most words are joined, not looked up
    rng = random.Random(13)
    names = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("ake", "ile", "oon")]
    follow = {w: rng.sample(names, 4) for w in names}

    def text():
        words = [rng.choice(names)]
        for _ in range(80):
            words.append(rng.choice(follow[words[-1]]) if rng.random() < 0.9 else f"rare{rng.randrange(2000)}")
            if words[-1].startswith("rare"):
                words.append(rng.choice(names))
        return " ".join(words)

    rows = [(k, text()) for k in range(600)] + [(1000, None), (1001, ""), (1002, "É à\x0bFake \n"), (1003, "x " * 40_000), (7, text())]
    got = lm.score_documents(documents(rows).withColumnRenamed("lang", "word").withColumnRenamed("source", "row")).collect()
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d, _ in rows}
    counts = Counter(w for d, t in rows if not held[d] for w in tokens(t))
    total, scale = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    want = sorted((d, held[d], len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                   sum(math.log10((counts[w] + 0.1) / scale) for w in tokens(t))) for d, t in rows)
    rows_got = sorted(tuple(r)[:6] for r in got)
    assert [r[:5] for r in rows_got] == [w[:5] for w in want]
    assert [r[5] for r in rows_got] == pytest.approx([w[5] for w in want])
    unseen = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(unseen) > 20 and sum(r.score for r in unseen) > 0.85 * sum(r.base_score for r in unseen)


def test_probabilities_of_all_next_words_sum_to_one(monkeypatch):
    monkeypatch.setattr(lm, "LEAST_COUNT", 1)
    words, counts = ["", "ab", "cab", "x"], np.array([5, 4, 3, 1])
    endings = np.array([lm._ending_unit(w.encode()) for w in words])
    weights = np.bincount(endings - lm.FREQUENT_UNITS, counts + 0.1, lm.ENDING_UNITS)
    known = lm.Vocabulary(words, endings, counts, weights, 13, 4)
    pairs = np.zeros((lm.UNITS, lm.UNITS))
    pairs[0, 1], pairs[1, 2], pairs[2, 0] = 4, 3, 3
    table = lm.train_model(pairs, known.weights)
    assert np.allclose((10.0 ** table).sum(axis=1), 1, atol=1e-3)
    assert known.weights.min() > 0.09 and known.weights.sum() == pytest.approx(13 + 0.1 * lm.UNITS)
    assert table[1, 2] > table[1, 1]


def test_score_equals_plain_product_of_probabilities(documents):
    rng = random.Random(21)
    rows = [(k, " ".join(rng.choice(["alpha", "beta", "gamma", f"word{rng.randrange(300)}"]) for _ in range(60))) for k in range(200)]
    docs = documents(rows)
    training = [(k, t) for k, t in rows if zlib.crc32(str(k).encode()) % 10]
    texts = documents(training).selectExpr("cast(text AS binary) AS text")
    known = lm.learn_vocabulary(lm.count_words(texts))
    table = lm.train_model(lm.count_pairs(texts, docs.sparkSession.sparkContext.broadcast(known)), known.weights)
    counts = Counter(w for _, t in training for w in tokens(t))
    own = sorted((w for w in counts if w and counts[w] >= lm.LEAST_COUNT), key=lambda w: (-counts[w], w))
    assert own[:3] == sorted(("alpha", "beta", "gamma"), key=lambda w: (-counts[w], w))
    unit = lambda w: 0 if w == "" else own.index(w) + 1 if w in own else lm._ending_unit(w.encode())
    weight = {u: 0.1 if u >= lm.FREQUENT_UNITS else 0.0 for u in range(lm.UNITS)}  # shared units may hold the unseen word
    for w, n in counts.items():
        weight[unit(w)] += n + 0.1
    got = {r.doc_id: r.score for r in lm.score_documents(docs).collect()}
    for key, text in rows[:20]:
        want, before = 0.0, 0
        for w in tokens(text):
            want += float(table[before, unit(w)]) + math.log10((counts[w] + 0.1) / weight[unit(w)])
            before = unit(w)
        assert got[key] == pytest.approx(want, rel=1e-4)


def test_no_documents_and_nothing_to_learn_from(documents):
    assert lm.score_documents(documents([])).count() == 0
    alone = next(k for k in range(100) if zlib.crc32(str(k).encode()) % 10 == 0)
    row = lm.score_documents(documents([(alone, "only this")])).first()
    assert row.held_out and (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0) and math.isfinite(row.score)
