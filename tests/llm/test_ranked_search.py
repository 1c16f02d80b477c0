import math
import random
import re
from collections import Counter

from fundscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, top):
    held = [(key, Counter(plain_terms(text))) for key, text in docs]
    held = [(key, words) for key, words in held if words]
    number, length = len(held), sum(sum(words.values()) for _, words in held)
    holding = Counter(term for _, words in held for term in words)
    out = []
    for item, text in items:
        found = []
        for key, words in held:
            score, m = 0, 75 + (25 * sum(words.values()) * number) // length
            for term in plain_terms(text):
                if words[term]:
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holding[term] + 1)))
                    score += weight * (10**9 * words[term] // (1000 * words[term] + 12 * m))
            if score > 0:
                found.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_equals_plain_ranking_with_ties_and_odd_texts(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 50)
    monkeypatch.setattr(ranked_search, "WALK_DOCUMENTS", 16)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(5000)]
    docs = [(k, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(300)]
    docs += [(900 + k, "same Words, same-score w1") for k in range(40)]
    docs += [(1000, None), (1001, ""), (1002, " .,;\n"), (1003, "Éa éA ÉA"), (1004, "long w2 " * 30_000)]
    items = [(k, " ".join(rng.choices(words, k=25))) for k in range(12)]
    items += [(50, "same SCORE words words"), (51, "éA"), (52, "absent"), (53, None), (54, "")]
    table = spark.createDataFrame(items + items[:1], "item_id long, text string")
    for parts in (1, 7):
        got = ranked_search.ranked_documents(documents(docs).repartition(parts), table, top=20)
        assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 20)


def test_blocks_of_items_give_the_same(spark, documents, monkeypatch):
    docs = documents([(k, f"a b{k % 7} c{k % 3}") for k in range(60)])
    items = spark.createDataFrame([(k, f"b{k} c{k}") for k in range(9)], "item_id long, text string")
    whole = sorted(map(tuple, ranked_search.ranked_documents(docs, items).collect()))
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 4)
    assert sorted(map(tuple, ranked_search.ranked_documents(docs, items).collect())) == whole


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_documents(documents([]), items).count() == 0
    assert ranked_search.ranked_documents(documents([(1, "a b")]), items.where("false")).count() == 0


def test_walk_skips_documents_that_cannot_win():
    import numpy as np

    rare = ranked_search.postings(np.arange(0, 1000, 50), np.full(20, 100))
    common = ranked_search.postings(np.arange(1000), np.full(1000, 3))
    documents, scores = ranked_search.best_documents([rare, common], 1000, 20, 1)
    assert documents.tolist() == list(range(0, 1000, 50)) and set(scores.tolist()) == {103}
