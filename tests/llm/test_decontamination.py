import random
from itertools import combinations

from fundscope.llm import decontamination as dc


def test_masks_hit_13_words_with_any_two_replaced():
    for replaced in combinations(range(dc.WINDOW), 2):
        assert any(not {at + p for p in mask} & set(replaced)
                   for mask in dc.MASKS for at in range(dc.WINDOW - max(mask)))


def vocabulary(rng, n):
    return ["".join(rng.choice("abcdeéfghij") for _ in range(7)) for _ in range(n)]


def test_passages_are_found_with_replaced_words_and_clean_documents_are_not(spark, documents):
    rng = random.Random(9)
    words = vocabulary(rng, 3000)
    pick = lambda n: [rng.choice(words) for _ in range(n)]
    items = {k: pick(13 + 3 * k) for k in range(12)}
    docs, want = [], set()
    for k, item in items.items():
        changed = list(item)
        for at in (3, 9):
            changed[at] = "other"
        docs += [(k, " ".join(pick(50) + item + pick(50)).upper()), (100 + k, ", ".join(pick(30) + changed + pick(5))),
                 (200 + k, " ".join(pick(80) + item[:6] + pick(80))), (300 + k, " ".join(pick(200))),
                 (400 + k, " -- ".join(changed))]
        want |= {(k, k), (100 + k, k), (400 + k, k)}
    docs += [(500, None), (501, ""), (502, "short"), (503, " ".join(pick(60_000) + items[5])), (504, docs[0][1]), (504, docs[0][1])]
    want |= {(503, 5), (504, 0)}
    rows = [(k, " ".join(v)) for k, v in items.items()] + [(50, None), (51, ""), (52, "a b c"), (None, "one two")]
    bench = spark.createDataFrame(rows, "item_id long, text string")
    table = documents(docs).withColumnRenamed("lang", "item_id")
    found = dc.find_passages(table, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert found.count() == len(want)

    kept = dc.drop_contaminated(table, bench)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in docs if d not in {w[0] for w in want})


def test_a_large_benchmark_is_joined_by_a_shuffle(spark, documents, monkeypatch):
    monkeypatch.setattr(dc, "BROADCAST_HASHES", 0)
    text = " ".join(f"w{k}" for k in range(20))
    bench = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert [tuple(r)[:1] + tuple(r)[2:] for r in dc.find_passages(documents([(7, text), (8, "w1 w2")]), bench).collect()] == [(7, 1, 20, 20)]


def test_empty_tables_and_rows_without_id(spark, documents):
    empty = spark.createDataFrame([], "item_id long, text string")
    text = " ".join(f"w{k}" for k in range(20))
    assert dc.find_passages(documents([(1, text)]), empty).count() == 0
    assert dc.find_passages(documents([]), spark.createDataFrame([(1, text)], "item_id long, text string")).count() == 0
    bench = spark.createDataFrame([(None, text)], "item_id long, text string")
    assert dc.drop_contaminated(documents([(None, text), (None, None), (3, "clean")]), bench).count() == 2


def test_short_items_are_found(spark, documents):
    rng = random.Random(11)
    words = vocabulary(rng, 3000)
    pick = lambda n: [rng.choice(words) for _ in range(n)]
    items = {n: pick(n) for n in range(4, 13)}
    docs, want = [], set()
    for n, item in items.items():
        docs.append((n, " ".join(pick(20) + item + pick(20))))
        want |= {(n, n)} if n > 4 else set()
        for replaced in combinations(range(n), 2 if n >= 10 else 1):
            key = 1000 * n + len(docs)
            docs.append((key, " ".join(pick(9) + ["other" if k in replaced else w for k, w in enumerate(item)] + pick(9))))
            want |= {(key, n)} if n >= 10 else set()
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in dc.find_passages(documents(docs), bench).collect()} == want
