import random

import numpy as np
import xxhash

from fundscope.llm import near_duplicates as nd


def plain_fingerprint(text, span=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + span]) for i in range(max(1, len(words) - span + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(points, limit=4):
    root = {p: p for p in points}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for p in points:
        for q in points:
            if p < q and bin(p ^ q).count("1") <= limit:
                a, b = sorted((find(p), find(q)))
                root[b] = a
    return {p: find(p) for p in points}


def test_fingerprint_equals_bit_by_bit_count():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "One", "a b c", "A b c d e", "Ünï cödé wörds ÀÉ here",
             " ".join(rng.choice("abcdefgh") for _ in range(70_000))]
    texts += [" ".join(rng.choice(["x", "Yes", "no", "zeta"]) for _ in range(n)) for n in range(1, 40)]
    for text in texts:
        got = nd.fingerprint(None if text is None else text.encode())
        assert got % (1 << 64) == plain_fingerprint(text)


def test_tree_connects_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    points = {int(c) for c in rng.integers(0, 1 << 63, 300, dtype=np.uint64)}
    for c in centres:
        for _ in range(40):
            flips = rng.choice(64, rng.integers(0, 6), replace=False)
            points.add(int(c) ^ sum(1 << int(f) for f in flips))
    want = plain_components(sorted(points))
    array = np.array(sorted(points), dtype=np.uint64)
    links = nd.close_links(array, 4, leaf_points=16)
    assert all(bin(int(a) ^ int(b)).count("1") <= 4 for a, b in links)
    root = {p: p for p in points}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        a, b = sorted((find(int(a)), find(int(b))))
        root[b] = a
    assert {p: find(p) for p in points} == want


def test_groups_equal_brute_force_on_odd_rows(spark, documents):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(500)]
    base = [[rng.choice(vocabulary) for _ in range(400)] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "lone"), (3, "lone"), (3, "lone"), (4, "x" * 100_000)]
    for k, words in enumerate(base * 8):
        copy = list(words)
        for _ in range(k // 12):
            copy[rng.randrange(400)] = "changed"
        rows.append((100 + k, " ".join(copy)))
    docs = documents(rows).withColumnRenamed("source", "point")
    got = nd.near_duplicate_groups(docs).collect()
    points = {d: plain_fingerprint(t) for d, t in rows}
    root = plain_components(sorted(set(points.values())))
    smallest = {}
    for d, p in points.items():
        smallest[root[p]] = min(d, smallest.get(root[p], d))
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == {d: smallest[root[p]] for d, p in points.items()}
    assert len(set(smallest.values())) < len(points)  # some copies do link

    kept = nd.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())


def test_empty_table_and_rows_without_id(spark, documents):
    assert nd.near_duplicate_groups(documents([])).count() == 0
    assert nd.keep_one_of_each_group(documents([])).count() == 0
    docs = documents([(None, "same text here now"), (None, "same text here now"), (None, "entirely other words stand here")])
    assert [r.component_id for r in nd.near_duplicate_groups(docs).collect()] == [None] * 3
    assert nd.keep_one_of_each_group(docs).count() == 2


def test_chain_of_links_is_one_component(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in nd.connected_components(chain).collect()}
    assert roots == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}
